"""Plan shape: built-in expressions only, pruned scans, bounded broadcasts."""

import os

import pytest

from data_folder import data_root
from mandatelens.plans import dashboard as D
from mandatelens.plans import scorecards as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.001")


JOBS = ["kpi_scorecard", "dq_id_preview", "revenue_by_country_geo", "funnel_conversion", "stage_avg_duration",
        "revenue_trend_weekly", "status_breakdown", "lead_partner_counts", "time_to_close_quantiles"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, d, name):
    plan = plan_of(getattr(D, name)(spark, d))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_scorecard_reads_only_needed_columns(spark, d):
    df = D.kpi_scorecard(spark, d)
    scans = [l for l in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in l or "Scan parquet" in l]
    assert scans
    for unused in ("lead_partner", "client_size", "level", "country"):
        assert all(unused not in s for s in scans), unused


def test_preview_limits_each_rule_before_the_shuffle(spark, d):
    df = D.dq_id_preview(spark, d)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_fans_out_without_cartesian(spark, d):
    plan = plan_of(S.monthly_kpi_history(spark, d))
    assert "CartesianProduct" not in plan
    assert "Generate explode" in plan
