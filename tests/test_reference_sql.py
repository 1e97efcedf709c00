"""Every job with reference SQL returns the same rows as that SQL, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same
from data_folder import data_root
from mandatelens.plans import changes, dashboard, dataset, report, scorecards
from mandatelens.plans.changes_sql import changes_reference_sql
from mandatelens.plans.dashboard_sql import dashboard_reference_sql
from mandatelens.plans.dataset_sql import dataset_reference_sql
from mandatelens.plans.report_sql import report_reference_sql
from mandatelens.plans.scorecards_sql import scorecards_reference_sql

JOBS = {
    **{k: getattr(dashboard, k) for k in dashboard_reference_sql()},
    "engagement_upsert": None,
    "kpi_scorecard_after_updates": changes.kpi_scorecard_after_updates,
    "quality_findings_followup": changes.quality_findings_followup,
    "kpi_scorecard_as_of": scorecards.kpi_scorecard_as_of,
    "kpi_scorecard_all_slices": scorecards.kpi_scorecard_all_slices,
    "monthly_kpi_history": scorecards.monthly_kpi_history,
    "business_quarter_scorecard": scorecards.business_quarter_scorecard,
    "load_dataset": dataset.startup_job,
    "report_request_validation": report.report_request_validation,
}
SQL = {
    **dashboard_reference_sql(),
    **changes_reference_sql(),
    **scorecards_reference_sql(),
    **dataset_reference_sql(),
    **report_reference_sql(),
}
CASES = [(name, folder) for folder in ("sf0.001", "odd") for name in sorted(SQL)]


@pytest.mark.parametrize("name,folder", CASES, ids=[f"{f}-{n}" for n, f in CASES])
def test_job_matches_reference_sql(spark, tmp_path, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if name == "engagement_upsert":
        df = changes.engagement_upsert(spark, data_dir, str(tmp_path / "state"))
    else:
        df = JOBS[name](spark, data_dir)
    assert_same(df, SQL[name], data_dir)
