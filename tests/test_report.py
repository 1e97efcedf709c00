"""The report computed many-at-once equals the single-report jobs, exports
read back exactly, and batches resume without redoing published reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from data_folder import data_root
from mandatelens.plans import dashboard as D
from mandatelens.plans import report as R
from mandatelens.plans.dataset import load_dataset
from mandatelens.schema import ENGAGEMENT_TEXT_COLUMNS, MILESTONE_TEXT_COLUMNS
from mandatelens.sources import commits


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.01")


PARAMS = [("month", None, None), ("quarter", "EMEA", None), ("year", "APAC", "Technology"), ("week", "all", ""), ("year", "Middle East", None)]


def _section(long, name):
    return long.where(F.col("section") == name)


def _expected_long(spark, d, tf, region, practice):
    """The single-report jobs of one report, unpivoted like the bundle."""
    cards = D.kpi_scorecard(spark, d, tf, region, practice)
    trend = D.kpi_trend(spark, d, tf, region, practice).select("position", "direction", "sentiment")
    parts = {
        "kpis": cards.join(trend, "position"),
        "revenue_by_country": D.revenue_by_country_geo(spark, d, tf, region, practice),
        "funnel": D.funnel_conversion(spark, d, tf, region, practice),
        "status": D.status_breakdown(spark, d, region, practice),
        "stage_durations": D.stage_avg_duration(spark, d, tf, region, practice),
        "level": D.level_distribution(spark, d, tf, region, practice),
        "client_size": D.size_distribution(spark, d, tf, region, practice),
        "lead_partner": D.lead_partner_counts(spark, d, tf, region, practice),
    }
    out = {}
    for name, item, key in R.SECTIONS:
        if name in parts:
            out[name] = R.to_long(parts[name], name, item, key, keys=())
    return out


@pytest.mark.parametrize("tf,region,practice", PARAMS)
def test_bundle_equals_single_jobs(spark, small, tf, region, practice):
    long = R.report_bundle(spark, small, tf, region, practice)
    for name, want in _expected_long(spark, small, tf, region, practice).items():
        got = _section(long, name)
        assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect()), name
    trend_job = D.revenue_trend_weekly if tf == "month" else D.revenue_trend_monthly
    trend = trend_job(spark, small, tf, region, practice)
    got = {(r.item, r.metric): (r.value, r.label) for r in _section(long, "revenue_trend").collect()}
    for r in trend.collect():
        day = r[0].isoformat()
        assert got[(day, "revenue")] == (r.revenue, None)


def test_many_reports_in_one_pass_equal_one_at_a_time(spark, small):
    ds = load_dataset(spark, small)
    specs = R.distinct_reports(spark.createDataFrame(PARAMS, "timeframe string, region string, practice string"))
    names = {r.report_id: r.report_name for r in specs.collect()}
    assert sorted(names.values()) == sorted(R.report_name_text(*p) for p in PARAMS)
    together = R.bundle_long(R.report_sections(ds, specs))
    for p in PARAMS:
        alone = R.report_bundle(spark, small, *p)
        (key,) = (k for k, name in names.items() if name == R.report_name_text(*p))
        one = together.where(F.col("report_id") == key).drop("report_id", "timeframe")
        assert rows_of(one.collect()) == rows_of(alone.collect()), p


def test_summed_rows_keep_one_row_per_key_and_period(spark):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(n)
    facts = [("level", "VP", day(n), 1, None) for n in range(-40, 20)] + [("level", None, day(3), 2, None)]
    facts += [("status", "Open", None, 4, None), ("status", "Open", None, 5, None), ("kpi_close", "Closed", day(1), 1, 2), ("kpi_close", "Closed", day(1), 1, None), ("kpi_close", "Closed", day(2), 1, None)]
    rows = spark.createDataFrame(facts, "section string, key string, d date, n bigint, fee bigint").select(
        "*", *(F.lit(v).alias(c) for c, v in (("report_id", "r"), ("timeframe", "month"), ("cur_start", day(0)), ("prev_start", day(-30)), ("days_sum", 1), ("days_n", 1)))
    )
    found = {(r.section, r.key, r.d): (r.n, r.fee) for r in R.period_sums(rows).collect()}
    assert found == {
        ("level", "VP", day(0)): (20, None), ("level", "VP", day(-30)): (30, None), ("level", None, day(0)): (2, None),
        ("status", "Open", None): (9, None), ("kpi_close", "Closed", day(1)): (2, 2), ("kpi_close", "Closed", day(2)): (1, None),
    }


def test_odd_rows_count_as_in_the_single_jobs(spark, tmp_path):
    # Made-up engagements: ids that are missing or repeated, and cells without a value.
    rows = [
        ("E0", "Closed", "2024-01-01", "2024-03-01", "10", "North", "UK", "Tech", "VP", "Small", "P", 0),
        ("E0", "Closed", "2024-01-05", "2024-02-20", "7", "North", "UK", None, "VP", "Small", "P", 1),
        (None, "Cancelled", None, "2024-02-28", None, "North", None, "Tech", None, None, None, 2),
        (None, "Closed", "2024-01-20", "2024-01-15", "3", None, "FR", "Tech", "CxO", "Large", "Q", 3),
        ("E4", None, "2023-12-01", None, "5", "North", "FR", "Tech", "VP", "Medium", "Q", 4),
        ("E5", "Open", None, None, None, "North", "FR", "Tech", "VP", "Medium", None, 5),
    ]
    milestones = [("E0", "Kickoff", "2024-01-02", "5", None, 0), ("E0", "Longlist", "2024-01-09", "3", None, 1), (None, "Kickoff", "2024-01-02", "8", None, 2), ("E9", "Kickoff", None, "1", None, 3)]
    for name, table, columns in (("engagements", rows, (*ENGAGEMENT_TEXT_COLUMNS, "row_seq")), ("milestones", milestones, (*MILESTONE_TEXT_COLUMNS, "row_seq"))):
        schema = ", ".join(f"{c} {'bigint' if c == 'row_seq' else 'string'}" for c in columns)
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for params in (("month", None, None), ("quarter", "North", None), ("year", "South", None)):
        long = R.report_bundle(spark, str(tmp_path), *params)
        for name, want in _expected_long(spark, str(tmp_path), *params).items():
            got = _section(long, name)
            assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect()), (params, name)


def test_export_reads_back_and_replaces(spark, small, tmp_path):
    out = str(tmp_path / "exports")
    counts = {r.section: r.rows_written for r in R.report_export(spark, small, "quarter", "EMEA", None, out_dir=out).collect()}
    assert set(counts) == set(R.SECTION_NAMES)
    bundle = R.report_bundle(spark, small, "quarter", "EMEA", None)
    for name in R.SECTION_NAMES:
        back = R.read_section(spark, out, name, "quarter", "EMEA")
        want = _section(bundle, name).drop("section")
        assert rows_of(back.select(*want.columns).collect()) == rows_of(want.collect())
        assert counts[name] == want.count()
    (first,) = commits.latest(spark, out).collect()
    R.report_export(spark, small, "quarter", "EMEA", "all", out_dir=out)  # the same report
    (second,) = commits.latest(spark, out).collect()
    assert first.item == second.item and first.path != second.path
    assert os.path.exists(first.path.replace("file:", ""))  # the earlier export is left in place


@pytest.fixture(scope="module")
def spellings(spark, tmp_path_factory):
    """A folder of made-up exports whose regions share a name but not their rows,
    or hold characters that file systems treat in a special way."""
    folder = tmp_path_factory.mktemp("spellings")
    regions = ["EMEA"] * 3 + ["emea"] * 2 + ["A/B", "50% =x", None]
    lines = [(f"E{i}", "Closed", "2024-01-01", "2024-03-01", "10", r, "UK", "Tech", "VP", "Small", "P", i) for i, r in enumerate(regions)]
    schema = "engagement_id string, status string, start_date string, close_date string, fee_kEUR string, region string, country string, practice string, level string, client_size string, lead_partner string, row_seq bigint"
    spark.createDataFrame(lines, schema).write.parquet(f"{folder}/engagements.parquet")
    milestones = "engagement_id string, milestone string, milestone_date string, candidate_count string, notes string, row_seq bigint"
    spark.createDataFrame([("E0", "Kickoff", "2024-01-02", "5", None, 1)], milestones).write.parquet(f"{folder}/milestones.parquet")
    return str(folder)


def closings(spark, out, region):
    cards = R.read_section(spark, out, "kpis", "month", region)
    assert R.read_header(spark, out, "month", region).first().region_label == region
    return cards.where("item = '3' AND metric = 'cur_value'").first()["value"]


EXPECTED = {"EMEA": 3, "emea": 2, "A/B": 1, "50% =x": 1}


def test_reports_that_share_a_name_are_kept_apart(spark, spellings, tmp_path):
    out = str(tmp_path / "single")
    for region in ("EMEA", "emea", "A/B"):
        R.report_export(spark, spellings, "month", region, out_dir=out)
    assert {r: closings(spark, out, r) for r in ("EMEA", "emea", "A/B")} == {"EMEA": 3, "emea": 2, "A/B": 1}
    with pytest.raises(FileNotFoundError):
        R.read_section(spark, out, "kpis", "month", "Emea")


def test_later_batches_leave_other_reports_alone(spark, spellings, tmp_path):
    out = str(tmp_path / "batches")
    for batch, regions in enumerate((["EMEA", "EMEA", "A/B", "50% =x"], ["emea", "emea", "emea"])):
        requests = [(i, None, "month", r, None, "user") for i, r in enumerate(regions)]
        spark.createDataFrame(requests, "request_id bigint, requested_at timestamp, timeframe string, region string, practice string, requested_by string").write.mode("overwrite").parquet(f"{spellings}/report_requests.parquet")
        found = R.batch_report_export(spark, spellings, out_dir=out, batch_id=str(batch)).collect()
        assert {r.report_name for r in found} == {R.report_name_text("month", r, None) for r in regions}
    assert {r: closings(spark, out, r) for r in EXPECTED} == EXPECTED


def test_request_validation(spark):
    reqs = spark.createDataFrame(
        [(1, "month", "EMEA", None), (2, "Month", None, None), (3, " quarter", "all", ""), (4, None, None, None), (5, "week", "", "Energy, Power & Utilities"), (6, "annual", "x", "y")],
        "request_id bigint, timeframe string, region string, practice string",
    )
    got = {r.request_id: (r.valid, r.reason, r.report_name) for r in R.validate_requests(reqs).collect()}
    assert got[1] == (True, None, "month_emea_all")
    assert got[2] == (False, "unknown timeframe", None)
    assert got[3][0] is False and got[4][0] is False and got[6][0] is False
    assert got[5] == (True, None, "week_all_energy,-power-&-utilities")


def test_batch_exports_each_report_once_and_resumes(spark, small, tmp_path):
    out = str(tmp_path / "batch")
    first = R.batch_report_export(spark, small, out_dir=out, batch_id="b1").collect()
    names = {r.report_name for r in first if r.status == "written"}
    published = commits.commits(spark, out).where("batch_id = 'b1'")
    # Requests whose slices differ only in spelling share a name, not a report.
    reports = {r.report_id: r.report_name for r in R.specs_from_requests(spark.read.parquet(f"{small}/report_requests.parquet")).collect()}
    assert sorted(r.item for r in published.collect()) == sorted(reports)
    assert names == set(reports.values())
    assert all(r.report_name is None for r in first if r.status == "rejected")
    rejected = spark.read.parquet(f"{out}/_rejected").where("batch_id = 'b1'").count()
    assert rejected == sum(1 for r in first if r.status == "rejected")
    again = R.batch_report_export(spark, small, out_dir=out, batch_id="b1").collect()
    assert spark.read.parquet(f"{out}/_rejected").where("batch_id = 'b1'").count() == rejected
    assert commits.commits(spark, out).where("batch_id = 'b1'").count() == len(reports)  # nothing redone
    assert rows_of(first) == rows_of(again)
