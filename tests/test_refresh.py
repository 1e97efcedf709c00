"""The nightly refresh renews the reports that new changes alter, and only those."""

import datetime as dt

from compare import rows_of
from mandatelens.plans import refresh
from mandatelens.plans import report as R
from mandatelens.plans.restatements import current_rows
from mandatelens.plans.dataset import build_dataset
from mandatelens.sources import exports

ENGAGEMENTS = "engagement_id string, status string, start_date string, close_date string, fee_kEUR string, region string, country string, practice string, level string, client_size string, lead_partner string, row_seq bigint"
MILESTONES = "engagement_id string, milestone string, milestone_date string, candidate_count string, notes string, row_seq bigint"
UPDATES = "engagement_id string, change_type string, status string, close_date string, fee_kEUR string, lead_partner string, extracted_at timestamp, row_seq bigint"
REQUESTS = "request_id bigint, requested_at timestamp, timeframe string, region string, practice string, requested_by string"


def test_only_altered_reports_are_renewed(spark, tmp_path):
    # Made-up engagements of two regions; only those of one change on the second night.
    folder, out = str(tmp_path), str(tmp_path / "out")

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    put("engagements", [(f"E{i}", "Closed", "2024-01-01", "2024-03-01", "10", r, "UK", "Tech", "VP", "Small", "P", i) for i, r in enumerate(["North", "North", "South"])], ENGAGEMENTS)
    put("milestones", [("E0", "Kickoff", "2024-01-02", "5", None, 1), ("E2", "Kickoff", "2024-01-02", "7", None, 2)], MILESTONES)
    put("report_requests", [(i, None, t, r, None, "user") for i, (t, r) in enumerate([("month", "North"), ("month", "South"), ("month", ""), ("month", "all"), ("never", None)])], REQUESTS)
    first = ("E1", "upsert", "Closed", "2024-03-01", "20", "P", dt.datetime(2024, 4, 1, 12), 1)
    second = ("E0", "upsert", "Closed", "2024-03-01", "35", "P", dt.datetime(2024, 4, 2, 12), 2)

    nights = []
    for day, feed in ((1, [first]), (2, [first, second])):
        put("engagement_updates", feed, UPDATES)
        rows = refresh.nightly_report_refresh(spark, folder, report_date=dt.date(2024, 4, day), out_dir=out).collect()
        assert len(rows) == 3 * len(R.SECTION_NAMES)
        nights.append({(r.region, r.section) for r in rows if r.changed})
        assert all(r.rows_before == r.rows_after for r in rows)
    fees = {(region, section) for region in ("North", "all") for section in ("kpis", "revenue_by_country", "revenue_trend")}
    assert nights == [fees, fees]

    dates = {region: R.read_header(spark, out, "month", region).first().report_date.day for region in ("North", "South", None)}
    assert dates == {"North": 2, "South": 1, None: 2}
    typed = exports.type_engagements(exports.read_table(spark, folder, "engagements"))
    updates = exports.type_updates(exports.read_table(spark, folder, "engagement_updates"))
    ds = build_dataset(current_rows(typed, updates).drop("updated_at"), exports.type_milestones(exports.read_table(spark, folder, "milestones")))
    for region in dates:
        expected = R.bundle_long(R.report_sections(ds, R.single_spec(spark, "month", region, None))).where("section = 'kpis'")
        found = R.read_section(spark, out, "kpis", "month", region)
        assert rows_of(found.collect()) == rows_of(expected.select(*found.columns).collect())


def test_comparison_allows_for_rounding_only(spark):
    schema = "report_id string, section string, item string, key string, metric string, value double, label string"
    before = [("r", "a", "1", "x", "m", 1.0, None), ("r", "b", "1", "x", "m", 1.0, None), ("r", "c", "1", "x", "m", None, "t"), ("r", "d", "1", "x", "m", 0.0, None)]
    after = [("r", "a", "1", "x", "m", 1.0 + 1e-12, None), ("r", "b", "1", "x", "m", 1.001, None), ("r", "c", "2", "x", "m", None, "t"), ("r", "e", "1", "x", "m", None, None)]
    found = refresh.compare_sections(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {r.section: (r.rows_before, r.rows_after, r.changed) for r in found} == {
        "a": (1, 1, False), "b": (1, 1, True), "c": (1, 1, True), "d": (1, 0, True), "e": (0, 1, True)
    }
