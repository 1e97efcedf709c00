"""Streaming jobs end where the batch jobs end, also across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of
from mandatelens.operators import changes, quality
from mandatelens.sources import exports
from mandatelens.streaming import jobs

T = dt.datetime

UPD_SCHEMA = ("engagement_id string, status string, close_date string, fee_kEUR string, lead_partner string, "
              "change_type string, extracted_at timestamp, row_seq bigint")
ENG_SCHEMA = ("engagement_id string, status string, start_date string, close_date string, fee_kEUR string, region string, "
              "country string, practice string, level string, client_size string, lead_partner string, row_seq bigint")

ENGAGEMENTS = [
    ("A", "Open", "2024-01-01", "2024-02-01", "10", "EMEA", "UK", "Tech", "VP", "Small", "P1", 1),
    ("B", "Closed", "2024-01-02", None, "20", "EMEA", "UK", "Tech", "VP", "Small", "NA", 2),
    ("C", "Closed", "2024-01-03", "2024-03-01", "30", "EMEA", "UK", "Tech", "VP", "Small", "P3", 3),
    (None, "Open", "2024-01-04", None, "40", "EMEA", "UK", "Tech", "VP", "Small", "", 4),
]
# Made-up change records, arriving in row_seq order; some are late or repeated.
FEED = [
    ("A", "Closed", "2024-05-01", "12", "P1", "upsert", T(2024, 5, 2, 9), 1),
    ("B", None, None, None, None, "delete", T(2024, 5, 3, 9), 2),
    ("A", "Open", None, "12", "P1", "upsert", T(2024, 4, 3, 9), 3),
    ("B", "Open", None, "20", "P2", "upsert", T(2024, 4, 20, 9), 4),
    ("A", "Closed", "2024-05-01", "12", "P1", "upsert", T(2024, 5, 2, 9), 1),
    ("D", "Open", None, "7", "P4", "upsert", T(2024, 5, 4, 9), 5),
    ("C", "Cancelled", "2024-03-01", "30", "P9", "upsert", T(2024, 5, 4, 10), 6),
]


def _arrive(spark, rows, schema, folder, start):
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).coalesce(1).write.parquet(f"{folder}/arrival={start + i:05d}")


def test_state_survives_restart(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    eng = exports.type_engagements(spark.createDataFrame(ENGAGEMENTS, ENG_SCHEMA))
    like = spark.createDataFrame([], UPD_SCHEMA)
    _arrive(spark, FEED[:3], UPD_SCHEMA, src, 0)
    jobs.run_to_end(jobs.start_engagement_state(jobs.read_arrivals(spark, src, like), eng, out, chk))
    _arrive(spark, FEED[3:], UPD_SCHEMA, src, 3)
    jobs.run_to_end(jobs.start_engagement_state(jobs.read_arrivals(spark, src, like), eng, out, chk))
    got = jobs.engagement_state_table(spark, out)
    want = changes.upsert(eng, exports.type_updates(spark.createDataFrame(FEED, UPD_SCHEMA)))
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_state_takes_lines_of_a_later_export(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    # Made-up lines of a changed and a new engagement.
    later = [(i, "Open", "2024-03-01", None, "50", "APAC", "JP", "Tech", "VP", "Large", "P7", n) for i, n in (("A", 5), ("E", 6))]
    old, new = (exports.type_engagements(spark.createDataFrame(r, ENG_SCHEMA)) for r in (ENGAGEMENTS, ENGAGEMENTS + later))
    like = spark.createDataFrame([], UPD_SCHEMA)
    _arrive(spark, FEED[:2], UPD_SCHEMA, src, 0)
    for eng in (old, new):
        jobs.run_to_end(jobs.start_engagement_state(jobs.read_arrivals(spark, src, like), eng, out, chk))
    got = jobs.engagement_state_table(spark, out)
    want = changes.upsert(new, exports.type_updates(spark.createDataFrame(FEED[:2], UPD_SCHEMA)))
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_state_with_a_new_checkpoint(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    eng = exports.type_engagements(spark.createDataFrame(ENGAGEMENTS, ENG_SCHEMA))
    like = spark.createDataFrame([], UPD_SCHEMA)
    _arrive(spark, FEED[:2], UPD_SCHEMA, src, 0)
    jobs.run_to_end(jobs.start_engagement_state(jobs.read_arrivals(spark, src, like), eng, out, str(tmp_path / "first")))
    later = str(tmp_path / "later")
    _arrive(spark, FEED[2:], UPD_SCHEMA, later, 0)
    jobs.run_to_end(jobs.start_engagement_state(jobs.read_arrivals(spark, later, like, 2), eng, out, str(tmp_path / "second")))
    got = jobs.engagement_state_table(spark, out)
    want = changes.upsert(eng, exports.type_updates(spark.createDataFrame(FEED, UPD_SCHEMA)))
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_findings_exactly_once_across_restart(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    like = spark.createDataFrame([], ENG_SCHEMA)
    _arrive(spark, ENGAGEMENTS[:2], ENG_SCHEMA, src, 0)
    jobs.run_to_end(jobs.start_quality_findings(jobs.read_arrivals(spark, src, like), out, chk))
    jobs.run_to_end(jobs.start_quality_findings(jobs.read_arrivals(spark, src, like), out, chk))  # nothing new
    _arrive(spark, ENGAGEMENTS[2:], ENG_SCHEMA, src, 2)
    jobs.run_to_end(jobs.start_quality_findings(jobs.read_arrivals(spark, src, like), out, chk))
    got = rows_of(jobs.quality_findings_table(spark, out).collect())
    want = rows_of(quality.quality_findings(exports.type_engagements(spark.createDataFrame(ENGAGEMENTS, ENG_SCHEMA))).collect())
    assert got == want and len(got) == 4


def test_daily_status_counts_distinct_engagements(spark, tmp_path):
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    like = spark.createDataFrame([], UPD_SCHEMA)
    _arrive(spark, FEED[:4], UPD_SCHEMA, src, 0)
    jobs.run_to_end(jobs.start_daily_status_changes(jobs.read_arrivals(spark, src, like), out, chk))
    _arrive(spark, FEED[4:], UPD_SCHEMA, src, 4)
    jobs.run_to_end(jobs.start_daily_status_changes(jobs.read_arrivals(spark, src, like), out, chk))
    very_late = ("A", "On Hold", None, "12", "P1", "upsert", T(2021, 1, 1, 9), 7)  # made up, like the feed
    _arrive(spark, [very_late], UPD_SCHEMA, src, 7)
    for checkpoint in (chk, chk + "-new"):  # the new checkpoint reads everything again
        jobs.run_to_end(jobs.start_daily_status_changes(jobs.read_arrivals(spark, src, like), out, checkpoint))
    got = {(r.day.isoformat(), r.status): r.engagements for r in jobs.daily_status_changes_table(spark, out).collect()}
    assert got == {
        ("2021-01-01", "On Hold"): 1,
        ("2024-05-02", "Closed"): 1,  # the repeated record counts once
        ("2024-04-03", "Open"): 1,  # 29 days late, still counted
        ("2024-04-20", "Open"): 1,
        ("2024-05-04", "Open"): 1,
        ("2024-05-04", "Cancelled"): 1,
    }


def test_stored_status_changes_are_not_broadcast(spark, tmp_path, monkeypatch):
    plans, publish = [], jobs._publish_batch

    def noting(out_dir, item, checkpoint, result):
        def noted(spark, batch):
            df = result(spark, batch)
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return df

        return publish(out_dir, item, checkpoint, noted)

    monkeypatch.setattr(jobs, "_publish_batch", noting)
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    _arrive(spark, [FEED[0], FEED[4]], UPD_SCHEMA, src, 0)
    jobs.run_to_end(jobs.start_daily_status_changes(jobs.read_arrivals(spark, src, spark.createDataFrame([], UPD_SCHEMA)), out, chk))
    assert len(plans) == 2
    assert "SortMergeJoin" in plans[1] and "Broadcast" not in plans[1]


def test_funnel_stream_matches_batch(spark, tmp_path):
    from mandatelens.operators import stages

    ms_schema = "engagement_id string, milestone string, milestone_date string, candidate_count string, notes string, row_seq bigint"
    ms_rows = [
        ("C", "Kickoff", "2024-01-03", "10", None, 1),
        ("C", "Longlist", "2024-01-09", "4", None, 2),
        ("A", "Kickoff", "2024-01-01", "99", None, 3),  # flagged engagement: excluded
        ("C", "Kickoff", "2024-01-04", "NA", None, 4),
        ("X", "Kickoff", "2024-01-04", "50", None, 5),  # not in the cohort
        ("C", "Longlist", "2024-01-10", "5", None, 6),
    ]
    src, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    _arrive(spark, ms_rows, ms_schema, src, 0)
    eng = exports.type_engagements(spark.createDataFrame(ENGAGEMENTS, ENG_SCHEMA))
    flagged = quality.flagged_ids(eng)
    cohort = eng.where(F.col("engagement_id") == "C")
    like = spark.createDataFrame([], ms_schema)
    jobs.run_to_end(jobs.start_funnel(jobs.read_arrivals(spark, src, like, 2), flagged, cohort, out, chk))
    got = {r.stage: r.mean_candidates for r in jobs.latest_table(spark, out, jobs.FUNNEL_ITEM).collect()}
    assert got == {"Kickoff": 10.0, "Longlist": 4.5}
    typed = quality.exclude_ids(exports.type_milestones(spark.createDataFrame(ms_rows, ms_schema)), flagged)
    facts = stages.cohort_facts(stages.cohort_ids(cohort), stages.milestone_facts(typed))
    assert {r.stage: r.mean_candidates for r in stages.funnel_stage_means(facts).collect()} == got
