"""Chances of completion: held-out accuracy, and no look at what came later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mandatelens.operators import outlook
from mandatelens.plans import dashboard
from mandatelens.plans.dataset import load_exports

DAY = dt.date(2023, 12, 31)


def chances(ds, day=DAY):
    as_of = ds.spark.range(1).select(F.lit(day).alias("anchor_date"))
    known = outlook.known_on(ds.engagements, as_of)
    found = outlook.completion_outlook(known, outlook.progress(known, ds.milestones, as_of))
    return {r.row_seq: r.completion_probability for r in found.collect()}


def test_chances_beat_the_overall_share(spark, sf_mid):
    ds = load_exports(spark, sf_mid)
    rows = ds.engagements.where("close_date IS NOT NULL AND status IN ('Closed', 'Cancelled')").collect()
    past = [r.status == "Closed" for r in rows if r.close_date <= DAY]
    share = sum(past) / len(past)
    found = chances(ds)
    later = [(found[r.row_seq], r.status == "Closed") for r in rows if r.row_seq in found]
    assert len(later) > 300
    error = sum((p - y) ** 2 for p, y in later)
    assert error < 0.95 * sum((share - y) ** 2 for _, y in later)


def test_later_events_change_nothing(spark, sf_small):
    ds = load_exports(spark, sf_small)
    later = F.col("close_date") > F.lit(DAY)
    swapped = F.when(later & (F.col("status") == "Closed"), "Cancelled").when(later & (F.col("status") == "Cancelled"), "Closed").otherwise(F.col("status"))
    engagements = ds.engagements.withColumn("status", swapped).where(F.col("start_date") <= F.lit(DAY))
    milestones = ds.milestones.where(F.col("milestone_date") <= F.lit(DAY))
    blind = type(ds)(**{**vars(ds), "engagements": engagements, "milestones": milestones})
    assert chances(ds) == pytest.approx(chances(blind))


def test_days_are_counted_per_state(spark):
    date = lambda text: text and dt.date.fromisoformat(text)
    lines = [
        (1, "A", "Closed", "2024-01-01", "2024-01-31"),
        (2, "B", "Cancelled", "2024-01-01", "2024-01-11"),
        (3, "C", "Open", "2024-01-20", None),
        (4, None, None, "2024-01-20", None),
        (5, "D", "Closed", "2024-01-20", None),  # ended on an unknown day
        (6, "E", "Open", "2024-03-01", None),  # not started yet
        (7, "F", "Cancelled", "2024-01-20", "2024-03-01"),  # still open
    ]
    rows = spark.createDataFrame([(n, e, s, date(a), date(b), None) for n, e, s, a, b in lines], "row_seq bigint, engagement_id string, status string, start_date date, close_date date, fee_kEUR decimal(18,2)")
    steps = [("A", "Kickoff", "2024-01-11"), ("A", "Kickoff", "2024-01-11"), ("A", "Offer", None), ("B", "Offer", "2024-01-11"), ("C", "Accepted", "2024-02-20")]
    milestones = spark.createDataFrame([(e, m, date(d)) for e, m, d in steps], "engagement_id string, milestone string, milestone_date date")
    as_of = spark.sql("SELECT date'2024-02-01' AS anchor_date")
    known = outlook.known_on(rows, as_of)
    moves = outlook.progress(known, milestones, as_of)
    assert sorted(map(tuple, outlook.past_days(known, moves).collect())) == [(0, 0, 20, 10), (1, 0, 15, 15), (1, 1, 5, 5)]
    found = {r.row_seq: r.completion_probability for r in outlook.completion_outlook(known, moves).collect()}
    chance = (10 + outlook.PRIOR_DAYS * 30 / 40) / (20 + outlook.PRIOR_DAYS)
    assert found == pytest.approx({3: chance, 4: chance, 7: chance})
    none = known.where("completed IS NULL")
    assert {r.completion_probability for r in outlook.completion_outlook(none, moves).collect()} == {0.5}


def test_job_covers_all_rows_open_on_the_anchor(spark, sf_small):
    found = dashboard.completion_outlook(spark, sf_small).collect()
    active = dashboard.open_backlog_history(spark, sf_small).orderBy(F.desc("as_of")).first()
    assert len(found) == active.open_engagements
    assert all(0 <= r.completion_probability <= 1 for r in found)
