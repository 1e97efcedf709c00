"""Overtaken reports equal two full scorecards, and the forecast's back-test
sees no later rows."""

import os

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from mandatelens.operators import forecast, kpis, periods
from mandatelens.plans import dashboard, restatements
from mandatelens.plans.dataset import load_exports
from mandatelens.sources import exports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_equal_two_scorecards(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = restatements.report_restatements(spark, data_dir).collect()
    requests = spark.read.parquet(f"{data_dir}/report_requests.parquet").collect()
    plain = lambda x: "all" if x in (None, "", "all") else x
    asked = [(r.timeframe, plain(r.region), plain(r.practice)) for r in requests if r.timeframe in ("week", "month", "quarter", "year")]
    found = {(r.timeframe, r.region, r.practice, r.position): r for r in rows}
    assert len(found) == len(rows) == 6 * len(set(asked))
    assert all(r.requests == asked.count((r.timeframe, r.region, r.practice)) and r.changed == (r.reported_value != r.current_value) for r in rows)

    ds = load_exports(spark, data_dir)
    updates = exports.type_updates(exports.read_table(spark, data_dir, "engagement_updates"))
    current = restatements.current_rows(ds.raw_engagements, updates)
    anchor = ds.anchor.first()["anchor_date"]
    for timeframe, region, practice in sorted(set(asked))[:: max(1, len(set(asked)) // 3)]:
        reported = dashboard.kpi_scorecard(spark, data_dir, timeframe, region, practice)
        later = kpis.kpi_scorecard(periods.slice_filter(current, region, practice), periods.literal_bounds(spark, anchor, timeframe))
        for name, cards in (("reported_value", reported), ("current_value", later)):
            expected = {r.position: r.cur_value for r in cards.collect()}
            assert {p: found[timeframe, region, practice, p][name] for p in expected} == pytest.approx(expected)


def test_backtest_ignores_later_closings(spark, sf_mid):
    ds = load_exports(spark, sf_mid)
    rows = ds.engagements.select("close_date", "fee_kEUR").cache()
    history = forecast.finished_months(rows, ds.anchor)
    whole = {r.month_start: r for r in forecast.rolling_backtest(history).collect()}
    months = {r.month: r.revenue for r in history.collect()}
    assert sorted(whole) == sorted(months)[12:]
    assert all(r.actual == months[m] and r.error == r.forecast - r.actual for m, r in whole.items())
    cut = sorted(whole)[len(whole) // 2]
    part = forecast.rolling_backtest(forecast.finished_months(rows.where(F.col("close_date") < F.lit(cut)), ds.anchor))
    assert part.where(F.col("month_start") == F.lit(cut)).first().forecast == pytest.approx(whole[cut].forecast)
    # Better than last year's revenue of the same month.
    last_year = sum(abs(months[m] - months[m.replace(year=m.year - 1)]) for m in whole)
    assert sum(abs(r.error) for r in whole.values()) < last_year


def test_backtest_of_a_short_history(spark):
    anchor = spark.sql("SELECT date'2024-03-05' AS anchor_date")
    rows = spark.sql("SELECT date'2024-01-05' AS close_date, 5.0 AS fee_kEUR")
    assert forecast.finished_months(rows, anchor).count() == 2
    assert forecast.rolling_backtest(forecast.finished_months(rows, anchor)).count() == 0
    assert forecast.finished_months(rows.limit(0), anchor).count() == 0
