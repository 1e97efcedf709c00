"""Quantiles against exact ranks, forecast against a known series and held-out months."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from data_folder import data_root
from mandatelens.operators import forecast, periods
from mandatelens.plans.dataset import load_dataset


def test_quantiles_within_five_percent_of_exact(spark):
    d = os.path.join(data_root(), "sf0.01")
    ds = load_dataset(spark, d)
    for tf in ("month", "year"):
        rows = periods.with_bounds(ds.engagements, ds.bounds(tf))
        got = {r.period: r for r in forecast.time_to_close_quantiles(rows).collect()}
        data = rows.where((F.col("status") == "Closed") & F.col("start_date").isNotNull()).select(
            periods.period_of(F.col("close_date")).alias("period"), F.datediff("close_date", "start_date").alias("days")
        )
        for period in ("current", "previous"):
            days = sorted(r.days for r in data.where(F.col("period") == period).collect())
            assert got[period].n == len(days)
            for q, col in ((0.5, "p50"), (0.9, "p90")):
                exact = days[math.ceil(q * len(days)) - 1]
                assert abs(getattr(got[period], col) - exact) <= 0.05 * abs(exact)


def test_forecast_recovers_a_linear_series(spark):
    start = dt.date(2020, 1, 1)
    hist = spark.createDataFrame(
        [(dt.date(start.year + (start.month - 1 + k) // 12, (start.month - 1 + k) % 12 + 1, 1), 100.0 + 5.0 * k) for k in range(36)],
        "month date, revenue double",
    )
    got = [(r.month_start, round(r.forecast_revenue, 6)) for r in forecast.forecast_revenue(hist, 3).orderBy("horizon").collect()]
    assert got == [(dt.date(2023, 1, 1), 280.0), (dt.date(2023, 2, 1), 285.0), (dt.date(2023, 3, 1), 290.0)]


def test_forecast_holds_out_well(spark):
    d = os.path.join(data_root(), "sf0.01")
    hist = forecast.monthly_revenue(load_dataset(spark, d).engagements)
    errors = [r.abs_pct_error for r in forecast.backtest(hist, 6).collect()]
    assert len(errors) == 6
    assert sum(errors) / len(errors) < 0.25


def test_forecast_per_region(spark):
    from mandatelens.plans import dashboard

    d = os.path.join(data_root(), "sf0.01")
    rows = dashboard.revenue_forecast(spark, d, horizon=2, by="region").collect()
    regions = {r.region for r in load_dataset(spark, d).engagements.where("region is not null").select("region").distinct().collect()}
    assert {r.region for r in rows} == regions
    assert len(rows) == 2 * len(regions)
    assert all(r.forecast_revenue >= 0 for r in rows)


def test_forecast_ignores_an_unfinished_month_and_keeps_old_ones(spark):
    months = [(dt.date(2020 + k // 12, k % 12 + 1, 1), 100.0) for k in range(48)] + [(dt.date(2024, 1, 1), 4.0)]
    hist = spark.createDataFrame(months, "month date, revenue double")
    until = spark.createDataFrame([(dt.date(2024, 1, 2),)], "anchor_date date")
    rows = forecast.forecast_revenue(forecast.whole_months(hist, until), 2).orderBy("horizon").collect()
    assert [(r.month_start, round(r.forecast_revenue, 6)) for r in rows] == [(dt.date(2024, 1, 1), 100.0), (dt.date(2024, 2, 1), 100.0)]
