"""Time to close quantiles and a monthly revenue forecast.

Quantiles use Spark's mergeable quantile sketch (`percentile_approx`), which
is built per task and merged, so a slice of any size costs one small sketch
per task and period.

The forecast fits, per series, a linear trend by least squares over the
monthly revenue history (`regr_slope` / `regr_intercept`, both plain
aggregates) and a multiplicative seasonal index per calendar month (mean
ratio of revenue to trend), then projects the next months. Everything is an
aggregate over month buckets, whose number is the length of the history,
not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CLOSED
from . import periods


def time_to_close_quantiles(rows: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per period: exact count and approximate median and 90th percentile of
    days from start to close of 'Closed' rows closing in the period."""
    close = F.col("close_date")
    data = rows.where((F.col("status") == CLOSED) & F.col("start_date").isNotNull()).select(
        periods.period_of(close).alias("period"), F.datediff(close, F.col("start_date")).alias("days")
    )
    q = (
        data.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    frame = rows.sparkSession.createDataFrame([("current",), ("previous",)], "period string")
    return frame.join(q, "period", "left").select(
        "period",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def monthly_revenue(engagements: DataFrame, keys=()) -> DataFrame:
    """Revenue per calendar month of close date (any status), gap-filled
    with zeros between the first and last month of each series."""
    keys = list(keys)
    sums = (
        engagements.where(F.col("close_date").isNotNull())
        .groupBy(*keys, F.trunc("close_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("fee_kEUR"), F.lit(0)).cast("double").alias("revenue"))
    )
    span = sums.groupBy(*keys).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    cal = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return cal.join(sums, [*keys, "month"], "left").select(
        *keys, "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def whole_months(history: DataFrame, until) -> DataFrame:
    """`history` without the month that the date `until`, a one-row column
    `anchor_date`, has not finished."""
    end = F.broadcast(until.select(F.trunc(F.date_add("anchor_date", 1), "month").alias("_end")))
    return history.join(end, F.col("month") < F.col("_end")).drop("_end")


def forecast_revenue(history: DataFrame, horizon: int = 3, keys=()) -> DataFrame:
    """Forecast `horizon` months after the last month of each series.

    `history` is `(keys..., month, revenue)`. The forecast is the straight line
    fitted to all months plus the mean distance of its calendar month from that
    line, and never below zero. The line of a single month is its own value.
    """
    keys = list(keys)
    last = history.groupBy(*keys).agg(F.max("month").alias("_last"))
    h = history.join(last, keys, "inner") if keys else history.crossJoin(F.broadcast(last))
    t = F.months_between(F.col("month"), F.col("_last")).cast("double")  # 0 at the last month
    h = h.select(*keys, "month", "revenue", "_last", t.alias("t"))
    slope = F.coalesce(F.regr_slope("revenue", "t"), F.lit(0.0))
    fit = h.groupBy(*keys).agg(slope.alias("_b"), F.avg("revenue").alias("_mean"), F.avg("t").alias("_t"), F.max("_last").alias("_last"))
    line = lambda t: F.col("_mean") + F.col("_b") * (t - F.col("_t"))
    fitted = h.drop("_last").join(fit, keys, "inner") if keys else h.drop("_last").crossJoin(F.broadcast(fit))
    season = fitted.groupBy(*keys, F.month("month").alias("moy")).agg(F.avg(F.col("revenue") - line(F.col("t"))).alias("season"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = ahead.withColumn("month", F.add_months("_last", F.col("horizon"))).withColumn("moy", F.month("month"))
    forecast = F.greatest(line(F.col("horizon").cast("double")) + F.coalesce("season", F.lit(0.0)), F.lit(0.0))
    return ahead.join(season, [*keys, "moy"], "left").select(*keys, F.col("month").alias("month_start"), "horizon", forecast.alias("forecast_revenue"))


def finished_months(engagements: DataFrame, anchor: DataFrame) -> DataFrame:
    """`(month, revenue)` of every month from the first closing to the one before
    the anchor's, months without closings included."""
    sums = engagements.where("close_date IS NOT NULL").groupBy(F.trunc("close_date", "month").alias("month")).agg(F.sum("fee_kEUR").alias("fees"))
    span = sums.agg(F.min("month").alias("first")).crossJoin(F.broadcast(anchor))
    last = F.trunc(F.add_months("anchor_date", -1), "month")
    months = span.where(F.col("first") <= last).select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(sums, "month", "left").select("month", F.coalesce("fees", F.lit(0)).cast("double").alias("revenue"))


def rolling_backtest(history: DataFrame, least: int = 12) -> DataFrame:
    """Each month's revenue as `forecast_revenue` predicts it from the months
    before: `(month_start, actual, forecast, error)`.

    `history` must be without gaps. Every month is handed to the fits of all later
    ones, and all fits are made in one aggregation. That multiplies rows by months
    only, however many engagements stand behind them. The first `least` months are
    not predicted.
    """
    span = F.broadcast(history.agg(F.min("month").alias("first"), F.max("month").alias("last")))  # one row
    known = history.crossJoin(span).withColumn("from", F.greatest(F.add_months("month", 1), F.add_months("first", least)))
    known = known.where(F.col("from") <= F.col("last")).select("month", "revenue", F.explode(F.sequence("from", "last", F.expr("INTERVAL 1 MONTH"))).alias("target"))
    predicted = forecast_revenue(known, 1, ["target"]).select(F.col("target").alias("month"), F.col("forecast_revenue").alias("forecast"))
    error = F.col("forecast") - F.col("revenue")
    return history.join(predicted, "month").select(F.col("month").alias("month_start"), F.col("revenue").alias("actual"), "forecast", error.alias("error"))


def backtest(history: DataFrame, holdout: int = 6) -> DataFrame:
    """Forecast the last `holdout` months from the months before them and
    return `(month_start, actual, forecast, abs_pct_error)`."""
    last = history.agg(F.max("month").alias("_m"))
    cut = history.crossJoin(F.broadcast(last)).where(F.col("month") <= F.add_months("_m", -holdout)).drop("_m")
    fc = forecast_revenue(cut, holdout)
    actual = history.select(F.col("month").alias("month_start"), F.col("revenue").alias("actual"))
    return fc.join(actual, "month_start").select(
        "month_start",
        "actual",
        F.col("forecast_revenue").alias("forecast"),
        F.when(F.col("actual") != 0, F.abs(F.col("forecast_revenue") - F.col("actual")) / F.abs("actual")).alias(
            "abs_pct_error"
        ),
    )
