"""Gap-filled revenue trends of the current cohort.

Revenue is summed per bucket (a Monday-Sunday week labelled by its Sunday, or
a calendar month labelled by its first or last day) with a partial aggregate
per task. The calendar of buckets from the first to the last observed bucket
is generated from one aggregated row per key with `sequence`, so its size is
the number of buckets in the span, not the number of rows, and the sums are
joined onto it to fill empty buckets with zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stages import cohort


def week_end(d: Column) -> Column:
    """The Sunday closing the Monday-Sunday week of a date."""
    return F.next_day(F.date_sub(d, 1), "Sun")


def _filled(rows: DataFrame, bucket: Column, step: str, label: str, drop_zero_total: bool, keys=()) -> DataFrame:
    keys = list(keys)
    sums = rows.groupBy(*keys, bucket.alias("_b")).agg(F.sum(F.coalesce("fee_kEUR", F.lit(0))).alias("_rev"))
    span = sums.groupBy(*keys).agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"), F.sum("_rev").alias("_total"))
    if drop_zero_total:
        span = span.where(F.col("_total") != 0)
    calendar = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias("_b"))
    return calendar.join(sums, [*keys, "_b"], "left").select(
        *keys, F.col("_b").alias(label), F.coalesce("_rev", F.lit(0)).cast("double").alias("revenue")
    )


def revenue_trend_weekly(rows: DataFrame, keys=()) -> DataFrame:
    """Weekly cohort revenue labelled by Sunday; nothing if the total is 0."""
    return _filled(cohort(rows), week_end(F.col("close_date")), "7 DAYS", "week_end", True, keys)


def revenue_trend_monthly(rows: DataFrame, keys=()) -> DataFrame:
    """Monthly cohort revenue labelled by the first day; nothing if total is 0."""
    return _filled(cohort(rows), F.trunc(F.col("close_date"), "month"), "1 MONTH", "month_start", True, keys)


def revenue_trend_month_end(rows: DataFrame, keys=()) -> DataFrame:
    """Monthly cohort revenue labelled by the last day, even at a zero total.

    Months are generated from their first days and relabelled afterwards, since
    a month step from a last day drifts (02-29 + 1 month is 03-29).
    """
    out = _filled(cohort(rows), F.trunc(F.col("close_date"), "month"), "1 MONTH", "month_start", False, keys)
    return out.select(*keys, F.last_day("month_start").alias("month_end"), "revenue")


CALENDAR_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def revenue_so_far(engagements: DataFrame, sliced: DataFrame, timeframe: str) -> DataFrame:
    """`(day, period_start, revenue)`: the fees of `sliced` rows closed from the first
    day of the calendar period to `day`.

    There is a row for every day from the period of the first closing in all
    `engagements` to their latest date. Fees are summed per day before that.
    """
    if timeframe not in CALENDAR_MONTHS:
        raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {sorted(CALENDAR_MONTHS)}")
    period = F.trunc("day", timeframe)
    fees = sliced.where("close_date IS NOT NULL").groupBy(F.col("close_date").alias("day")).agg(F.sum("fee_kEUR").alias("fees"))
    span = engagements.agg(F.min("close_date").alias("day"), F.greatest(F.max("start_date"), F.max("close_date")).alias("last"))
    days = span.select(F.explode(F.sequence(period, "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    so_far = F.sum("fees").over(Window.partitionBy("period_start").orderBy("day"))
    revenue = F.coalesce(so_far, F.lit(0)).cast("double")
    return days.join(fees, "day", "left").withColumn("period_start", period).select("day", "period_start", revenue.alias("revenue"))


def beside_previous(so_far: DataFrame, timeframe: str) -> DataFrame:
    """`revenue_so_far` with `prev_revenue`, that of the same day of the period before, or
    of its last day if it was shorter. It is 0 before the first period."""
    start = F.add_months("period_start", -CALENDAR_MONTHS[timeframe])
    same_day = F.least(F.date_add(start, F.datediff("day", "period_start")), F.date_sub("period_start", 1))
    before = so_far.select(F.col("day").alias("same_day"), F.col("revenue").alias("prev_revenue"))
    out = so_far.withColumn("same_day", same_day).join(before, "same_day", "left")
    return out.select("day", "period_start", "revenue", F.coalesce("prev_revenue", F.lit(0.0)).alias("prev_revenue"))
