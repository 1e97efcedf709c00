"""Anchor date, trailing-period bounds, slicing and period labels.

Periods are trailing, not calendar: the current one starts a week, month,
quarter or year before the anchor and has no upper bound; the previous one is
the same length before it. Both bounds are counted from the anchor directly
(2024-03-31 minus two months is 01-31, while minus one month twice is 01-29).

The anchor is derived from the data, so bounds travel as a one-row DataFrame
that is broadcast into the plans (a proven size of one row). A caller who
knows the date can pass a literal `as_of` instead; the bounds are then
literals that reach the scan as filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TIMEFRAMES


def check_timeframe(timeframe: str) -> str:
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {sorted(TIMEFRAMES)}")
    return timeframe


def anchor_date(engagements: DataFrame) -> DataFrame:
    """One row: the latest start or close date, null if there is none."""
    return engagements.agg(
        F.greatest(F.max("start_date"), F.max("close_date")).alias("anchor_date")
    )


def step_back(anchor: Column, timeframe: str, steps_index: int) -> Column:
    unit, cur, prev = TIMEFRAMES[check_timeframe(timeframe)]
    n = (cur, prev)[steps_index]
    if unit == "day":
        return F.date_sub(anchor, n)
    return F.add_months(anchor, -n)


def bounds_columns(anchor: Column, timeframe: str) -> list[Column]:
    return [
        step_back(anchor, timeframe, 0).alias("cur_start"),
        step_back(anchor, timeframe, 1).alias("prev_start"),
    ]


def bounds_for_timeframe_column(anchor: Column, timeframe: Column) -> list[Column]:
    """`cur_start` and `prev_start` for a timeframe held in a column; null for
    an unknown timeframe."""
    cur = prev = None
    for tf in TIMEFRAMES:
        c, p = step_back(anchor, tf, 0), step_back(anchor, tf, 1)
        cur = (F.when if cur is None else cur.when)(timeframe == tf, c)
        prev = (F.when if prev is None else prev.when)(timeframe == tf, p)
    return [cur.alias("cur_start"), prev.alias("prev_start")]


def timeframe_bounds(anchor: DataFrame, timeframe: str) -> DataFrame:
    """One row `(anchor_date, cur_start, prev_start)` for a timeframe."""
    return anchor.select("anchor_date", *bounds_columns(F.col("anchor_date"), timeframe))


def all_timeframe_bounds(anchor: DataFrame, timeframes=tuple(TIMEFRAMES)) -> DataFrame:
    """One row per timeframe with its bounds, from one anchor row."""
    a = F.col("anchor_date")
    rows = F.array(*[F.struct(F.lit(tf).alias("timeframe"), *bounds_columns(a, tf)) for tf in timeframes])
    return anchor.select("anchor_date", F.inline(rows)).select("timeframe", "anchor_date", "cur_start", "prev_start")


def month_ends(engagements: DataFrame) -> DataFrame:
    """`as_of`: the last day of every month from that of the first start date to
    the month before the anchor's, and then the anchor itself."""
    return month_ends_between(
        engagements.agg(F.min("start_date").alias("first"), F.greatest(F.max("start_date"), F.max("close_date")).alias("anchor_date"))
    )


def month_ends_between(span: DataFrame) -> DataFrame:
    """`month_ends` of one row `(first, anchor_date)`."""
    first, last = F.trunc("first", "month"), F.trunc(F.add_months("anchor_date", -1), "month")
    months = F.when(first <= last, F.transform(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m)))
    days = F.concat(F.coalesce(months, F.array().cast("array<date>")), F.array("anchor_date"))
    return span.select(F.explode(days).alias("as_of")).where("as_of IS NOT NULL").distinct()


def literal_bounds(spark: SparkSession, as_of: dt.date, timeframe: str) -> DataFrame:
    """Bounds from a literal date, capped at that date."""
    a = F.lit(as_of).cast("date")
    return spark.range(1).select(a.alias("anchor_date"), *bounds_columns(a, timeframe), a.alias("cap_date"))


def _active(value) -> bool:
    return value is not None and value != "" and value != "all"


def slice_filter(engagements: DataFrame, region: str | None = None, practice: str | None = None) -> DataFrame:
    """Keep rows of one region and one practice; None, '' or 'all' skips that
    filter (keeping null values). A skipped filter is left out of the plan."""
    out = engagements
    if _active(region):
        out = out.where(F.col("region") == F.lit(region))
    if _active(practice):
        out = out.where(F.col("practice") == F.lit(practice))
    return out


def in_current(c: Column, cap: Column | None = None) -> Column:
    cond = c >= F.col("cur_start")
    if cap is not None:
        cond = cond & (c <= cap)
    return cond


def in_previous(c: Column) -> Column:
    return (c >= F.col("prev_start")) & (c < F.col("cur_start"))


def with_bounds(engagements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row bounds to every row (a broadcast of one row)."""
    return engagements.crossJoin(F.broadcast(bounds))


def period_of(c: Column, capped: bool = False) -> Column:
    cap = F.col("cap_date") if capped else None
    return F.when(in_current(c, cap), F.lit("current")).when(in_previous(c), F.lit("previous"))


def period_split(sliced: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each sliced row labelled by close-date and start-date period."""
    return with_bounds(sliced, bounds).select(
        "row_seq",
        period_of(F.col("close_date")).alias("close_period"),
        period_of(F.col("start_date")).alias("start_period"),
    )
