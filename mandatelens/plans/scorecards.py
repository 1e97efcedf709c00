"""Scorecards for many parameters at once: as of a date, as of every month
end, per business quarter, and for every slice choice.

None of these loops over parameters on the driver. The as-of history gives
each daily cube row the few month ends whose trailing periods can contain
its dates (at most three per date, plus the anchor) and aggregates by as-of
date, so the work is a bounded fan-out of rows instead of one pass per
month. The all-slices cards aggregate every (region, practice) cell and its
roll-ups with grouping sets in one pass. All of them work on the daily cube
of `operators.kpis`, so the engagement rows are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import kpis, periods
from ..schema import REPORT_TIMEFRAMES
from ..session import checkpointed
from .dataset import load_dataset

RAW_CARD_COLUMNS = ("position", "title", "cur_value", "prev_value", "delta")


def kpi_scorecard_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, timeframe="month", region=None, practice=None
) -> DataFrame:
    """KPI cards as they stood on `as_of` (default: the anchor): bounds count
    back from that date and the current period ends on it. A literal date
    gives literal bounds."""
    cube = kpis.kpi_cube(load_dataset(spark, data_dir).engagements)
    if as_of is None:
        rows = kpis.cube_with_bounds(cube, timeframe).withColumn("cap_date", F.col("anchor_date"))
    else:
        rows = periods.with_bounds(cube, periods.literal_bounds(spark, as_of, timeframe))
    sliced = kpis.cube_slice(rows, region, practice)
    aggs = kpis.cube_kpi_aggregates(sliced, capped=True)
    return kpis.kpi_cards(kpis.kpi_values(aggs), labels=False).select(*RAW_CARD_COLUMNS)


def _month_ends_around(d: Column) -> list[Column]:
    # Month ends whose trailing month (current) or the month before it
    # (previous) can contain date d: the end of d's month and the next two.
    return [F.last_day(F.add_months(d, k)) for k in (0, 1, 2)]


def monthly_kpi_history(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    """Monthly KPI cards as of every month end from the first start month to
    the month before the anchor's month, then as of the anchor.

    Works on the daily cube: each cube row goes only to the month ends whose
    periods can contain its date (at most three) and to the anchor."""
    cube = kpis.kpi_cube(load_dataset(spark, data_dir).engagements)
    first = F.min(F.when(F.col("kind") == "start", F.col("d")))
    calendar = periods.month_ends_between(cube.agg(first.alias("first"), F.max("d").alias("anchor_date")))
    bounds_cols = [
        F.add_months(F.col("as_of"), -1).alias("cur_start"),
        F.add_months(F.col("as_of"), -2).alias("prev_start"),
        F.col("as_of").alias("cap_date"),
    ]
    with_anchor = kpis.cube_slice(cube.withColumn("_anchor", F.max("d").over(Window.partitionBy())), region, practice)
    candidates = F.array_distinct(F.array(*_month_ends_around(F.col("d")), F.col("_anchor")))
    fanned = (
        with_anchor.select("*", F.explode(candidates).alias("as_of"))
        .join(F.broadcast(calendar), "as_of", "left_semi")
        .select("*", *bounds_cols)
    )
    aggs = calendar.join(kpis.cube_kpi_aggregates(fanned, ["as_of"], capped=True), "as_of", "left")
    cards = kpis.kpi_cards(kpis.kpi_values(aggs, keep=["as_of"]), keep=["as_of"], labels=False)
    return cards.select("as_of", *RAW_CARD_COLUMNS)


def business_quarter_scorecard(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    """The KPI cards of every calendar quarter against the quarter before, from
    the first start date to the anchor. The last quarter may be unfinished.

    The calendar covers all clean engagements, so a slice keeps its empty
    quarters. The cube is written once, as the calendar and the cards both read
    it; each of its rows counts in its own quarter and as the past of the next."""
    cube = checkpointed(kpis.kpi_cube(load_dataset(spark, data_dir).engagements), "kpi-cube")
    span = cube.agg(F.min(F.when(F.col("kind") == "start", F.col("d"))).alias("first"), F.max("d").alias("last"))
    quarters = F.sequence(F.trunc("first", "quarter"), F.trunc("last", "quarter"), F.expr("INTERVAL 3 MONTH"))
    calendar = span.select(F.explode(quarters).alias("quarter_start"))
    own = F.trunc("d", "quarter")
    fanned = (
        kpis.cube_slice(cube, region, practice)
        .select("*", F.explode(F.array(own, F.add_months(own, 3))).alias("quarter_start"))
        .select("*", F.col("quarter_start").alias("cur_start"), F.add_months("quarter_start", -3).alias("prev_start"))
    )
    keys = ["quarter_start"]
    aggs = calendar.join(kpis.cube_kpi_aggregates(fanned, keys), keys, "left")
    return kpis.kpi_cards(kpis.kpi_values(aggs, keep=keys), keep=keys, labels=False)


def kpi_scorecard_all_slices(spark: SparkSession, data_dir: str, timeframes=REPORT_TIMEFRAMES) -> DataFrame:
    """The six cards for every timeframe, region choice and practice choice
    ('all' included), zeros for empty slices, from one pass over the cube."""
    engagements = load_dataset(spark, data_dir).engagements
    cube = kpis.kpi_cube(engagements)
    anchored = cube.withColumn("_anchor", F.max("d").over(Window.partitionBy()))
    # One copy of each (small) cube row per timeframe, with its bounds.
    per_tf = F.array(*[F.struct(F.lit(tf).alias("timeframe"), *periods.bounds_columns(F.col("_anchor"), tf)) for tf in timeframes])
    rows = anchored.select("*", F.inline(per_tf))
    sets = [["timeframe", "region", "practice"], ["timeframe", "region"], ["timeframe", "practice"], ["timeframe"]]
    grouped = rows.groupingSets(sets, "timeframe", "region", "practice").agg(
        *kpis.cube_period_aggregates(False), F.grouping("region").alias("_gr"), F.grouping("practice").alias("_gp")
    )
    # Roll-up levels become 'all'; a genuine null region or practice is not a
    # selector choice, so those cells are dropped.
    region = F.when(F.col("_gr") == 1, F.lit("all")).otherwise(F.col("region"))
    practice = F.when(F.col("_gp") == 1, F.lit("all")).otherwise(F.col("practice"))
    cells = grouped.select("*", region.alias("_r"), practice.alias("_p")).where(
        F.col("_r").isNotNull() & F.col("_p").isNotNull()
    ).drop("region", "practice", "_gr", "_gp").withColumnRenamed("_r", "region").withColumnRenamed("_p", "practice")
    tfs = spark.createDataFrame([(t,) for t in timeframes], "timeframe string")
    # Selector choices are the values of all clean rows, dated or not. The
    # output is the full grid of choices, which is what the precomputed cards
    # must cover; both sides are distinct-value lists of one dimension.
    every = spark.createDataFrame([("all",)], "choice string")
    regions, practices = (
        engagements.where(F.col(c).isNotNull()).select(c).union(every).distinct() for c in ("region", "practice")
    )
    grid = tfs.crossJoin(regions).crossJoin(practices)
    keys = ["timeframe", "region", "practice"]
    aggs = grid.join(cells, keys, "left")
    cards = kpis.kpi_cards(kpis.kpi_values(aggs, keep=keys), keep=keys, labels=False)
    return cards.select(*keys, *RAW_CARD_COLUMNS)
