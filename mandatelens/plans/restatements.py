"""Which requested reports later changes have overtaken.

The KPI cards of every requested report are computed twice for the same days:
from the engagement export, as reported, and from the engagements as the change
feed has left them. Both states are first reduced to daily sums, whose size
depends on the calendar and the categories only, and those are copied to the
reports whose slice holds them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, kpis
from ..schema import TIMEFRAMES
from ..session import checkpointed
from ..sources import exports
from . import report
from .dataset import load_exports

STATES = ("reported", "current")


def restatements(requests: DataFrame, clean: DataFrame, anchor: DataFrame, current: DataFrame) -> DataFrame:
    """One row for each distinct report of the valid `requests` and each KPI card:
    its value from `clean` rows, its value from `current` ones, and whether they
    differ. Dates after the anchor count in neither."""
    valid = requests.where(F.col("timeframe").isin(list(TIMEFRAMES)))
    asked = valid.select(report.report_id(*(F.col(c) for c in ("timeframe", "region", "practice"))).alias("report_id")).groupBy("report_id").agg(F.count("*").alias("requests"))
    specs = checkpointed(report.distinct_reports(valid), "reports")
    bounded = report.report_bounds(anchor, specs).crossJoin(F.broadcast(anchor.select(F.col("anchor_date").alias("cap_date"))))
    bounded = checkpointed(bounded, "report-bounds")

    cubes = (kpis.kpi_cube(rows).withColumn("state", F.lit(state)) for state, rows in zip(STATES, (clean, current)))
    useful = checkpointed(report.useful_rows(reduce(DataFrame.unionByName, cubes), bounded), "kpi-days")
    keys = [*report.KEYS, "state"]
    sums = kpis.cube_kpi_aggregates(report.expand_to_reports(useful, bounded), keys, capped=True)
    every = specs.select(*report.KEYS, F.explode(F.array(*map(F.lit, STATES))).alias("state"))  # slices without data too
    cards = kpis.kpi_cards(kpis.kpi_values(every.join(sums, keys, "left"), keep=keys), keep=keys, labels=False)
    value = lambda state: F.max(F.when(F.col("state") == state, F.col("cur_value"))).alias(f"{state}_value")
    both = cards.groupBy("report_id", "position", "title").agg(*map(value, STATES))
    return both.join(specs, "report_id").join(asked, "report_id").select(
        "timeframe",
        *(F.coalesce(c, F.lit("all")).alias(c) for c in ("region", "practice")),
        "position",
        "title",
        "requests",
        "reported_value",
        "current_value",
        (F.col("reported_value") != F.col("current_value")).alias("changed"),
    )


def current_rows(typed_engagements: DataFrame, typed_updates: DataFrame) -> DataFrame:
    """Engagements after all changes, without those marked open and closed at once."""
    broken = F.col("status").eqNullSafe("Open") & F.col("close_date").isNotNull()
    return changes.upsert(typed_engagements, typed_updates).where(~broken)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI values of all requested reports, as reported and after later changes."""
    ds = load_exports(spark, data_dir)
    updates = exports.type_updates(exports.read_table(spark, data_dir, "engagement_updates"))
    return restatements(exports.read_table(spark, data_dir, "report_requests"), ds.engagements, ds.anchor, current_rows(ds.raw_engagements, updates))
