"""The nightly job: take in the newest engagement changes and renew the reports
whose content they alter.

All requested reports are computed for the engagements before and after the new
changes, each state in one pass, and compared cell by cell. Readers of the other
reports keep the export they know.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..session import checkpointed, work_dir
from ..sources import commits, exports
from . import report
from .changes import update_state
from .dataset import build_dataset


def compare_sections(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """`(report_id, section, rows_before, rows_after, changed)` of two long tables
    of reports. Their order doesn't count, nor do relative differences of numbers
    within the tolerance. A section that is empty in both has no row."""
    cell = F.struct("item", "label", "value")
    both = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    cells = both.groupBy("report_id", "section", "key", "metric").agg(
        F.count_if(~F.col("later")).alias("n_before"),
        F.count_if("later").alias("n_after"),
        F.max(F.when(~F.col("later"), cell)).alias("x"),
        F.max(F.when(F.col("later"), cell)).alias("y"),
    )
    x, y = F.col("x.value"), F.col("y.value")
    close = x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y)), F.lit(False))
    same = (F.col("n_before") == F.col("n_after")) & F.col("x.item").eqNullSafe(F.col("y.item")) & F.col("x.label").eqNullSafe(F.col("y.label")) & close
    return cells.groupBy("report_id", "section").agg(
        F.sum("n_before").alias("rows_before"), F.sum("n_after").alias("rows_after"), F.max(~same).alias("changed")
    )


def nightly_report_refresh(
    spark: SparkSession, data_dir: str, since: dt.date | None = None, report_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store the engagement state after all changes, export every requested report
    anew that the changes extracted from `since` on (default: the last day of the
    feed) alter, or that `out_dir` lacks, and return what changed in each section.

    A stopped run is repeated with the same `since`: the stored state takes no
    change twice, and the comparison doesn't depend on it.
    """
    out_dir = out_dir or work_dir(spark, "reports")
    engagements = exports.type_engagements(exports.read_table(spark, data_dir, "engagements"))
    milestones = exports.type_milestones(exports.read_table(spark, data_dir, "milestones"))
    updates = exports.type_updates(exports.read_table(spark, data_dir, "engagement_updates"))
    since = since or updates.agg(F.to_date(F.max("extracted_at"))).first()[0]
    earlier = updates.where(F.col("extracted_at") < F.lit(since).cast("timestamp"))
    old = checkpointed(changes.upsert(engagements, earlier), "state-before")
    new = changes.current_rows(update_state(spark, engagements, updates, out_dir))

    specs = checkpointed(report.specs_from_requests(exports.read_table(spark, data_dir, "report_requests")), "reports")
    states = [build_dataset(rows.drop("updated_at"), milestones) for rows in (old, new)]
    before, after = (checkpointed(report.bundle_long(report.report_sections(ds, specs)), "report-cells") for ds in states)
    compared = checkpointed(compare_sections(before, after), "compared")

    published = commits.latest(spark, out_dir).select(F.col("item").alias("report_id"))
    altered = compared.where("changed").select("report_id")
    due = specs.join(published, "report_id", "left_anti").unionByName(specs.join(altered, "report_id", "left_semi")).distinct()
    due = checkpointed(due, "due")
    if due.take(1):
        report_date = report_date or states[1].anchor.first()["anchor_date"] or dt.date.today()
        report.publish_reports(due, after.join(due, "report_id", "left_semi"), report_date, out_dir, commits.new_run_id())

    every = specs.select("*", F.explode(F.array(*map(F.lit, report.SECTION_NAMES))).alias("section"))
    n = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return every.join(compared, ["report_id", "section"], "left").select(
        "timeframe",
        *(F.coalesce(c, F.lit("all")).alias(c) for c in ("region", "practice")),
        "section",
        n("rows_before"),
        n("rows_after"),
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )
