"""Jobs over the engagement change feed.

The current-state table and the history table are stored in buckets by
engagement id. Each run rewrites the buckets that its changes touch and publishes
them with a commit record that also holds the feed position applied so far (the
largest `row_seq` of the change feed). A rerun takes over export lines that are new
since, and applies only records past that position. So a run stopped before
publishing is simply redone, a run on an unchanged export and feed leaves the table
as it is, and no change is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, kpis, quality
from ..session import checkpointed, work_dir
from ..sources import exports
from ..sources.buckets import BucketedTable
from .dataset import build_dataset


def _typed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    eng = exports.type_engagements(exports.read_table(spark, data_dir, "engagements"))
    upd = exports.type_updates(exports.read_table(spark, data_dir, "engagement_updates"))
    return eng, upd


def _last_position(updates: DataFrame, before: int = -1) -> int:
    last = updates.agg(F.max("row_seq")).first()[0]
    return before if last is None else int(last)


def update_state(spark: SparkSession, typed_engagements: DataFrame, typed_updates: DataFrame, out_dir: str, item: str = "engagement_state") -> DataFrame:
    """Bring the stored current-state table up to date with the export and the
    feed, and return the stored state (tombstones included)."""
    table = BucketedTable(spark, out_dir, item)
    base, last = changes.base_rows(typed_engagements), table.last_record()
    if last is None:
        state = changes.merge_changes(changes.initial_state(base), changes.latest_changes(typed_updates))
        table.replace(state, detail=str(_last_position(typed_updates)))
        return table.read()
    position = int(last["detail"])
    new = typed_updates.where(F.col("row_seq") > F.lit(position))
    lines = checkpointed(changes.newer_lines(table.read(), base), "newer-lines")
    touched = table.touched(new.select("engagement_id").union(lines.select("engagement_id")))
    if touched:
        state = changes.merge_changes(changes.merge_lines(table.read(touched), lines), changes.latest_changes(new))
        table.replace(state, touched, detail=str(_last_position(new, position)))
    return table.read()


def engagement_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current engagement table after the change feed: latest change per id
    wins, deletes remove the id."""
    eng, upd = _typed(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "engagement-state")
    return changes.current_rows(update_state(spark, eng, upd, out_dir))


def update_history(spark: SparkSession, typed_engagements: DataFrame, typed_updates: DataFrame, out_dir: str, item: str = "engagement_history") -> DataFrame:
    """Bring the stored history up to date: only engagements with records past
    the stored feed position, or whose export line isn't the stored first version,
    get their versions rebuilt (a late record can fall between versions already
    written, so an id's history is rebuilt whole from its own records)."""
    table = BucketedTable(spark, out_dir, item)
    last = table.last_record()
    if last is None:
        table.replace(changes.status_history(typed_engagements, typed_updates), detail=str(_last_position(typed_updates)))
        return table.read()
    position = int(last["detail"])
    new = typed_updates.where(F.col("row_seq") > F.lit(position))
    base = changes.base_rows(typed_engagements).alias("e")
    first = table.read().where("version = 0 AND valid_from IS NULL").alias("s")
    same = [F.col(f"e.{n}").eqNullSafe(F.col(f"s.{n}")) for n in changes.CHANGED_COLUMNS]
    moved = base.join(first, [F.col("e.engagement_id") == F.col("s.engagement_id"), *same], "left_anti")
    ids = checkpointed(new.select("engagement_id").union(moved.select("engagement_id")).distinct(), "history-ids")
    touched = table.touched(ids)
    if touched:
        rebuilt = changes.status_history(
            typed_engagements.join(ids, "engagement_id", "left_semi"),
            typed_updates.join(ids, "engagement_id", "left_semi"),
        )
        kept = table.read(touched).join(ids, "engagement_id", "left_anti")
        table.replace(kept.unionByName(rebuilt), touched, detail=str(_last_position(new, position)))
    return table.read()


def engagement_status_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated versions of each engagement's status, close date, fee and lead."""
    eng, upd = _typed(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "engagement-history")
    return update_history(spark, eng, upd, out_dir)


def kpi_scorecard_after_updates(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """KPI cards on the engagement state after the change feed, with the
    start-up exclusion and anchor applied to that state."""
    eng, upd = _typed(spark, data_dir)
    current = changes.upsert(eng, upd).drop("updated_at")
    # Milestones play no part in the cards; the lazy table is never scanned.
    ds = build_dataset(current, exports.type_milestones(exports.read_table(spark, data_dir, "milestones")))
    rows = kpis.cube_slice(kpis.cube_with_bounds(kpis.kpi_cube(ds.engagements), timeframe), region, practice)
    values = kpis.kpi_values(kpis.cube_kpi_aggregates(rows))
    return kpis.kpi_cards(values, labels=False)


def quality_findings_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quality warnings the change feed has put right, left open or brought."""
    eng, upd = _typed(spark, data_dir)
    return quality.follow_up(eng, changes.upsert(eng, upd))
