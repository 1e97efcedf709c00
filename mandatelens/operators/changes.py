"""Merging the engagement change feed: current state and version history.

A change record sets status, close date, fee and lead partner of one
engagement (`upsert`) or removes it (`delete`). Records arrive out of order
and repeated, so the order that counts is `(extracted_at, row_seq)`, never
arrival order; a repeated record (same `row_seq`) changes nothing.

The current state is two keyed reductions and one join: the latest export
line per id (`max_by` row_seq) and the latest change per id (`max_by`
(extracted_at, row_seq)), both partially aggregated in every task, joined
on the id. The same merge rule applies a new batch of changes to a stored
state, which is how the incremental and streaming jobs keep it current.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENGAGEMENT_COLUMNS = (
    "engagement_id",
    "status",
    "start_date",
    "close_date",
    "fee_kEUR",
    "region",
    "country",
    "practice",
    "level",
    "client_size",
    "lead_partner",
    "row_seq",
)
CHANGED_COLUMNS = ("status", "close_date", "fee_kEUR", "lead_partner")
STATE_COLUMNS = (*ENGAGEMENT_COLUMNS, "updated_at")


def base_rows(typed_engagements: DataFrame, columns=ENGAGEMENT_COLUMNS[1:]) -> DataFrame:
    """Per non-null id, these columns of its export line with the largest row_seq."""
    return (
        typed_engagements.where(F.col("engagement_id").isNotNull())
        .groupBy("engagement_id")
        .agg(F.max_by(F.struct(*columns), F.col("row_seq")).alias("_r"))
        .select("engagement_id", "_r.*")
    )


def _order(ts: str = "extracted_at", seq: str = "row_seq") -> Column:
    return F.struct(F.col(ts), F.col(seq))


def latest_changes(typed_updates: DataFrame) -> DataFrame:
    """Per id, the change record latest by (extracted_at, row_seq)."""
    change = F.struct("change_type", *CHANGED_COLUMNS, "extracted_at", F.col("row_seq").alias("change_seq"))
    return (
        typed_updates.groupBy("engagement_id")
        .agg(F.max_by(change, _order()).alias("_c"))
        .select("engagement_id", "_c.*")
    )


def initial_state(base: DataFrame) -> DataFrame:
    """A stored state holding only export lines: no change applied yet."""
    return base.select(
        *ENGAGEMENT_COLUMNS,
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("change_seq"),
        F.lit(False).alias("deleted"),
    )


def newer_lines(state: DataFrame, base: DataFrame) -> DataFrame:
    """The export lines of `base` that a stored `state` doesn't hold yet: those
    of new ids, and those later by row_seq than the stored line of their id."""
    stored = state.select("engagement_id", F.col("row_seq").alias("_stored"))
    joined = base.join(stored, "engagement_id", "left")
    return joined.where(F.col("_stored").isNull() | (F.col("row_seq") > F.col("_stored"))).drop("_stored")


def merge_lines(state: DataFrame, lines: DataFrame) -> DataFrame:
    """Put newer export `lines`, one per id, into a stored `state`.

    What a change has set stays, as changes win over export lines whenever they
    are merged; a deleted id stays deleted."""
    s = state.alias("s")
    e = lines.alias("e")
    joined = s.join(e, F.col("s.engagement_id") == F.col("e.engagement_id"), "full_outer")
    found = F.col("e.engagement_id").isNotNull()

    def pick(name: str) -> Column:
        taken = found & F.col("s.change_seq").isNull() if name in CHANGED_COLUMNS else found
        return F.when(taken, F.col(f"e.{name}")).otherwise(F.col(f"s.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("s.engagement_id"), F.col("e.engagement_id")).alias("engagement_id"),
        *[pick(n) for n in ENGAGEMENT_COLUMNS[1:]],
        F.col("s.updated_at").alias("updated_at"),
        F.col("s.change_seq").alias("change_seq"),
        F.coalesce(F.col("s.deleted"), F.lit(False)).alias("deleted"),
    )


def _merge_gathered(rows: DataFrame) -> DataFrame:
    """One state row per id of stored rows and changes that lie together by `_bucket`."""
    latest = F.max_by(F.struct(*CHANGED_COLUMNS, "updated_at", "change_seq", "deleted"), _order("updated_at", "change_seq"))
    # Changes have none of the other columns, so the largest value is the stored one.
    kept = [F.max(n).alias(n) for n in ENGAGEMENT_COLUMNS[1:] if n not in CHANGED_COLUMNS]
    merged = rows.groupBy("_bucket", "engagement_id").agg(latest.alias("_l"), *kept).select("*", "_l.*")
    return merged.select(*STATE_COLUMNS, "change_seq", "deleted", "_bucket")


def merge_changes(state: DataFrame, changes: DataFrame, gathered: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply per-id latest `changes` to a stored `state`.

    A change wins over the stored row unless the stored row already holds a
    change that is later by (extracted_at, row_seq). Deleted ids stay in the
    state as tombstones, so an older record that arrives late cannot bring
    them back.

    `gathered` brings rows together in the buckets of a stored table. They are then
    merged where they are stored, so the state moves once, not for a join as well.
    """
    if gathered is not None:
        new = changes.withColumnRenamed("extracted_at", "updated_at").withColumn("deleted", F.col("change_type") == "delete")
        return _merge_gathered(gathered(state.unionByName(new.drop("change_type"), allowMissingColumns=True)))
    s = state.alias("s")
    c = changes.alias("c")
    joined = s.join(c, F.col("s.engagement_id") == F.col("c.engagement_id"), "full_outer")
    cts, cseq = F.col("c.extracted_at"), F.col("c.change_seq")
    sts, sseq = F.col("s.updated_at"), F.col("s.change_seq")
    wins = F.col("c.engagement_id").isNotNull() & (
        sts.isNull() | (cts > sts) | ((cts == sts) & (cseq > sseq))
    )

    def pick(name: str) -> Column:
        return F.when(wins, F.col(f"c.{name}")).otherwise(F.col(f"s.{name}")).alias(name)

    kept = [F.col(f"s.{n}").alias(n) for n in ENGAGEMENT_COLUMNS if n not in CHANGED_COLUMNS and n != "engagement_id"]
    return joined.select(
        F.coalesce(F.col("s.engagement_id"), F.col("c.engagement_id")).alias("engagement_id"),
        *[pick(n) for n in CHANGED_COLUMNS],
        *kept,
        F.when(wins, cts).otherwise(sts).alias("updated_at"),
        F.when(wins, cseq).otherwise(sseq).alias("change_seq"),
        F.when(wins, F.col("c.change_type") == "delete").otherwise(F.coalesce(F.col("s.deleted"), F.lit(False))).alias(
            "deleted"
        ),
    ).select(*ENGAGEMENT_COLUMNS, "updated_at", "change_seq", "deleted")


def current_rows(state: DataFrame) -> DataFrame:
    """The engagement table a stored state stands for (tombstones removed)."""
    return state.where(~F.col("deleted")).select(*STATE_COLUMNS)


def upsert(typed_engagements: DataFrame, typed_updates: DataFrame) -> DataFrame:
    """Current engagement table after the whole change feed."""
    state = merge_changes(initial_state(base_rows(typed_engagements)), latest_changes(typed_updates))
    return current_rows(state)


def _starts_version(event: str, before: str) -> Column:
    """Whether the upsert `event` opens a version after the event `before`, if any."""
    same = reduce(and_, (F.col(f"{event}.{n}").eqNullSafe(F.col(f"{before}.{n}")) for n in CHANGED_COLUMNS))
    return (F.col(f"{event}.kind") == "upsert") & (F.col(before).isNull() | (F.col(f"{before}.kind") == "delete") | ~same)


def status_history(typed_engagements: DataFrame, typed_updates: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Dated versions of status, close date, fee and lead partner per id.

    Events of an id are its export line (version 0, if it has one) followed by
    its change records in (extracted_at, row_seq) order. After an
    upsert the open version always holds that upsert's values, so an upsert
    opens a version exactly when the previous event was a delete, there is
    no previous event, or its values differ from the previous event's. A repeated
    record follows its copy, so it opens none. Each
    version closes at the next opening or delete of the same id.

    The ordered scan per id is done in two levels so that an id with a huge
    change history is not one task: windows run per (id, time bucket of
    `bucket_seconds`), and what crosses buckets comes from windows over one
    summary row per (id, bucket). Only the first event of a bucket depends on
    earlier buckets, so the summaries pass through those windows once. Export
    lines meet the summaries, not the records.
    """
    bucket = F.floor(F.unix_micros("extracted_at") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    base = base_rows(typed_engagements, CHANGED_COLUMNS)
    events = typed_updates.select(
        "engagement_id",
        bucket.alias("bucket"),
        F.struct(F.col("change_type").alias("kind"), *CHANGED_COLUMNS).alias("event"),
        F.col("extracted_at").alias("ts"),
        F.col("row_seq").alias("seq"),
    )
    w_in = Window.partitionBy("engagement_id", "bucket").orderBy("ts", "seq")
    w_across = Window.partitionBy("engagement_id").orderBy("bucket")
    w_back = Window.partitionBy("engagement_id").orderBy(F.desc("bucket"))
    earlier = (Window.unboundedPreceding, -1)

    # Inside a bucket, all is known but whether its first event opens a version.
    events = events.withColumn("prev", F.lag("event").over(w_in)).withColumn("opens", _starts_version("event", "prev"))
    leads, deletes = F.col("prev").isNull(), F.col("event.kind") == "delete"
    buckets = events.groupBy("engagement_id", "bucket").agg(
        F.min(F.when(leads, F.col("ts"))).alias("first_ts"),
        F.min_by("event", F.struct("ts", "seq")).alias("first"),
        F.max_by("event", F.struct("ts", "seq")).alias("last"),
        F.count_if(~leads & F.col("opens")).alias("more_opens"),
        F.min(F.when(~leads & (F.col("opens") | deletes), F.col("ts"))).alias("more_ts"),
    )

    # Across buckets: the event before each, the versions opened before it, and
    # the next opening or delete after it.
    line = base.select("engagement_id", F.struct(F.lit("base").alias("kind"), *CHANGED_COLUMNS).alias("line"))
    first_counts = F.col("first_opens") | (F.col("first.kind") == "delete")
    opened = F.sum(F.col("first_opens").cast("int") + F.col("more_opens")).over(w_across.rowsBetween(*earlier))
    buckets = (
        buckets.join(line, "engagement_id", "left")
        .withColumn("before", F.coalesce(F.lag("last").over(w_across), F.col("line")))
        .withColumn("first_opens", _starts_version("first", "before"))
        .withColumn("boundary", F.when(first_counts, F.col("first_ts")).otherwise(F.col("more_ts")))
        .withColumn("opened_before", F.coalesce(opened, F.lit(0)) + F.col("line").isNotNull().cast("int"))
        .withColumn("next_ts", F.min("boundary").over(w_back.rowsBetween(*earlier)))
    )

    boundaries = (
        events.join(buckets.select("engagement_id", "bucket", "first_opens", "opened_before", "next_ts"), ["engagement_id", "bucket"])
        .withColumn("opens", F.when(leads, F.col("first_opens")).otherwise(F.col("opens")))
        .where(F.col("opens") | deletes)
    )
    changed = boundaries.select(
        "engagement_id",
        (F.col("opened_before") + F.sum(F.col("opens").cast("int")).over(w_in) - 1).cast("int").alias("version"),
        *[F.col(f"event.{n}").alias(n) for n in CHANGED_COLUMNS],
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(w_in), F.col("next_ts")).alias("valid_to"),
        "opens",
    )
    first_change = buckets.groupBy("engagement_id").agg(F.min("boundary").alias("valid_to"))
    exported = base.join(first_change, "engagement_id", "left").select(
        "engagement_id", F.lit(0).alias("version"), *CHANGED_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    versions = exported.unionByName(changed.where("opens").drop("opens"))
    return versions.withColumn("is_current", F.col("valid_to").isNull())
