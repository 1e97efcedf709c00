"""Structured Streaming jobs over arriving export lines and change records.

Sources are folders that receive files over time (one export or extract per
file); `read_arrivals` turns one into a stream. Every job keeps its progress
in a checkpoint folder, so a restart after a stop continues from the last
finished micro-batch:

* quality findings go to Spark's parquet file sink, whose own commit log
  makes the output exactly-once;
* the engagement state and the daily status changes are kept in a
  stored table in `foreachBatch`; each micro-batch publishes what it wrote
  with a commit record named after the stream and the batch, and a replayed
  batch whose record already exists is skipped. A new checkpoint folder makes
  a new stream, whose records may all have been seen: both jobs give the same
  result when records come again, so nothing is lost or counted twice;
* the funnel is a running aggregation (state kept by Spark) of candidate
  sums and counts per stage, written out whole after each batch.

Late and repeated records are handled by the merge rules themselves
(latest by `(extracted_at, row_seq)` wins, deletes leave tombstones), not
by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes, quality, stages
from ..schema import STAGES
from ..session import checkpointed
from ..sources import commits, exports
from ..sources.buckets import BucketedTable


def read_arrivals(spark: SparkSession, folder: str, like: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Stream of the parquet files arriving in `folder`, oldest first, with
    the schema of `like` (streams need a declared schema)."""
    return (
        spark.readStream.schema(like.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ----------------------------------------------------------------- findings


def start_quality_findings(engagement_lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Type arriving export lines and append their rule breaks to
    `out_dir` (exactly once, through the file sink's commit log)."""
    findings = quality.quality_findings(exports.type_engagements(engagement_lines))
    return (
        findings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def quality_findings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Findings written so far (read through the sink's commit log)."""
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------- stored versions


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made its checkpoint folder."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _publish_batch(out_dir: str, item: str, checkpoint: str, result):
    """foreachBatch body: write `result(spark, batch)` and publish it under the
    ids of the stream and the batch, once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{_stream_id(spark, checkpoint)}/{batch_id}"
        if commits.commits(spark, out_dir).where((F.col("item") == item) & (F.col("batch_id") == name)).take(1):
            return  # replay of a batch that was already published
        path = f"{out_dir.rstrip('/')}/{item}/batch={batch_id}-{commits.new_run_id()}"
        result(spark, batch).write.parquet(path)
        commits.publish_one(spark, out_dir, item, path, batch_id=name)

    return run


def latest_table(spark: SparkSession, out_dir: str, item: str) -> DataFrame:
    path = commits.latest_path(spark, out_dir, item)
    if path is None:
        raise FileNotFoundError(f"nothing published for {item} in {out_dir}")
    return spark.read.parquet(path)


# ---------------------------------------------------------- engagement state

STATE_ITEM = "engagement_state"


def start_engagement_state(
    change_records: DataFrame, typed_engagements: DataFrame, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Keep the current engagement table up to date as change records arrive.

    The export lines are the starting state; a later start first takes over
    those that are new since. Each batch merges its per-id latest changes into
    the stored buckets that hold their engagements."""
    table = _state(typed_engagements.sparkSession, out_dir)
    base = changes.base_rows(typed_engagements)
    if table.last_record() is None:
        table.replace(changes.initial_state(base), batch_id="base")
    else:
        lines = checkpointed(changes.newer_lines(table.read(), base), "newer-lines")
        if touched := table.touched(lines):
            table.replace(changes.merge_lines(table.read(touched), lines), touched, batch_id="base")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = _state(batch.sparkSession, out_dir)
        name = f"{_stream_id(batch.sparkSession, checkpoint)}/{batch_id}"
        if not table.has_batch(name):  # else a replay of a published batch
            latest = checkpointed(changes.latest_changes(exports.type_updates(batch)), "latest-changes")
            touched = table.touched(latest)
            table.replace(changes.merge_changes(table.read(touched), latest, table.gathered), touched, batch_id=name)

    return (
        change_records.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _state(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(spark, out_dir, STATE_ITEM)


def engagement_state_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return changes.current_rows(_state(spark, out_dir).read())


# ------------------------------------------------------------------- funnel

FUNNEL_ITEM = "funnel_stage_means"


def start_funnel(
    milestone_lines: DataFrame, flagged_ids: DataFrame, cohort_rows: DataFrame, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Keep the funnel of a fixed cohort current while milestone lines arrive.

    Arriving lines are typed, lose flagged engagements (anti join with the
    static flagged ids) and are kept only for cohort engagements (semi join
    with the static cohort ids); Spark keeps the running candidate sum and
    count per stage as streaming state, and each batch writes the means.
    """
    typed = exports.type_milestones(milestone_lines)
    clean = quality.exclude_ids(typed, flagged_ids)
    ids = cohort_rows.select(F.col("engagement_id").alias("_cid")).distinct()
    in_cohort = clean.join(ids, clean["engagement_id"].eqNullSafe(ids["_cid"]), "left_semi")
    running = (
        in_cohort.where(F.col("milestone").isin(list(STAGES)) & F.col("candidate_count").isNotNull())
        .groupBy(F.col("milestone").alias("stage"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("candidate_count").alias("_s"))
    )
    return (
        running.writeStream.outputMode("complete")
        .foreachBatch(_publish_batch(out_dir, FUNNEL_ITEM, checkpoint, lambda spark, batch: stages.means_from_sums(batch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ----------------------------------------------------- daily status changes

DAILY_ITEM = "daily_status_changes"


def start_daily_status_changes(change_records: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Collect which engagements moved to each status on each extraction day.

    Every batch adds the (day, status, engagement) triples that aren't stored
    yet. Records count however late they arrive, and once however often: what has
    been seen is kept in the output, not in streaming state that has to expire.
    A batch is compared only with stored rows of its own days."""

    def unseen(spark: SparkSession, batch: DataFrame) -> DataFrame:
        typed = exports.type_updates(batch).where((F.col("change_type") == "upsert") & F.col("status").isNotNull())
        moved = typed.select(F.to_date("extracted_at").alias("day"), "status", "engagement_id").distinct()
        stored = _sightings(spark, out_dir)
        if stored is None:
            return moved
        span = moved.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        stored = stored.where(F.col("day").between(span["first"], span["last"]))
        # Stored triples grow with the feed and take far more memory than their files: no broadcast.
        return moved.join(stored.hint("merge"), ["day", "status", "engagement_id"], "left_anti")

    return (
        change_records.writeStream.foreachBatch(_publish_batch(out_dir, DAILY_ITEM, checkpoint, unseen))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _sightings(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The published triples of all batches; none of them is there twice."""
    paths = [r["path"] for r in commits.commits(spark, out_dir).where(F.col("item") == DAILY_ITEM).select("path").collect()]
    return spark.read.parquet(*paths) if paths else None


def daily_status_changes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Engagements moved to each status per day, over all batches so far."""
    stored = _sightings(spark, out_dir)
    if stored is None:
        raise FileNotFoundError(f"nothing published for {DAILY_ITEM} in {out_dir}")
    return stored.groupBy("day", "status").agg(F.count("*").alias("engagements"))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to process everything present."""
    return _finish(query)
