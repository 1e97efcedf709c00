"""Publishing written tables by appending commit records.

Jobs that replace earlier output never delete or overwrite it. They write
each run into a new folder, then append one commit record per published
item to a commit table (`<root>/_commits`, parquet, written with Spark's own
commit protocol). Readers take the latest record of an item, so a run
becomes visible all at once, and an interrupted run leaves only an
unreferenced folder behind. Records also carry a batch id, which lets a
stopped batch resume without redoing items it already published.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), False),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("detail", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def commit_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def publish(records: DataFrame, root: str) -> None:
    """Append commit records `(item, batch_id, path, detail)` in one write."""
    (
        records.select(
            F.col("item").cast("string"),
            F.col("batch_id").cast("string"),
            F.col("path").cast("string"),
            F.col("detail").cast("string"),
            F.current_timestamp().alias("committed_at"),
        )
        .coalesce(1)
        .write.mode("append")
        .parquet(commit_dir(root))
    )


def publish_one(spark: SparkSession, root: str, item: str, path: str, batch_id: str | None = None, detail: str | None = None) -> None:
    publish(spark.createDataFrame([(item, batch_id, path, detail)], "item string, batch_id string, path string, detail string"), root)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records under `root` (empty if none)."""
    d = commit_dir(root)
    if not path_exists(spark, d):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(d)


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest commit record of each item."""
    w = Window.partitionBy("item").orderBy(F.desc("committed_at"), F.desc("path"))
    return commits(spark, root).withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def latest_path(spark: SparkSession, root: str, item: str) -> str | None:
    row = latest(spark, root).where(F.col("item") == item).select("path").first()
    return row["path"] if row else None
