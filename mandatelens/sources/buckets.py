"""Large stored tables that take small changes.

The rows of a table lie in buckets by a hash of their key. A change rewrites only
the buckets that hold its keys, into a new folder, and publishes them together
with one append to the commit table, so readers see all of it or nothing. The
buckets that no change touches stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, path_exists
from . import commits

LEAST_BUCKETS = 64
BUCKET_ROWS = 1_000_000  # at the time a table is first written


@dataclass(frozen=True)
class BucketedTable:
    """The table `item` under the folder `root`. `key` is never null."""

    spark: SparkSession
    root: str
    item: str
    key: str = "engagement_id"

    def _records(self) -> tuple[object, int, dict[int, str]]:
        """The record of the last change or None, the number of buckets, and the
        folder of each bucket that has rows."""
        own = (F.col("item") == self.item) | F.startswith("item", F.lit(f"{self.item}/"))
        last, n, paths = None, 0, {}
        for r in commits.latest(self.spark, self.root).where(own).collect():
            if r["item"] == self.item:
                last = r
                continue
            bucket, n = map(int, r["item"].rsplit("/", 1)[1].split("-of-"))
            if r["path"]:
                paths[bucket] = r["path"]
        return last, n, paths

    def _bucket(self, n: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n)).cast("int")

    def last_record(self):
        """The commit record of the last change, or None."""
        return self._records()[0]

    def has_batch(self, batch_id: str) -> bool:
        done = (F.col("item") == self.item) & (F.col("batch_id") == batch_id)
        return bool(commits.commits(self.spark, self.root).where(done).take(1))

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that these keys belong to."""
        n = self._records()[1]
        return [r[0] for r in keys.select(self._bucket(n)).distinct().collect()]

    def gathered(self, rows: DataFrame) -> DataFrame:
        """`rows` with their bucket in `_bucket`, those of a bucket in one task."""
        return rows.withColumn("_bucket", self._bucket(self._records()[1])).repartition("_bucket")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows, or those of some buckets."""
        last, _, paths = self._records()
        wanted = [path for bucket, path in paths.items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(last["path"], *wanted)

    def replace(self, rows: DataFrame, buckets: list[int] | None = None, batch_id: str | None = None, detail: str | None = None) -> None:
        """Store `rows` in place of what these buckets hold, or of the whole table.
        Rows that were `gathered` and still have their `_bucket` aren't moved again."""
        n = self._records()[1]
        if not n:
            rows = checkpointed(rows, "new-table")  # counted and then written, but computed once
            n = max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
        run = f"{self.root.rstrip('/')}/{self.item}/run={commits.new_run_id()}"
        rows.drop("_bucket").limit(0).write.parquet(f"{run}/columns")  # so that a table without rows can be read
        if "_bucket" not in rows.columns:
            rows = rows.withColumn("_bucket", self._bucket(n)).repartition("_bucket")
        rows.write.partitionBy("_bucket").parquet(f"{run}/rows")
        records = [(self.item, batch_id, f"{run}/columns", detail)]
        for bucket in range(n) if buckets is None else buckets:
            path = f"{run}/rows/_bucket={bucket}"
            records.append((f"{self.item}/{bucket}-of-{n}", batch_id, path if path_exists(self.spark, path) else "", None))
        commits.publish(self.spark.createDataFrame(records, "item string, batch_id string, path string, detail string"), self.root)
