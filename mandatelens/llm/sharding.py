"""Balanced shards by vector bin packing.

Bytes, tokens and rows of the shards are balanced together. Documents of equal
text form a group; groups are placed from the largest down, each into the shard
where the dot product of its sizes with the capacity left is highest.

Groups are as many as the documents, so only large ones are placed singly.
The rest are gathered by hash into a fixed number of cells, which are placed
like groups. The list to place is therefore bounded whatever the input, and
documents meet their shard through a small join instead of a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

CELLS = 256  # per shard
LARGE = 64  # a group is large above 1/64 of a shard in any measure
SLICES = 8  # pieces of a shard's size into which larger groups are cut
MEASURES = ["bytes", "tokens", "rows"]
WEIGHTS = np.array([4.0, 1.0, 1.0])  # bytes are to be nearest to equal


def place(sizes: np.ndarray, shards: int) -> list[int]:
    """The shard of each item; `sizes` has a row of measures per item."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    left = np.full((shards, share.shape[1]), 1 / shards)
    placed = [0] * len(share)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        placed[i] = int(np.argmax(left @ (WEIGHTS * share[i])))
        left[placed[i]] -= share[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`(doc_id, size, text_crc32, shard, slot)`, one row for each of `docs`.

    `size` is the text's UTF-8 bytes plus eight, tokens are words between
    ASCII white space, and `slot` numbers the rows of a shard from 0. A group
    stays whole unless it is larger than a shard; then its rows are spread.
    Null texts count as empty ones, repeated rows are rows of their own, and an
    empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.size(F.array_remove(F.split(content, r"[ \t-\r]+"), "")).cast("long").alias("tokens"),
        F.xxhash64(content).alias("group"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = checkpointed(rows, "sizes")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    groups = checkpointed(rows.groupBy("group").agg(*sums), "groups")

    # At most 64 x shards groups can be large in each of the three measures.
    fraction = F.greatest(*(F.col(m) * shards / F.lit(max(total[m] or 0, 1)) for m in MEASURES))
    large = groups.withColumn("fraction", fraction).where(f"fraction > 1.0 / {LARGE}")
    large = large.select("group", *MEASURES, F.when(F.col("fraction") > 1, F.ceil(F.col("fraction") * SLICES)).otherwise(1).cast("int").alias("parts"))
    small = groups.join(F.broadcast(large.select("group")), "group", "left_anti")
    cells = small.groupBy(F.pmod(F.xxhash64("group"), F.lit(CELLS * shards)).alias("cell")).agg(*(F.sum(m).alias(m) for m in MEASURES))

    spread = [(r["group"], k, *(r[m] / r["parts"] for m in MEASURES)) for r in large.collect() for k in range(r["parts"])]
    items = [*spread, *((None, r["cell"], *(r[m] for m in MEASURES)) for r in cells.collect())]
    placed = place(np.array([x[2:] for x in items], float).reshape(-1, 3), shards)
    table = docs.sparkSession.createDataFrame([(x[0], int(x[1]), s) for x, s in zip(items, placed)], "group long, part long, shard int")

    parts = F.broadcast(large.select("group", "parts"))
    found = rows.join(parts, "group", "left").withColumn(
        "part", F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("group"), F.lit(CELLS * shards))).otherwise(F.pmod(F.col("row"), F.col("parts")))
    )
    found = found.withColumn("group", F.when(F.col("parts").isNotNull(), F.col("group")))
    table = table.withColumnRenamed("group", "g").withColumnRenamed("part", "p")
    found = found.join(F.broadcast(table), F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return _numbered(found.select("doc_id", "size", "text_crc32", "shard", "row")).select("doc_id", "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame, runs: int = 64) -> DataFrame:
    """Gapless slots from 0 in every shard. Rows are numbered in a fixed number
    of runs per shard, and each run starts where the one before it ends."""
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
    counts = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "run", (F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row"))
    return rows.withColumn("number", number).join(F.broadcast(starts), ["shard", "run"]).withColumn("slot", F.col("start") + F.col("number") - 1)


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write whole documents into one folder per shard, in the order of their
    slots. `path` must be a new folder; ids must be unique."""
    joined = docs.join(assigned.select(F.col("doc_id").alias(doc_id), "shard", "slot"), doc_id)
    joined.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
