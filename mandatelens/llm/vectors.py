"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs, and its hash is
the axis it then lies closest to, with the sign. Three such hashes make a bucket
of a table. A vector also goes into the buckets that take the second-closest
axis of some hashes (multiprobe). Two vectors at a cosine of 0.95 share a bucket
in a table with a chance of 0.78, so eight tables miss one pair in 200,000.

All vectors that share a bucket are compared, by their cosine in double precision,
but in steps, so that a large group of near copies never becomes all of its pairs:

1. Neighbours in a bucket are compared, and the links are contracted to components.
2. In every bucket that still holds several components, their members are compared
   with those of the others. That gives the final components.
3. As every link lies within a component, the links are counted over all of its
   vectors.

Large buckets and components are cut into blocks that meet pair by pair, so no task
holds a whole one, and a task returns components or counts instead of pairs.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import connected_components, smallest_reached

TABLES, HASHES = 8, 3
BLOCK = 1024  # vectors of a component or bucket on either side of a task


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def buckets(x: np.ndarray) -> np.ndarray:
    """Bucket numbers of vectors: a row for each, a column for each table and
    probe."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (TABLES, HASHES, 3, width))
    columns = []
    for table in range(TABLES):
        axes = []
        for rotation in signs[table]:
            y = x
            for s in rotation:
                y = hadamard(y * s)
            near = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            axes.append(2 * near + (np.take_along_axis(y, near, axis=1) < 0))
        for probe in product((0, 1), repeat=HASHES):
            bucket = np.full(len(x), table)
            for ranks, rank in zip(axes, probe):
                bucket = bucket * 2 * width + ranks[:, rank]
            columns.append(bucket)
    return np.column_stack(columns)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _buckets_of(vectors: pa.Array) -> pa.Array:
    """`buckets` for an array column that may mix lengths."""
    out = [None] * len(vectors)
    widths = vectors.value_lengths().to_numpy()
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        for i, row in zip(at, buckets(_matrix(vectors.take(pa.array(at))))):
            out[i] = row
    return pa.array(out, pa.list_(pa.int64()))


def _unit_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """`(vec_id, v)` of the vectors that can link, scaled to length one."""
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite).withColumn("largest", F.array_max(F.transform("v", F.abs)))
    # First by the largest component, so that squares neither vanish nor overflow.
    rows = rows.where("largest > 0").withColumn("v", F.transform("v", lambda x: x / F.col("largest")))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    return rows.select("vec_id", F.transform("v", lambda x: x / F.col("norm")).alias("v")).dropDuplicates(["vec_id"])


def _count_links(least: float):
    def count(task: pa.Table) -> pa.Table:
        x, side, ids = _matrix(task["v"]), task["side"].to_numpy(), task["vec_id"]
        first, second = side == side.min(), side == side.max()
        close = x[first] @ x[second].T >= least
        counts = np.zeros(len(x), np.int64)
        counts[first] += close.sum(axis=1)
        if task["i"][0] != task["j"][0]:
            alone = side.min() == side.max()  # the other block is empty
            counts[second] = 0 if alone else close.sum(axis=0)
        else:
            counts -= close.diagonal()  # a vector's link with itself
        return pa.table({"vec_id": ids, "n": counts})

    return count


def _join_components(least: float):
    def join(task: pa.Table) -> pa.Table:
        x, side, component = _matrix(task["v"]), task["side"].to_numpy(), task["component"].to_numpy()
        cell = task["cell"].to_numpy()
        order = np.lexsort((side, cell))
        found = [np.empty((2, 0), np.int64)]
        for at in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            first, second = at[side[at] == side[at[0]]], at[side[at] == side[at[-1]]]
            close = x[first] @ x[second].T >= least
            a, b = np.nonzero(close & (component[first][:, None] != component[second]))
            if len(a):
                names, ends = np.unique(np.concatenate([component[first[a]], component[second[b]]]), return_inverse=True)
                found.append(np.stack([names, names[smallest_reached(len(names), *np.split(ends, 2))]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return join


def _links_across(member: DataFrame, groups: DataFrame, unit: DataFrame, least: float) -> DataFrame:
    """Links `(a, b)` between the components that meet in a bucket, as many as it
    takes to join them.

    In a bucket of several blocks, the largest component has blocks of its own,
    which meet only those of the others."""
    rows = member.select("vec_id", "width", "bucket").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "vec_id"))
    parts = rows.groupBy("width", "bucket", "component").agg(F.count("*").alias("part"))
    held = parts.groupBy("width", "bucket").agg(F.sum("part").alias("n"), F.max(F.struct("part", "component")).alias("main"))
    # Two vectors are neighbours, so they have met.
    held = held.where("n > 2 AND n > main.part").select("width", "bucket", "n", F.col("main.part").alias("part"), F.col("main.component").alias("main"))
    rows = rows.join(held, ["width", "bucket"])

    # The blocks of the others have the first numbers.
    rows = rows.withColumn("others", F.ceil((F.col("n") - F.col("part")) / BLOCK))
    rows = rows.withColumn("all", F.when(F.col("n") <= BLOCK, 1).otherwise(F.col("others") + F.ceil(F.col("part") / BLOCK)))
    spread = F.xxhash64("vec_id")
    side = F.when(F.col("all") == 1, 0).when(F.col("component") != F.col("main"), F.pmod(spread, "others")).otherwise(F.col("others") + F.pmod(spread, F.col("all") - F.col("others")))
    rows = rows.withColumn("side", side.cast("int"))
    meets = F.when(F.col("side") < F.col("others"), F.col("all")).otherwise(F.col("others"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), (meets - 1).cast("int"))))
    rows = rows.withColumn("cell", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")))
    # Small buckets share a task.
    tasks = math.ceil(unit.count() * TABLES * 2**HASHES / (2 * BLOCK))
    task = F.when(F.col("all") == 1, F.pmod("cell", F.lit(max(1, tasks)))).otherwise(F.col("cell"))
    rows = rows.select("vec_id", "width", "component", "side", "cell", task.alias("task")).join(unit, "vec_id").drop("vec_id")
    return rows.groupBy("width", "task").applyInArrow(_join_components(least), "a long, b long")


def near_duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """`(vec_id, n_links, component_id, kept)`, one row for each of `rows`.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, nor do vectors of different lengths with each other. Ids
    are whole numbers and should be unique: of rows that repeat an id one counts,
    and null ids link with nothing. An empty table gives an empty result. Other
    columns are not read.
    """
    unit = checkpointed(_unit_vectors(rows, vec_id, vector), "unit")
    hashed = unit.select("vec_id", F.size("v").alias("width"), F.arrow_udf(_buckets_of, "array<long>")("v").alias("buckets"))
    member = hashed.select("vec_id", "width", "buckets", F.posexplode("buckets").alias("k", "bucket"))
    # By the next table's bucket, so that close vectors stand side by side.
    order = F.get("buckets", (F.col("k") + 2**HASHES) % (TABLES * 2**HASHES))
    before = F.lag("vec_id").over(Window.partitionBy("width", "bucket").orderBy(order, "vec_id"))
    pairs = member.select(F.least(before, "vec_id").alias("a"), F.greatest(before, "vec_id").alias("b"), before.alias("x")).where("x IS NOT NULL").select("a", "b").distinct()
    pairs = pairs.join(unit.select(F.col("vec_id").alias("a"), F.col("v").alias("va")), "a").join(unit.select(F.col("vec_id").alias("b"), F.col("v").alias("vb")), "b")
    cosine = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    groups = checkpointed(connected_components(pairs.where(cosine >= least).select("a", "b")), "groups")
    across = checkpointed(_links_across(member, groups, unit, least), "across")
    if not across.isEmpty():
        groups = checkpointed(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across)), "groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    sized = groups.join(sizes, "component")
    blocks = sized.where("size > 2").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    blocks = blocks.withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = blocks.select("component", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", F.col("node").alias("vec_id")).join(unit, "vec_id")
    counts = tasks.groupBy("component", "i", "j").applyInArrow(_count_links(least), "vec_id long, n long")
    counts = counts.union(sized.where("size = 2").select("node", F.lit(1).cast("long"))).groupBy("vec_id").agg(F.sum("n").alias("n_links"))

    found = counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    out = rows.select(F.col(vec_id).alias("vec_id")).join(found, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
