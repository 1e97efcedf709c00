"""Merkle manifest of a data set, and proofs that climb it.

Every record becomes a leaf digest. The leaves of a group (a source, say) are
ordered, and runs of 16 are digested again and again until one digest stands for
the group; the groups' digests lead to one root in the same way. The manifest
keeps a row for every run, with its digests and the run above it.

To prove a record, a recursive query starts from the run it lies in and climbs
from row to row: it collects the digests beside its way and folds the record's
own digest with them. Records of one run share their way, so they climb in one
row. The result equals the root only if the record is unchanged.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

FANOUT = 16
DIGEST = 64  # characters
GROUPS = "groups"  # the tree over the groups' digests
RUNS = "run string, digests string, up string, up_slot int"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256, in hex, of the fields one after the other: each with its length
    in UTF-8 bytes and a colon before it, nulls as `-`."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Manifest(NamedTuple):
    """`leaves`: the records, each with the `subroot` of its group and the `run`
    and `slot` it lies in. `runs`: the stored levels, `(run, digests, up,
    up_slot)`, where `up` is the run above. `root` is null for an empty table."""

    leaves: DataFrame
    runs: DataFrame
    root: str | None


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `rank`, their place from 0 in this order, nulls first. Rows are
    sorted by range in many tasks; only the sizes of the ranges are summed up."""
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = checkpointed(rows.withColumn("_range", F.shiftright("_at", 33)), "sorted")
    sizes = rows.groupBy("_range").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    starts = sizes.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n") - F.col("first")).alias("_start"))
    return rows.join(starts, "_range").withColumn("rank", F.col("_at") + F.col("_start")).drop("_range", "_at", "_start")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs over `(tree, place, n, digest)`, level by level, with the same
    columns and `digests`. `n` is the number of nodes of the tree's level."""
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        run = ["tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("n") / FANOUT).alias("n")]
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))  # FANOUT at most
        runs = nodes.where("n > 1").groupBy(*run).agg(F.array_join(members["digest"], "").alias("digests"))
        nodes = checkpointed(runs.withColumn("digest", F.sha2("digests", 256)), "level")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _run_name(level: int, place: Column) -> Column:
    return F.concat_ws("/", F.col("tree"), F.lit(str(level)), place.cast("string"))


def _linked(nodes: DataFrame, level: int, up: str, slot: str) -> DataFrame:
    """Nodes with the run above them, which is of this level, and their slot in it.
    The last node of a tree has the link `joint`, `joint_slot` to the tree above."""
    several = F.col("n") > 1
    run = F.when(several, _run_name(level, F.expr(f"place div {FANOUT}"))).otherwise(F.col("joint"))
    return nodes.withColumns({up: run, slot: F.when(several, F.col("place") % FANOUT).otherwise(F.col("joint_slot")).cast("int")})


def build(records: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The manifest of records that carry their digest in `leaf`.

    Groups are ordered by their value in UTF-8, records by `order` and then by
    digest; nulls come first and form a group of their own. Repeated rows are
    leaves of their own. Other columns of `records` stay, except those named like
    the columns added.
    """
    spark = records.sparkSession
    ranked = _ranked(records.select(F.struct("*").alias("record"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest")), "group", "order", "digest")
    trees = ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("n")).withColumnRenamed("group", "g")
    nodes = ranked.join(trees, F.col("group").eqNullSafe(F.col("g")))
    nodes = nodes.select("record", "digest", "first", "n", F.col("first").cast("string").alias("tree"), (F.col("rank") - F.col("first")).alias("place"))
    nodes = checkpointed(nodes, "leaves")
    levels = _levels(nodes)

    # The digest that stands for each group is a leaf of the tree above.
    tops = reduce(DataFrame.union, (x.where("n = 1").select("tree", "digest") for x in [nodes, *levels]))
    tops = _ranked(tops.withColumn("first", F.col("tree").cast("long")), "first")
    upper = tops.select(F.lit(GROUPS).alias("tree"), F.col("rank").alias("place"), F.lit(tops.count()).alias("n"), "digest", F.col("tree").alias("of"))
    above = _levels(upper)
    none = {"joint": F.lit(None).cast("string"), "joint_slot": F.lit(None).cast("int")}
    joints = _linked(upper.withColumns(none), 1, "up", "up_slot")
    joints = checkpointed(joints.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("up").alias("joint"), F.col("up_slot").alias("joint_slot")), "groups")

    runs = spark.createDataFrame([], RUNS)
    for tree, join in ((levels, lambda x: x.join(joints, "tree")), (above, lambda x: x.withColumns(none))):
        for level, rows in enumerate(tree, 1):
            rows = _linked(join(rows), level + 1, "up", "up_slot").withColumn("run", _run_name(level, F.col("place")))
            runs = runs.union(rows.select("run", "digests", "up", "up_slot"))
    last = (above[-1] if above else upper).select("digest").first()
    leaves = _linked(nodes.join(joints, "tree"), 1, "run", "slot").select(
        *(F.col("record")[c].alias(c) for c in records.columns if c not in ("subroot", "run", "slot")), "subroot", "run", "slot"
    )
    return Manifest(checkpointed(leaves, "leaves"), checkpointed(runs, "runs"), last[0] if last else None)


CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT run, slots, folded, '' AS above, up, up_slot FROM {{start}}
    UNION ALL
    SELECT
        c.run,
        c.slots,
        transform(c.folded, d -> sha2(concat(left(r.digests, {DIGEST} * c.up_slot), d, substring(r.digests, {DIGEST} * (c.up_slot + 1) + 1)), 256)),
        concat(c.above, left(r.digests, {DIGEST} * c.up_slot), substring(r.digests, {DIGEST} * (c.up_slot + 1) + 1)),
        r.up,
        r.up_slot
    FROM climb c JOIN {{runs}} r ON r.run = c.up
)
SELECT run, slots, folded, above FROM climb WHERE up IS NULL LIMIT ALL
"""  # LIMIT ALL lifts Spark's limit on the rows of a recursion


def prove(manifest: Manifest, claimed: str = "leaf") -> DataFrame:
    """The manifest's leaves with `root`, `proof_sha256` (a digest of all digests
    beside the way up), `folded_root` and `verified`: what the way up makes of the
    digest in `claimed`, and whether that is the root.

    A null claim is never verified. An empty manifest gives an empty result."""
    spark, runs = manifest.leaves.sparkSession, manifest.runs
    before = lambda slot: F.expr(f"left(digests, {DIGEST} * {slot})")
    after = lambda slot: F.expr(f"substring(digests, {DIGEST} * ({slot} + 1) + 1)")

    member = F.struct("slot", F.sha2(F.concat(before("slot"), F.col(claimed), after("slot")), 256).alias("folded"))
    start = manifest.leaves.select("run", "slot", claimed).join(runs, "run").groupBy("run", "up", "up_slot").agg(F.collect_list(member).alias("m"))
    start = checkpointed(start.select("run", "up", "up_slot", F.col("m.slot").alias("slots"), F.col("m.folded").alias("folded")), "start")
    climbed = spark.sql(CLIMB, start=start, runs=runs).join(runs.select("run", "digests"), "run")

    found = manifest.leaves.join(climbed, "run", "left")  # a manifest of one record has no runs
    alone = F.col("run").isNull()
    folded = F.when(alone, F.col(claimed)).otherwise(F.get("folded", (F.array_position("slots", F.col("slot")) - 1).cast("int")))
    beside = F.when(alone, F.lit("")).otherwise(F.concat(before("slot"), after("slot"), F.col("above")))
    root = F.lit(manifest.root).cast("string")
    return found.select(
        *(found[c] for c in manifest.leaves.columns), root.alias("root"), F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"), F.coalesce(folded == root, F.lit(False)).alias("verified")
    )
