"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct five-word shingles. Two permutations of
the 32-bit hash space make the whole signature: the first scatters the
shingles, the second, shifted by one more place for every coordinate, orders
them. Eight coordinates form a band, and documents that share a band are
candidates; at a similarity of 0.85 a pair misses all 32 bands once in 25,000.

Links are confirmed on the full sets. Candidates are met in steps, so that a
large group of near copies never becomes all of its pairs:

1. Each document is compared with its two neighbours in every bucket, and the
   links found are contracted to components.
2. Documents that share a bucket but not yet a component are compared if longer
   signatures, made only for documents with a candidate, leave a link possible.
3. Where that would be many pairs for each document, as with texts made from one
   template that are all just too different, the bucket is cut into blocks that meet
   pair by pair. A task compares the full sets of two blocks and returns only
   links that join components, so these pairs are never stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import connected_components, smallest_reached
from .words import few_at_a_time

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 8
SKETCH = 1024  # coordinates from which a similarity is estimated, two bits of each
# Standard deviations below the expected agreement at which a pair is given up:
# about one pair in a million at the least similarity.
SLACK = 4.8
PARTNERS = 32  # documents of other components that each one in a bucket meets as stored pairs
BLOCK = 1 << 20  # shingles of a bucket on either side of a task
LEAST_WEIGHT = 1024  # shingles that a short document counts as, to bound their number
COLUMNS = 2048  # distinct shingles compared at once
FEATURES = "n long, set_key binary, bands array<long>"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHED = 98_304  # values that fit the processor's cache


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text: A-Z in lower
    case, words split at ASCII white space. Shorter texts count as one shingle;
    texts without words give an empty set."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for k in range(min(len(words), SHINGLE_WORDS)):
        out = (out ^ hashes[k : k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a non-empty set: coordinate k is the least value of
    the second permutation, shifted by k, over the scattered shingles."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)  # first permutation
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    step = _CACHED // coordinates
    for start in range(0, len(x), step):
        y = x[None, start : start + step] - shifts
        y ^= y >> np.uint32(16)  # second permutation
        y *= np.uint32(0x85EBCA6B)
        y ^= y >> np.uint32(13)
        y *= np.uint32(0xC2B2AE35)
        np.minimum(least, y.min(axis=1), out=least)
    return least


def _features(texts: pa.Array) -> pa.Array:
    sizes, keys, bands = [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        shingles = shingle_set(text)
        sizes.append(len(shingles))
        if not len(shingles):
            keys.append(None)
            bands.append(None)
            continue
        keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        least = signature(shingles, BANDS * ROWS).reshape(BANDS, ROWS)
        bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), k) - 2**63 for k, row in enumerate(least)])
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["n", "set_key", "bands"])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate of a long signature, 32 to a 64-bit integer."""
    bits = (signature(shingles, SKETCH) >> np.uint32(7)).astype(np.uint8) & 3
    return (bits[::4] << 6 | bits[1::4] << 4 | bits[2::4] << 2 | bits[3::4]).view("<i8")


def _sets(texts: pa.Array) -> pa.Array:
    sets = [shingle_set(t) for t in texts.cast(pa.binary()).to_pylist()]
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array([s.view(np.int64) for s in sets], longs), pa.array([sketch(s) for s in sets], longs)], ["shingles", "sketch"])


def _possible(a: str, b: str, percent: int) -> str:
    """SQL: do the sketches of `a` and `b` leave this similarity possible?"""
    agree = percent / 100 + (1 - percent / 100) / 4  # two bits also agree by chance
    least = agree - SLACK * (agree * (1 - agree) / SKETCH) ** 0.5
    x = [f"({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH // 32)]
    differ = " + ".join(f"bit_count(({v} | shiftrightunsigned({v}, 1)) & {0x5555555555555555}L)" for v in x)
    return f"{differ} <= {int((1 - least) * SKETCH)}"


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `(a, b)` whose full sets reach the similarity."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b")
    return joined.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """`(doc_id, n_shingles, component_id, kept)`, one row for each row of
    `docs`: the smallest id that the document reaches by links of at least
    `percent` similarity, and whether it is the document's own.

    Texts that are null or without words link with nothing. Exact copies share
    a component. Rows that repeat an id are judged each by its own text; a null
    id is no component's smallest unless all of its ids are null. Other columns
    of `docs`, whatever their names, are not read.
    """
    return _judged(docs, doc_id, text, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near copies, the one with the
    smallest id. Its columns stay as they are; whole rows that are repeated stay
    repeated."""
    judged = _judged(docs, doc_id, text, percent).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    dropped = checkpointed(judged.distinct(), "dropped")
    return docs.join(dropped, docs[doc_id].eqNullSafe(dropped["_id"]) & (F.xxhash64(docs[text]) == dropped["_hash"]), "left_anti")


def _judged(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    made = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), F.arrow_udf(few_at_a_time(_features), FEATURES)("text").alias("f"))
    made = checkpointed(made.select("doc_id", "text_hash", "f.*"), "signatures")
    links = _links(rows, made.where("set_key IS NOT NULL"), percent)
    groups = connected_components(links).select(F.col("node").alias("set_key"), F.col("component"))
    sets = made.groupBy("set_key").agg(F.min("doc_id").alias("first_id")).where("set_key IS NOT NULL")
    sets = checkpointed(sets.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")), "groups")
    smallest = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = made.select("doc_id", "n", "text_hash", "set_key").join(sets.join(smallest, "component").select("set_key", "component_id"), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")


def _links(rows: DataFrame, made: DataFrame, percent: int) -> DataFrame:
    one = made.groupBy("set_key").agg(F.min(F.struct("text_hash", "n", "bands")).alias("s"))
    one = checkpointed(one.select("set_key", "s.*"), "sets")
    member = one.select("bands", F.struct("set_key", "n", "text_hash").alias("b"), F.posexplode("bands").alias("band", "bucket"))
    order = Window.partitionBy("band", "bucket").orderBy(F.get("bands", (F.col("band") + 1) % BANDS), "b")
    member = member.select("b", F.array_compact(F.array(F.lag("b").over(order), F.lag("b", 2).over(order))).alias("before"))
    pairs = member.select("b", F.explode("before").alias("a")).distinct()
    neighbours = checkpointed(pairs, "neighbours")

    # The texts of all documents that share a bucket with another one.
    needed = neighbours.select("a.*").union(neighbours.select("b.*")).select("set_key", "text_hash").distinct()
    needed = checkpointed(needed, "needed")
    texts = rows.withColumn("text_hash", F.xxhash64("text")).select("text_hash", "text")
    texts = texts.join(needed.hint("merge"), "text_hash").dropDuplicates(["set_key"])  # grows with the corpus: never broadcast
    made_sets = F.arrow_udf(few_at_a_time(_sets), "struct<shingles:array<long>,sketch:array<long>>")("text")
    sets = checkpointed(texts.select("set_key", made_sets.alias("f")).select("set_key", "f.*"), "shingles")

    close = neighbours.where(100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
    close = close.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"))
    first = checkpointed(_confirmed(close, sets, percent), "links")
    groups = connected_components(first).select(F.col("node").alias("set_key"), "component")

    # Pairs of different components in a bucket; each pair in its first bucket.
    members = one.select("set_key", "n", "bands").join(sets.select("set_key", "sketch"), "set_key").join(groups, "set_key", "left")
    members = checkpointed(members.withColumn("component", F.coalesce("component", "set_key")), "members")
    mixed = checkpointed(_mixed_buckets(members), "mixed")
    open_ = checkpointed(_open(members, mixed.where("NOT many")), "open")
    rest = open_.alias("x").join(
        open_.alias("y"),
        F.expr(
            "x.band = y.band AND x.bucket = y.bucket AND x.component < y.component"
            f" AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND {_possible('x', 'y', percent)}"
            " AND array_position(zip_with(x.bands, y.bands, (p, q) -> p = q), true) = x.band + 1"
        ),
    )
    rest = checkpointed(rest.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")), "rest")
    return first.union(_confirmed(rest, sets, percent)).union(_links_of_blocks(members, mixed.where("many"), sets, percent))


def _entries(members: DataFrame) -> DataFrame:
    weight = F.greatest("n", F.lit(LEAST_WEIGHT)).alias("weight")
    return members.select("set_key", "component", weight, F.posexplode("bands").alias("band", "bucket"))


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """The buckets that hold more than one component, with their weight, their heaviest
    component, and whether their members have `many` partners of other components."""
    parts = _entries(members).groupBy("band", "bucket", "component").agg(F.count("*").cast("double").alias("held"), F.sum("weight").alias("part"))
    whole = parts.groupBy("band", "bucket").agg(
        F.sum("held").alias("held"), F.sum(F.col("held") * F.col("held")).alias("same"), F.sum("part").alias("whole"), F.max(F.struct("part", "component")).alias("main"), F.count("*").alias("components")
    )
    return whole.where("components > 1").select("band", "bucket", "whole", "main", F.expr(f"held * held - same > {2 * PARTNERS} * held").alias("many"))


def _open(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """The members of the `mixed` buckets. Buckets are searched by key alone;
    signatures join only what is found."""
    found = _entries(members).join(mixed.select("band", "bucket"), ["band", "bucket"], "left_semi")
    return found.select("set_key", "band", "bucket").join(members, "set_key")


def _links_of_blocks(members: DataFrame, mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links `(a, b)` between components that meet in the `mixed` buckets, as many as
    it takes to join them. Blocks of the heaviest component meet only the others'."""
    rows = _entries(members).join(mixed, ["band", "bucket"])
    others = F.ceil((F.col("whole") - F.col("main.part")) / BLOCK)  # their blocks have the first numbers
    rows = rows.withColumn("others", others).withColumn("blocks", F.when(F.col("whole") <= BLOCK, 1).otherwise(others + F.ceil(F.col("main.part") / BLOCK)))
    spread = F.xxhash64("set_key")
    main_side = F.col("others") + F.pmod(spread, F.col("blocks") - F.col("others"))
    rows = rows.withColumn("side", F.when(F.col("blocks") == 1, 0).when(F.col("component") != F.col("main.component"), F.pmod(spread, "others")).otherwise(main_side))
    meets = F.when(F.col("side") < F.col("others"), F.col("blocks")).otherwise(F.col("others"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
    cells = rows.select("band", "bucket", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "component", "set_key")
    cells = cells.join(sets.select("set_key", "shingles"), "set_key").drop("set_key")
    return cells.groupBy("band", "bucket", "i", "j").applyInArrow(_join_components(percent), "a binary, b binary")


def common_shingles(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each set of `first` shares with each other one of `second`."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[held[column[order]] > 1]  # the others are in no two sets
    owner, column = owner[order], column[order]
    common = np.zeros((len(first), len(second)), np.int64)
    start = 0
    while start < len(column):
        end = np.searchsorted(column, column[start] + COLUMNS)
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[start:end], column[start:end] - column[start]] = 1
        common += (has[first] @ has[second].T).astype(np.int64)
        start = end
    return common


def _join_components(percent: int):
    def join(cell: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy() for s in cell["shingles"]]
        side, sizes = cell["side"].to_numpy(), np.array([len(s) for s in sets])
        names, component = np.unique(np.array(cell["component"].to_pylist(), object), return_inverse=True)
        first, second = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
        common = common_shingles(sets, first, second)
        together = sizes[first][:, None] + sizes[second] - common
        a, b = np.nonzero((100 * common >= percent * together) & (component[first][:, None] != component[second]))
        reached = smallest_reached(len(names), component[first[a]], component[second[b]])
        moved = np.flatnonzero(reached != np.arange(len(names)))
        return pa.table({"a": pa.array(names[moved], pa.binary()), "b": pa.array(names[reached[moved]], pa.binary())})

    return join
