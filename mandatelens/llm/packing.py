"""Pack tokenized documents into sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into whole sequences and a rest. The
rests and the shorter documents are dealt into blocks of bounded size. For each
block several islands breed packings: a crossover injects whole well-filled
sequences of one parent into the other, drops the sequences that would hold a
document twice, and best-fits the displaced documents. Between epochs each
island's best packing migrates to the next island. Sequences that end up
poorly filled are dissolved, and their documents are packed again across blocks.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .bpe import packed_ids

SEQUENCE = 4096
END_ID = 1
BLOCK = 4000
ISLANDS, EPOCHS = 2, 2
POPULATION, GENERATIONS = 4, 12
WELL_FILLED = 0.995


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """`bins` with `items` added in their order, each where it leaves the least
    room."""
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in items:
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        insort(room, (left - lengths[i], k))
    return bins


def fitness(lengths: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(lengths: list[int], base: list[list[int]], donor: list[list[int]], capacity: int, rng: random.Random) -> list[list[int]]:
    """`base` with well-filled bins of `donor`, each document held once."""
    fill = {k: sum(lengths[i] for i in b) for k, b in enumerate(donor)}
    best = sorted(fill, key=lambda k: -fill[k])[: max(1, len(donor) // 2)]
    injected = [list(donor[k]) for k in rng.sample(best, max(1, len(best) // 3))]
    taken = {i for b in injected for i in b}
    whole = [list(b) for b in base if taken.isdisjoint(b)]
    displaced = [i for b in base if not taken.isdisjoint(b) for i in b if i not in taken]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, injected + whole, capacity)


def evolve(lengths: list[int], packings: list[list[int]], seed: int, capacity: int = SEQUENCE) -> list[int]:
    """The best packing, as the bin of each item, that an island breeds from
    the given ones. It ends early at the fewest bins that can hold the total."""
    rng = random.Random(seed)
    population = []
    for packing in packings:
        bins: dict[int, list[int]] = {}
        for i, b in enumerate(packing):
            bins.setdefault(b, []).append(i)
        population.append(list(bins.values()))
    least = -(-sum(lengths) // capacity)
    score = lambda bins: fitness(lengths, bins, capacity)
    while not population or len(population) < POPULATION and min(map(len, population)) > least:
        noise = 0.2 if population else 0  # the first one goes strictly by length
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * rng.uniform(1 - noise, 1))
        population.append(best_fit(lengths, order, [], capacity))
    for _ in range(GENERATIONS):
        population.sort(key=score, reverse=True)
        if len(population[0]) <= least:
            break
        base, donor = rng.sample(population[:POPULATION], 2)
        population = [*population[: POPULATION - 1], crossover(lengths, base, donor, capacity, rng)]
    best = max(population, key=score)
    placed = [0] * len(lengths)
    for k, b in enumerate(best):
        for i in b:
            placed[i] = k
    return placed


def _island(capacity: int):
    def evolve_all(lengths: pa.Array, packings: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = zip(lengths.to_pylist(), packings.to_pylist(), seeds.to_pylist())
        return pa.array([evolve(n, p, s, capacity) for n, p, s in rows], pa.list_(pa.int32()))

    return F.arrow_udf(evolve_all, "array<int>")


def _packed_blocks(open_: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """`(row, block, bin)` of the rows `(row, length)`, packed block by block."""
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    items = open_.select(block, "row", "length").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "row")), False).alias("items"))
    items = checkpointed(items, "blocks")
    islands = items.select("block", F.col("items.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    islands = islands.withColumn("packings", F.array().cast("array<array<int>>"))
    neighbours = Window.partitionBy("block").orderBy("island")
    for epoch in range(EPOCHS):
        seed = F.col("island") + epoch * ISLANDS
        islands = checkpointed(islands.withColumn("best", _island(capacity)("lengths", "packings", seed)), "islands")
        migrant = F.coalesce(F.lag("best").over(neighbours), F.last("best").over(neighbours.rowsBetween(0, Window.unboundedFollowing)))
        islands = islands.withColumn("packings", F.array("best", migrant))
    best = islands.groupBy("block").agg(F.min_by("best", F.struct(F.array_max("best"), "island")).alias("best"))
    return items.join(best, "block").select("block", F.inline(F.arrays_zip(F.col("items.row").alias("row"), F.col("items.length").alias("length"), F.col("best").alias("bin"))))


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: the sequence of each piece and
    its place there, gapless from 0.

    Every row is a piece of its own, also if it repeats another. Lengths must
    lie between 1 and `capacity`; other rows, with a null length say, get no
    sequence. An empty table gives an empty result. Columns with the names of
    the two new ones are replaced, all others stay.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = pieces.select(F.struct(*kept).alias("piece"), F.monotonically_increasing_id().alias("row"))
    stored = checkpointed(stored, "pieces")
    fits = stored.select("row", F.col("piece")[length].cast("int").alias("length")).where(f"length between 1 and {capacity}")
    done = fits.where(F.col("length") == capacity).select("row", "length", F.lit(0).alias("round"), F.col("row").alias("block"), F.lit(0).alias("bin"))
    open_, left, round_ = fits.where(F.col("length") < capacity), None, 0
    while (now := open_.count()) and (left is None or now < left):
        left, round_, blocks = now, round_ + 1, -(-now // BLOCK)
        packed = checkpointed(_packed_blocks(open_, blocks, capacity), "packed")
        filled = packed.groupBy("block", "bin").agg(F.sum("length").alias("filled"))
        good = filled.where(F.col("filled") >= (WELL_FILLED * capacity if blocks > 1 else 0)).select("block", "bin")
        done = done.union(packed.join(good, ["block", "bin"]).select("row", "length", F.lit(round_), "block", "bin"))
        open_ = packed.join(good, ["block", "bin"], "left_anti").select("row", "length")
    if now:  # nothing was well filled any more: the last packing stands
        done = done.union(packed.join(good, ["block", "bin"], "left_anti").select("row", "length", F.lit(round_), "block", "bin"))
    sequence = Window.partitionBy("round", "block", "bin").orderBy("row")
    # Whole pieces are numbered down from -1, the others up by round, block and bin.
    number = F.when(F.col("round") == 0, -1 - F.col("row")).otherwise(F.expr("shiftleft(CAST(round AS long), 56) + shiftleft(CAST(block AS long), 16) + bin"))
    placed = done.select("row", number.alias("sequence_id"), (F.sum("length").over(sequence) - F.col("length")).alias("offset"))
    return stored.join(placed, "row", "left").select("piece.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, text: str | Column = "text", capacity: int = SEQUENCE, tokenizer_path: str | None = None) -> DataFrame:
    """The documents as pieces of at most `capacity` tokens: the columns of
    `docs`, `piece` from 0, `start`, `length` and `ids`.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit
    integers. Every document ends in `END_ID`, so null and empty texts give a
    piece of one token. Only the last piece of a document is shorter than
    `capacity`. Columns with the names of the new ones are replaced.
    """
    ids = F.concat(packed_ids(docs.sparkSession, text, tokenizer_path), F.lit(END_ID.to_bytes(4, "little")))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("piece", "start", "length", "ids")]
    rows = docs.select(F.struct("*").alias("doc"), ids.alias("all")).withColumn("n", F.expr("octet_length(all) div 4"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"CAST((n - 1) div {capacity} AS int)"))).alias("piece"))
    rows = rows.withColumn("start", F.col("piece").cast("long") * capacity)
    rows = rows.withColumn("length", F.least(F.lit(capacity).cast("long"), F.col("n") - F.col("start")))
    part = F.substring("all", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return rows.select(*kept, "piece", "start", "length", part.alias("ids"))


def pack_documents(docs: DataFrame, text: str = "text", capacity: int = SEQUENCE, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all documents with their token ids and their place in a
    sequence; see `token_pieces` and `pack`."""
    return pack(token_pieces(docs, text, capacity, tokenizer_path), capacity=capacity)
