"""Chat examples, packed sequences and shards keep every row and text."""

import random
from collections import defaultdict

import numpy as np

from mandatelens.llm import chat, packing, sharding

# Made-up turns that imitate control strings and escapes.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "~1 ~0~ ~", "ends with <", None, ""]


def test_chat_examples_read_back(spark):
    turns = [(c, t, ["user", "assistant", "system", None][(c + t) % 4], TRICKY[(c * t) % 6], "x") for c in range(8) for t in range(c + 1)]
    turns += [(3, 1, "assistant", "twice", "x")] * 2 + [(None, None, "assistant", "no key", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, example string")
    rows = chat.examples(table)
    expected = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    back = {r.conv_id: r for r in chat.read_back(rows).collect()}
    assert back.keys() == expected.keys()
    for conv, parts in expected.items():
        parts.sort()
        assert back[conv].turns == [f"{role}\n{text}" for _, role, text in parts]
        assert "".join(back[conv].losses) == "".join(text for _, role, text in parts if role == "assistant")
    for r in rows.where("conv_id = 7").collect():  # the reply comes last, and alone is trainable
        assert r.loss_length == 0 or r.formatted[r.loss_start + r.loss_length :] == chat.END
    assert chat.examples(table.limit(0)).count() == 0


def test_packing_is_gapless_and_close_to_the_least(spark):
    rng = random.Random(8)
    lengths = [rng.choice([1, 5, 60, 700, 1500, 4000, 4096]) + (rng.randrange(90) if rng.random() < 0.5 else 0) for _ in range(900)]
    lengths = [min(n, 4096) for n in lengths]
    rows = spark.createDataFrame([(i % 50, n, "x") for i, n in enumerate(lengths)] + [(0, None, "x")], "doc_id long, length long, offset string")
    found, bins = packing.pack(rows).collect(), defaultdict(list)
    assert len(found) == 901
    for r in found:
        if r.length is not None:
            bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(bins) <= 1.05 * sum(lengths) / 4096 + 1
    assert packing.pack(rows.limit(0)).count() == 0


def test_crossover_holds_every_item_once():
    rng = random.Random(1)
    lengths = [rng.randint(1, 90) for _ in range(200)]
    parents = [packing.best_fit(lengths, rng.sample(range(200), 200), [], 100) for _ in range(2)]
    child = packing.crossover(lengths, *parents, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(200))
    assert all(sum(lengths[i] for i in b) <= 100 for b in child)


def test_long_documents_are_cut_into_whole_pieces(spark):
    docs = spark.createDataFrame([(1, "word " * 9000), (2, None), (2, "")], "doc_id long, text string")
    rows = packing.pack_documents(docs).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in rows] == [(1, 0, 0, 4096), (1, 1, 4096, 4096), (1, 2, 8192, 809), (2, 0, 0, 1), (2, 0, 0, 1)]
    assert np.frombuffer(rows[2].ids, "<u4")[-1] == packing.END_ID


def test_shards_are_balanced_and_numbered(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(["word"] * rng.randint(1, 60)) + str(i) for i in range(3000)]
    texts += ["one text that a third of the rows repeat"] * 1500 + [None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows, shards = sharding.assign_shards(docs, 6).collect(), defaultdict(list)
    assert len(rows) == len(texts)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in x) for x in shards.values()]
    assert len(shards) == 6 and max(sizes) < 1.03 * min(sizes)
    assert max(map(len, shards.values())) < 1.1 * min(map(len, shards.values()))
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in shards.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    few = docs.drop("shard").limit(50)
    sharding.write_shards(few, sharding.assign_shards(few, 3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50
