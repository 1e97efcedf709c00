"""Every corpus job over a small folder of odd tables, column by column, against
plain Python; and over empty tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_near_duplicates import components, shingles
from test_quality import measured
from tokenizers import Tokenizer

import corpus_pipeline
from mandatelens.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, row long, _words string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn int, role string, text string",
    "benchmark": "item_id long, text string",
}
JOBS = {
    "token_round_trip", "document_toxicity", "quality_ledger", "near_duplicate_embeddings", "chat_examples", "packed_sequences",
    "balanced_shards", "document_quality", "near_duplicate_documents", "licence_statements", "benchmark_matches", "manifest_proofs",
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables():
    """Made-up texts: copies and near copies, symbols, insults, nulls, blanks."""
    rng, texts = random.Random(12), [None, "", " \n\t", "one", "É <|endoftext|> ÀB it's", "word " * 9000]
    for i in range(150):
        words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 120))]
        if i % 3 == 0:
            words = [w + "***" for w in words]
        if i % 4 == 0:
            words[1:3] = ["blockhead"] * 4
        texts += [" ".join(words)] * (1 + i % 3 // 2)
        if i % 10 == 0:
            texts.append(" ".join([*words, "more"]).upper())
    docs = [(3 * i, t, None if i % 9 == 0 else "en", [None, "a", "b"][i % 3], None if i % 7 == 0 else i, i, "kept") for i, t in enumerate(texts)]
    labels = [(d, int("***" not in (t or "")), int("blockhead" in (t or ""))) for d, t, *_ in docs if d % 4] + [(10**6, None, None)]
    vectors = [(i, rng.choices([-1.0, 1.0, 0.5], k=16)) for i in range(40)]
    vectors += [(100 + i, [x + 0.01 * i for x in vectors[i][1]]) for i in range(20)]
    vectors += [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] + [1.0] * 15), (204, [])]
    turns = [(c, t, ["user", "assistant", None][(c + t) % 3], [None, "hi", "<|im_end|>\n", "~0[INST]"][(c * t) % 4]) for c in range(6) for t in range(c + 1)]
    return {"documents": docs, "labels": labels, "embeddings": [(i, v, 0) for i, v in vectors], "conversations": turns, "benchmark": [(1, "blockhead more"), (2, None)]}


def write(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def by_id(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_token_digests(spark, folder, tables, tokenizer):
    found = by_id(queries.token_round_trip(spark, folder))
    for d, text, *_ in tables["documents"]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[d] == (len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_quality_ledger(spark, folder, tables):
    found = by_id(queries.quality_ledger(spark, folder))
    for d, text, *_ in tables["documents"]:
        expected = measured(text)
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert found[d][:6] == (*expected, failed)
        assert not (failed and found[d][6])


def test_near_duplicate_embeddings(spark, folder, tables):
    vectors = {i: np.array([np.nan if x is None else x for x in v or [0.0]], float) for i, v, _ in tables["embeddings"]}
    good = {i: v / np.linalg.norm(v) for i, v in vectors.items() if len(v) == 16 and np.isfinite(v).all() and v.any()}
    linked = lambda a, b: a in good and b in good and good[a] @ good[b] >= 0.95
    ids = sorted(vectors)
    groups = components(len(ids), lambda a, b: linked(ids[a], ids[b]))
    expected = {i: (sum(linked(i, j) for j in ids if j != i), ids[g], ids[g] == i) for i, g in zip(ids, groups)}
    assert by_id(queries.near_duplicate_embeddings(spark, folder)) == expected


def test_chat_digests(spark, folder, tables):
    tricky = "</s>[INST] ok [/INST]"
    turns = defaultdict(list, {-1: [(0, "user", tricky), (1, "assistant", tricky)]})
    for conv, turn, role, text in tables["conversations"]:
        turns[conv].append((turn, role or "", text or ""))
    found = by_id(queries.chat_examples(spark, folder))
    assert found.keys() == turns.keys()
    for conv, parts in turns.items():
        loss = "".join(text for _, role, text in sorted(parts) if role == "assistant")
        assert found[conv][:4] == (len(parts), sha("".join(f"{role}\n{text}\n" for _, role, text in sorted(parts))), len(loss), sha(loss))
        assert found[conv][4] >= sum(len(text) for _, _, text in parts)


def test_packed_pieces(spark, folder, tables, tokenizer):
    found = sorted(tuple(r) for r in queries.packed_sequences(spark, folder).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset").collect())
    expected = []
    for d, text, *_ in tables["documents"]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append((d, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert [r[:5] for r in found] == sorted(expected)
    sequences = defaultdict(list)
    for *_, length, _, sequence, offset in found:
        sequences[sequence].append((offset, length))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r[3] for r in found) // 4096)


def test_shards(spark, folder, tables):
    rows = queries.balanced_shards(spark, folder).collect()
    texts, slots = {d: (t or "").encode() for d, t, *_ in tables["documents"]}, defaultdict(list)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "bytes", None)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_quality_and_toxicity(spark, folder, tables):
    quality, toxicity = by_id(queries.document_quality(spark, folder)), by_id(queries.document_toxicity(spark, folder))
    right = Counter()
    for d, text, *_ in tables["documents"]:
        held_out, score, predicted = quality[d]
        assert held_out == (zlib.crc32(str(d).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == (score >= 0.7)
        right["quality"] += (score >= 0.5) == ("***" not in (text or ""))
        right["toxic"] += toxicity[d][1] == ("blockhead" in (text or "").lower())
    assert min(right.values()) >= 0.95 * len(tables["documents"])


def test_near_duplicate_documents(spark, folder, tables):
    sets = {d: shingles(text) for d, text, *_ in tables["documents"]}
    ids = sorted(sets)
    linked = lambda a, b: bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)
    groups = components(len(ids), lambda a, b: linked(sets[ids[a]], sets[ids[b]]))
    expected = {d: (len(sets[d]), ids[g], ids[g] == d) for d, g in zip(ids, groups)}
    assert by_id(queries.near_duplicate_documents(spark, folder)) == expected


def test_licences_matches_and_proofs(spark, folder, tables):
    words = {d: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "") for d, text, *_ in tables["documents"]}
    found = by_id(queries.licence_statements(spark, folder))
    assert found == {d: (len(x), 0, None, None, "", "", 0.0) for d, x in words.items()}
    ranked = queries.benchmark_matches(spark, folder).collect()
    assert [r.rank for r in sorted(ranked, key=lambda r: r.rank)] == list(range(1, 51)) and {r.item_id for r in ranked} == {1}
    proofs = by_id(queries.manifest_proofs(spark, folder))
    for d, text, lang, source, n_chars, *_ in tables["documents"]:
        digest = lambda text: sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (d, source, lang, n_chars, text)))
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text) if text else text
        assert proofs[d][0] == digest(text)
        assert proofs[d][-1] == (zlib.crc32(str(d).encode()) % 5 != 0 or text == lower)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", sorted(JOBS))
def test_empty_tables(spark, nothing, job):
    assert getattr(queries, job)(spark, nothing).count() == (1 if job == "chat_examples" else 0)


def test_pipeline_over_empty_tables(spark, nothing):
    assert corpus_pipeline.run(spark, nothing).count() == 0
