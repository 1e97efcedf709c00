"""Near duplicates against brute force over all pairs."""

import math
import random

import numpy as np
import pytest

from mandatelens.llm import minhash, vectors
from mandatelens.llm.components import connected_components
from mandatelens.session import checkpointed


def components(n, linked):
    """Smallest reachable position of each of `n`, by brute force."""
    label = list(range(n))
    while True:
        new = [min([label[i], *(label[j] for j in range(n) if i != j and linked(i, j))]) for i in range(n)]
        if new == label:
            return label
        label = new


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    out = [None, "", " \n", "two words", "Two  WORDS", "É words", "é words"]
    for _ in range(60):  # a family of copies of copies
        base = list(base)
        base[rng.randrange(len(base))] = f"n{rng.randrange(10**6)}"
        out += [" ".join(base)] * rng.choice([1, 1, 3])
    return out + [" ".join(f"w{rng.randrange(400)}" for _ in range(80)) for _ in range(20)]


def test_document_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(t, 100 + i, "x") for i, t in enumerate(texts)], "text string, doc_id long, component_id string")
    sets = [shingles(t) for t in texts]
    linked = lambda i, j: bool(sets[i] and sets[j]) and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    expected = components(len(texts), linked)
    found = minhash.near_duplicates(docs, percent=85).collect()
    assert len(found) == len(texts)
    for row in found:
        i = row.doc_id - 100
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), 100 + expected[i], expected[i] == i)
    kept = minhash.drop_near_duplicates(docs, percent=85)
    assert kept.columns == docs.columns
    assert {r.doc_id - 100 for r in kept.collect()} == {i for i, x in enumerate(expected) if i == x}


@pytest.mark.parametrize("block", [1 << 20, 20_000])
def test_texts_of_one_template_are_not_stored_as_pairs(spark, monkeypatch, block):
    """Made-up texts that differ from a template in a few words: most pairs are just
    too different to link."""
    rng = random.Random(5)
    template = [f"w{i}" for i in range(600)]
    made = []
    for i in range(1, 161):  # every fourth is a copy of the one before
        words = list(template) if i % 4 else made[-1].split()
        for place in rng.sample(range(600), 6 if i % 4 else 1):
            words[place] = f"n{i}-{place}"
        made.append(" ".join(words))
    numbers = {}
    sets = [{numbers.setdefault(x, len(numbers)) for x in shingles(t)} for t in made]
    linked = [[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    expected = components(len(made), lambda i, j: linked[i][j])
    assert 20 < len(set(expected)) < 150
    stored = {}

    def counted(df, name="stage"):
        df = checkpointed(df, name)
        stored[name] = df.count()
        return df

    monkeypatch.setattr(minhash, "checkpointed", counted)
    monkeypatch.setattr(minhash, "BLOCK", block)
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(expected))
    assert stored["rest"] < len(made) * (len(made) - 1) / 2 / 4


def test_common_shingles_of_wide_sets():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, n)) for n in (1, 50, 3000, 8000, 8000)]
    first, second = np.array([0, 4]), np.array([1, 2, 3])
    common = minhash.common_shingles(sets, first, second)
    assert common.tolist() == [[len(np.intersect1d(sets[a], sets[b])) for b in second] for a in first]
    assert minhash.common_shingles([np.array([1]), np.array([2])], np.array([0]), np.array([1])).tolist() == [[0]]


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "one two three"), (7, "one two three"), (7, "one two three"), (8, None), (8, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, 7, False), (7, 7, True), (7, 7, True), (8, 8, True), (8, 8, True)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = [c + rng.normal(size=20) * s for c in centres for s in (0, 0.1, 0.2, 0.2, 0.3)] + [centres[0] * 1e200, centres[1] * 1e-200]
    odd = [None, [], [0.0] * 20, [None, *[1.0] * 19], [math.nan] * 20, [math.inf] * 20, [1.0, 2.0]]
    data = [*(r.tolist() for r in rows), *odd]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(data)], "vec_id long, embedding array<double>, kept string")
    unit = [r / np.abs(r).max() / np.linalg.norm(r / np.abs(r).max()) for r in rows]
    linked = lambda i, j: i < len(unit) and j < len(unit) and unit[i] @ unit[j] >= 0.95
    expected = components(len(data), linked)
    found = vectors.near_duplicate_vectors(table).collect()
    assert len(found) == len(data)
    for row in found:
        i = row.vec_id
        links = sum(linked(i, j) for j in range(len(data)) if j != i)
        assert (row.n_links, row.component_id, row.kept) == (links, expected[i], expected[i] == i)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_blocks_of_a_large_group_count_every_link(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 4)
    table = spark.createDataFrame([(i, [1.0, i / 1000]) for i in range(30)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()} == {(29, 0)}


@pytest.mark.parametrize("block", [1024, 64])
def test_few_links_in_a_dense_cluster_are_all_found(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(5)
    x = rng.normal(size=32) / 32**0.5 + rng.normal(size=(600, 32)) * 0.33 / 32**0.5  # most cosines are 0.84 to 0.92
    x[300:340] = x[:40] + rng.normal(size=(40, 32)) * 0.2 / 32**0.5
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = x @ x.T >= 0.95
    expected = components(len(x), lambda i, j: links[i, j])
    assert 40 < len(set(expected)) < 600
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {i: (links[i].sum() - 1, expected[i]) for i in range(len(x))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_sketches_agree_as_the_sets_do():
    shared, more = np.random.default_rng(3).integers(0, 2**63, (2, 1000), dtype=np.uint64)
    a, b = np.union1d(shared, more[:100]), np.union1d(shared, more[100:200])  # similarity 1000 / 1200
    differ = minhash.sketch(a) ^ minhash.sketch(b)
    differ = sum(((int(x) | int(x) >> 1) & 0x5555555555555555).bit_count() for x in differ.view(np.uint64))
    assert abs(1 - differ / minhash.SKETCH - (1000 / 1200 + 200 / 1200 / 4)) < 0.05
