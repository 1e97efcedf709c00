"""Licence scans, ranked search and Merkle proofs against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from mandatelens.llm import licenses, manifest, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---- licences ----

# Made-up texts with real notices and tags in them.
LICENSED = [
    (None, [], [], 0.0),
    ("", [], [], 0.0),
    ("Under THE mit-license, under the MIT license", [(0, "mit"), (4, "mit")], ["mit"], 0.1),
    ("xunder the mit license; under the mit licensed", [], [], 0.0),
    ("cc by nc by nc Apache License, Version 2.0", [(0, "cc-by-nc"), (5, "apache-2")], ["apache-2", "cc-by-nc"], 1.0),
    ("# SPDX-License-Identifier: MIT OR GPL-3.0-or-later\nAND AGPL-3.0", [], ["gpl", "mit"], 0.1),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-exception) AND MIT */", [], ["gpl", "mit"], 0.5),
    ("SPDX-License-Identifier: nonsense", [], [], 0.0),
    ("é\n" + "word " * 30000 + "under the mit license", [(30001, "mit")], ["mit"], 0.1),
]


def test_licence_statements(spark):
    docs = spark.createDataFrame([(i, x[0], 5) for i, x in enumerate(LICENSED)], "doc_id long, text string, licenses int")
    for row in licenses.scan(docs).collect():
        text, notices, labels, restriction = LICENSED[row.doc_id]
        assert row.licenses.n_words == len(WORD.findall(text or ""))
        assert [(n.word, n.label) for n in row.licenses.notices] == notices
        assert (row.licenses.labels, row.licenses.restriction) == (labels, restriction)
    assert licenses.scan(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "expression", "labels", "restriction"),
    [
        ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", None, {"mit", "gpl", "cc-by-nc"}, 0.1),  # `and` binds closer
        ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", None, {"mit", "gpl", "cc-by-nc"}, 1.0),
        ("AGPL-3.0 with GCC-exception-3.1 or AGPL-3.0", None, {"agpl"}, 0.5),
        ("MIT and everything else is prose", "MIT", {"mit"}, 0.1),
        ("((Apache-2.0", None, {"apache-2"}, 0.1),
        ("GPL-2.0 WITH MIT", "GPL-2.0", {"gpl"}, 0.7),
        ("ISC AND (", "ISC", {"isc"}, 0.1),
    ],
)
def test_licence_expressions(text, expression, labels, restriction):
    assert licenses.evaluate(text) == (expression or text, (labels, restriction))


def test_what_is_no_licence_expression():
    assert [licenses.evaluate(x) for x in ("", "(", "AND MIT", "whatever", ")")] == [None] * 5


# ---- search ----


def ranked(docs, query, k):
    counts = {d: Counter(WORD.findall(lower(text))) for d, text in docs}
    length = {d: sum(c.values()) for d, c in counts.items()}
    n, total = sum(x > 0 for x in length.values()), sum(length.values())
    found = []
    for d, c in counts.items():
        score = 0
        for term in set(WORD.findall(lower(query))) & c.keys():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in x for x in counts.values()) + 1)))
            score += weight * ((10**9 * c[term]) // (1000 * c[term] + 20 * (50 + (50 * length[d] * n) // total)))
        if score > 0:
            found.append((-score, d))
    return [(rank, d, -score) for rank, (score, d) in enumerate(sorted(found)[:k], 1)]


@pytest.mark.parametrize("group_bytes", [search.GROUP_BYTES, 300])
def test_rankings_equal_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(search, "GROUP_BYTES", group_bytes)  # also several groups of queries
    monkeypatch.setattr(search, "WINDOW", 16)
    rng = random.Random(4)
    words = ["the", "of", "and", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choices(words, [90, 60, 40, *(60 / (i + 1) for i in range(60))], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(400 + i, "THE same, text of-all w7 É") for i in range(30)] + [(500, None), (501, ""), (502, "... !"), (503, text(20000))]
    queries = [(0, "the of and"), (1, "w3 w50 the"), (2, "same TEXT é"), (3, None), (4, "nowhere"), (5, text(30)), (6, "w59"), (6, "w58")]
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(q, t, 1) for q, t in queries], "item_id int, text string, n int")
    found = defaultdict(list)
    for row in search.search(frame, asked, k=20).collect():
        found[row.item_id].append((row.rank, row.doc_id, row.score))
    expected = defaultdict(list)
    for q, t in queries:
        expected[q] += ranked(docs, t, 20)
    assert {q: sorted(x) for q, x in found.items()} == {q: sorted(x) for q, x in expected.items() if x}


def test_search_in_or_for_nothing(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a text")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).columns == search.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.search(docs, items.limit(0)).count() == 0


# ---- manifest ----


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climbed(nodes):
    """The digest over all nodes and, for each, the (place, run) pairs on its way."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            way.append((place % 16, nodes[place - place % 16 :][:16]))
        places = [p // 16 for p in places]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def expected_proofs(records):
    groups = defaultdict(list)
    for source, number, leaf, claimed in records:
        groups[source].append((number, leaf, claimed))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: climbed([leaf for _, leaf, _ in sorted(groups[s])]) for s in order}
    root, ways = climbed([below[s][0] for s in order])
    out = {}
    for source, upper in zip(order, ways):
        for (number, _, folded), way in zip(sorted(groups[source]), below[source][1]):
            beside = ""
            for place, run in way + upper:
                folded = digest("".join([*run[:place], folded, *run[place + 1 :]]))
                beside += "".join(run[:place] + run[place + 1 :])
            out[number] = (below[source][0], root, digest(beside), folded, folded == root)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 1, "a": 1, "é": 300, "Z": 16}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_plain_python(spark, sizes):
    records, number = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            number += 7
            leaf = digest(str(number))
            records.append((source, number % 1009, leaf, digest("altered") if number % 5 == 0 else leaf))
    rows = spark.createDataFrame([(*r, "kept") for r in records], "source string, doc_id long, leaf string, claimed string, place string")
    found = manifest.prove(manifest.build(rows), "claimed").collect()
    assert {r.doc_id: (r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found} == expected_proofs(records)
    assert {r.place for r in found} == {"kept"}


def test_manifest_of_odd_tables(spark):
    schema = "source string, doc_id long, leaf string, claimed string"
    assert manifest.prove(manifest.build(spark.createDataFrame([], schema))).count() == 0
    same = (None, None, digest("x"), None)  # repeated rows, and nulls wherever they may be
    found = manifest.prove(manifest.build(spark.createDataFrame([same, same], schema)), "claimed").collect()
    assert [(r.root, r.verified) for r in found] == [(digest(2 * digest("x")), False)] * 2


def test_record_digest_separates_fields(spark):
    rows = spark.createDataFrame([(1, "aé", None), (None, "", "-")], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.record_digest("a", "b", "c")).collect()]
    assert found == [digest("1:13:aé-"), digest("-0:1:-")]
