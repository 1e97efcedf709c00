"""Quality rules against plain Python, and both classifiers on held-out texts."""

import random
import re
from collections import defaultdict

import pytest

from mandatelens.llm import quality_classifier, quality_rules, toxicity


def measured(text):
    text = text or ""
    words, windows, lines, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list), set(), 0
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            repeated += line in lines
            lines.add(line)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measurements_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n", "a " * 8, "a " * 9, "x\ny\nx\n\n \nx", "#*$%&|<> ~", "\x85é\xa0 b", "long" * 5000]
    texts += [" ".join(rng.choice("abc") for _ in range(60)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    for r in quality_rules.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id])


def test_policies_and_ablations_read_only_bits(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (4,), (5,), (2,)], "failed_bits long")
    assert [r.kept for r in quality_rules.apply_policy(rows, "base").collect()] == [True, False, False, True, False, False]
    found = {(r.policy, r.rule): (r.n_kept, r.n_kept_without) for r in quality_rules.ablations(rows).collect()}
    assert found["base", "too_few_words"] == (2, 5)
    assert found["v1", "too_few_words"] == (1, 3)
    assert quality_rules.ablations(rows.limit(0)).count() == len(found)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose; every third text is full of symbols, and every fourth
    insults somebody."""
    rng, rows = random.Random(6), []
    for i in range(600):
        words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            words = [w + "***" for w in words]
        if i % 4 == 0:
            words[1 : 1 + rng.randint(1, 6)] = ["blockhead"] * 3
        rows.append((i, " ".join(words), int(i % 3 > 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()


def test_quality_of_texts_held_out(spark, corpus):
    rows = corpus.withColumn("statistics", quality_classifier.statistics("text")).withColumnRenamed("quality", "label")
    model = quality_classifier.fit(rows.where("doc_id % 2 = 0"))
    scored = rows.where("doc_id % 2 = 1").withColumn("score", model.score("statistics")).collect()
    assert sum((r.score >= 0.5) == r.label for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100000,), (" \n",)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(quality_classifier.statistics("text"))).collect())
    with pytest.raises(ValueError):
        quality_classifier.fit(rows.where("label = 1"))


def test_toxicity_of_texts_held_out(spark, corpus):
    labels = corpus.where("doc_id % 2 = 0 OR doc_id % 3 = 0").select("doc_id", "toxic")
    model = toxicity.fit(corpus.select("doc_id", "text"), labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = corpus.join(labels, "doc_id", "left_anti").withColumn("severity", model.expected_severity("text")).collect()
    assert sum((r.severity >= toxicity.TOXIC_FROM) == r.toxic for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("blockhead " * 50,)], "text string")
    low, same, high = [r[0] for r in odd.select(model.expected_severity("text")).collect()]
    assert low == same < toxicity.TOXIC_FROM < high
