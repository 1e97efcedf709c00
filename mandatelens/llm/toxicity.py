"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A document is a sparse vector: the counts of telling words and word beginnings,
which catch a stem in all its forms. One weight per feature serves every grade;
ordered thresholds cut the weighted sum into grades, and the result is the
expected grade.

The features are those whose share differs most between toxic and clean
documents. Grades of labelled documents come from the labels: 0 is clean, and a
toxic document's grade rises with its number of offending terms.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import each_text, few_at_a_time

STEM = 5  # characters of a word beginning
SAMPLE = 6000  # labelled documents of either label that the model is fitted on
VOCABULARY = 4096
GRADE_TERMS = (1, 4, 8)  # toxic documents from so many offending terms on: grades 1, 2, 3
TOXIC_FROM = 0.35  # expected severity


def terms(text: str | None) -> Counter:
    """A text's words, lower case and without punctuation around them, and the
    beginnings of longer ones, with counts."""
    words = [w.strip(".,;:!?\"'()#*$%&|<>") for w in (text or "").lower().split()]
    found = Counter(words)
    found.update(w[:STEM] + "-" for w in words if len(w) > STEM)
    return found


def _term_counts(texts: pa.Array) -> pa.Array:
    return pa.array([list(terms(t).items()) for t in texts.to_pylist()], pa.map_(pa.string(), pa.int64()))


@dataclass(frozen=True)
class OrdinalRegression:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected grade: the sum over thresholds of the chance to pass them."""
        found = self.weights.keys() & (counts := terms(text)).keys()
        z = sum(self.weights[s] * np.log1p(counts[s]) for s in sorted(found))
        return float(sum(1 / (1 + np.exp(np.clip(t - z, -500, 500))) for t in self.thresholds))

    def expected_severity(self, text: str | Column) -> Column:
        """Expected severity of a text column, from 0 to the number of
        thresholds. Null and empty texts get that of a text without features."""
        model = self

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            return pa.array([model.severity(t.decode() if t else t) for t in each_text(texts)], pa.float64())

        return of(text)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> OrdinalRegression:
    """Fit on a bounded sample of the documents that `labels` marks 0 or 1.

    Null texts count as empty; rows that repeat a document and its label count
    once, and null ids are left out. Labels of one kind only are an error; if no
    document is labelled, the model finds nothing toxic.
    """
    marks = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).alias("label")).distinct()
    total = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    if not total:
        return OrdinalRegression({}, ())
    if set(total) != {0, 1}:
        raise ValueError("documents of both labels are needed")
    # About SAMPLE documents of either label at most, chosen by a hash of the id.
    share = F.when(F.col("label") == 1, min(1.0, SAMPLE / total[1])).otherwise(min(1.0, SAMPLE / total[0]))
    chosen = F.broadcast(marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)))
    counted = F.arrow_udf(few_at_a_time(_term_counts), "map<string,long>")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    rows = rows.dropDuplicates(["id", "label", "text"])  # of the sample only
    rows = checkpointed(rows.select("id", "label", counted("text").alias("terms")), "labelled")

    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not n:
        return OrdinalRegression({}, ())
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    if not n_toxic or not n_clean:
        raise ValueError("no labelled document of one label is in the table")
    df = rows.select("label", F.explode(F.map_keys("terms")).alias("term")).groupBy("term").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    telling = df.where("t + c >= 8 AND term <> ''").withColumn("odds", odds).where(F.abs("odds") > 1)
    picked = telling.orderBy(F.desc(F.abs("odds") * F.sqrt(F.col("t") + F.col("c"))), "term").limit(VOCABULARY).collect()
    vocabulary = {r["term"]: k for k, r in enumerate(picked)}
    offending = np.array([r["odds"] > 3 for r in picked], bool)

    # The sample as a sparse matrix; its size is bounded by SAMPLE.
    known = docs.sparkSession.createDataFrame(list(vocabulary.items()), "term string, column int")
    cells = rows.select("id", F.explode("terms").alias("term", "n")).join(F.broadcast(known), "term").select("id", "column", "n").toArrow()
    sample = rows.select("id", "label").distinct().toArrow()
    place = {x: i for i, x in enumerate(sample["id"].to_pylist())}
    row = np.array([place[x] for x in cells["id"].to_pylist()], int)
    column, counts = cells["column"].to_numpy().astype(int), cells["n"].to_numpy()
    found = np.bincount(row, counts * offending[column], len(place))
    grades = np.where(sample["label"].to_numpy() == 1, 1 + sum(found >= g for g in GRADE_TERMS[1:]), 0)
    likely = np.where(grades > 0, total[1] / n_toxic, total[0] / n_clean)  # documents that each stands for
    weights, thresholds = fit_cumulative(row, column, np.log1p(counts), grades, likely / likely.sum(), len(vocabulary))
    return OrdinalRegression({s: float(weights[k]) for s, k in vocabulary.items() if abs(weights[k]) > 1e-4}, tuple(map(float, thresholds)))


def fit_cumulative(row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, share: np.ndarray, features: int, steps: int = 300, penalty: float = 2e-4):
    """Weights and ordered thresholds that maximise the penalised likelihood of
    the grades: P(grade >= k) = logistic(x.w - threshold k). `row`, `column` and
    `value` are the entries of the sparse matrix, `share` is the weight of each
    document. Adam steps; the gaps between
    thresholds are exponentials, which keeps them in order. The fewer documents
    have a feature, the more its weight is held back."""
    levels = max(1, int(grades.max()))
    params = np.zeros(features + levels)
    held = penalty * (1 + 100 / np.maximum(1, np.bincount(column, minlength=features)))
    m, v = np.zeros_like(params), np.zeros_like(params)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    for step in range(1, steps + 1):
        w, gaps = params[:features], np.exp(params[features + 1 :])
        cuts = np.concatenate([[params[features]], params[features] + np.cumsum(gaps)])
        z = np.bincount(row, w[column] * value, len(grades))
        above = np.column_stack([np.ones(len(z)), logistic(z[:, None] - cuts), np.zeros(len(z))])
        slope = above * (1 - above)
        i = np.arange(len(z))
        p = np.maximum(above[i, grades] - above[i, grades + 1], 1e-12)
        by_cut = np.zeros((len(z), levels + 2))  # of the log likelihood, by what lies above each cut
        by_cut[i, grades] += slope[i, grades] / p
        by_cut[i, grades + 1] -= slope[i, grades + 1] / p
        by_cut *= share[:, None]
        g = np.zeros_like(params)
        g[:features] = np.bincount(column, by_cut.sum(axis=1)[row] * value, features) - held * w
        cut = -by_cut[:, 1:-1].sum(axis=0)
        g[features] = cut.sum()
        g[features + 1 :] = [gap * cut[k + 1 :].sum() for k, gap in enumerate(gaps)]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        params = params + 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(params[features + 1 :])
    return params[:features], np.concatenate([[params[features]], params[features] + np.cumsum(gaps)])
