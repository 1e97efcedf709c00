"""Document quality by a regularised quadratic discriminant.

A document becomes a short vector of statistics over its whole text, transformed
so that each class is roughly normal. Each class has its mean and a covariance
shrunk towards its diagonal and towards the covariance of all classes. The score is the
difference of the classes' log densities, from Mahalanobis distances by Cholesky
factors that are computed once and sent to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import each_text

FEATURES = (
    "words", "word_length", "capitals", "digits", "symbols", "exclamations", "stops",
    "lines", "distinct_words", "distinct_pairs", "repeated_lines", "accents",
)
_GROUPS = np.zeros((256, 7), bool)
for _column, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~@=_+", b"!?", b".,;:", b"\n", range(0xC2, 0xF5))):
    _GROUPS[list(_bytes), _column] = True
# Ordinary prose: its size, and its shares of the byte groups above.
TYPICAL_LETTERS, TYPICAL_WORDS, TYPICAL_LINES = 300, 60, 10
TYPICAL = np.array([0.02, 0, 0, 0, 0.03, 0.005, 0.03])


def text_statistics(text: bytes | None) -> list[float]:
    """The features of one whole text; null counts as empty. Shares enter by
    their square root, counts by their logarithm. Every share is taken as if
    some typical text stood before it, so that short texts don't look odd."""
    text = text or b""
    words = text.split()
    n, letters = len(words), sum(map(len, words))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUPS
    capitals, digits, symbols, marks, stops, breaks, accents = np.sqrt((counts + TYPICAL_LETTERS * TYPICAL) / (letters + TYPICAL_LETTERS))
    lines = [x for x in text.split(b"\n") if x]
    return [
        np.log1p(n), np.log((letters + TYPICAL_LETTERS) / (n + TYPICAL_WORDS)), capitals, digits, symbols, marks, stops, breaks,
        np.log((len(set(words)) + TYPICAL_WORDS) / (n + TYPICAL_WORDS)),
        np.sqrt(max(0, n - 1 - len(set(zip(words, words[1:])))) / (n + TYPICAL_WORDS)),
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + TYPICAL_LINES)),
        accents,
    ]


def statistics(text: str | Column) -> Column:
    """`text_statistics` as an array column."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in each_text(texts)], pa.list_(pa.float64()))

    return of(text)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0, 1): mean, inverse Cholesky factor, and log determinant of
    that factor plus the log of the class's share."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray
    scale: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0 for each row of `x`."""
        logs = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return logs[1] - logs[0]

    def score(self, vectors: str | Column) -> Column:
        """Scores from 0 to 1 of an array column; higher means class 1. Log odds
        are softened, in order, so that far documents do not tie at 0 or 1."""
        model = self

        @F.arrow_udf("double")
        def of(arrays: pa.Array) -> pa.Array:
            x = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
            odds = model.log_odds(x)
            return pa.array(1 / (1 + np.exp(-np.sign(odds) * model.scale * np.log1p(np.abs(odds) / model.scale))))

        return of(vectors)


def fit(rows: DataFrame, vectors: str = "statistics", label: str = "label", pooled: float = 0.1, diagonal: float = 0.1) -> QuadraticDiscriminant:
    """Fit on every row whose label is 0 or 1.

    Spark sums the products of the features per class; only these moments
    reach the driver, so nothing there grows with the rows. `pooled` and
    `diagonal` are the shares of the common covariance and of the diagonal in a
    class's covariance. Rows of one class only are an error; without any rows, the
    model gives every vector a score of 0.5.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    at = lambda i: F.get(vectors, F.lit(i))
    sums = [F.array(*(F.sum(at(i)) for i in range(d))).alias("s"), F.array(*(F.sum(at(i) * at(j)) for i, j in pairs)).alias("p")]
    moments = {r["label"]: r for r in rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n"), *sums).collect()}
    if not moments:
        return QuadraticDiscriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2), 4.0)
    if set(moments) != {0, 1}:
        raise ValueError("rows of both labels are needed")
    n = np.array([moments[k]["n"] for k in (0, 1)], float)
    means = np.array([moments[k]["s"] for k in (0, 1)]) / n[:, None]
    covariances = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), p in zip(pairs, moments[k]["p"]):
            covariances[k, i, j] = covariances[k, j, i] = p / n[k] - means[k, i] * means[k, j]
    common = np.einsum("k,kij->ij", n / n.sum(), covariances)
    between = np.einsum("k,ki,kj->ij", n / n.sum(), means - n @ means / n.sum(), means - n @ means / n.sum())
    whiteners, constants = [], []
    for k in (0, 1):
        c = (1 - pooled) * covariances[k] + pooled * (common + between)
        c = (1 - diagonal) * c + diagonal * np.diag(np.diag(c)) + 1e-6 * np.eye(d)
        w = np.linalg.inv(np.linalg.cholesky(c))
        whiteners.append(w)
        constants.append(np.log(np.diag(w)).sum() + np.log(n[k] / n.sum()))
    return QuadraticDiscriminant(means, np.array(whiteners), np.array(constants), 4.0)
