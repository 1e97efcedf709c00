"""Ranked search for many queries at once over a whole corpus.

Only terms that a query holds are indexed. Documents are searched in blocks of
one Arrow batch, each with its own posting lists, in two steps for every query:

1. The short lists are summed term by term into accumulators, which from then on
   are a single list of documents with a highest sum.
2. That list and the long ones are read together in the order of documents, a
   window at a time. A window is skipped when the highest values of the lists in
   it cannot reach the lowest score that still ranks.

A task keeps the best documents from block to block, so the score to beat rises,
and returns no more than a ranking for each query. Queries are taken in groups of
bounded size, since their terms and rankings are held by every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import each_text, plain_words

GROUP_BYTES = 4 << 20  # of query texts that are searched for together
WINDOW = 1024  # documents
LONG = 16  # a list is long if it names one in so many documents of its block


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that `holding` of all `documents` hold; rarer is more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def occurrence_value(times: np.ndarray, length: np.ndarray, documents: int, total_length: int) -> np.ndarray:
    """Value of a term that a text of `length` terms holds so many `times`. It
    levels off, sooner in short texts than in long ones. Whole numbers only."""
    relative = 100 - 50 + (50 * length * documents) // total_length
    return (1_000_000_000 * times) // (1000 * times + 20 * relative)


class Ranking:
    """The `k` best documents so far: by score, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1  # the score that a document needs to be of interest
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


class LongList:
    """A posting list with the range and the highest value of every window."""

    def __init__(self, docs: np.ndarray, values: np.ndarray, edges: np.ndarray):
        self.docs, self.values = docs, values
        self.at = np.searchsorted(docs, edges)
        self.highest = np.array([values[a:b].max(initial=0) for a, b in zip(self.at, self.at[1:])])


class Block:
    """Posting lists of some documents; documents go by their place in the block."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, values: np.ndarray):
        order = np.argsort(terms, kind="stable")  # documents stay in order within a list
        self.ids, self.docs, self.values = ids, docs[order], values[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(starts, len(order))
        self.edges = np.append(np.arange(0, len(ids), WINDOW), len(ids))
        self.long: dict[int, LongList] = {}

    def lists(self, terms: np.ndarray) -> tuple[list[slice], list[LongList]]:
        """The short and the long lists of these terms."""
        if not len(self.terms):
            return [], []
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        short, long = [], []
        for k in at[self.terms[at] == terms].tolist():
            part = slice(self.starts[k], self.starts[k + 1])
            if (part.stop - part.start) * LONG < len(self.ids):
                short.append(part)
                continue
            if k not in self.long:
                self.long[k] = LongList(self.docs[part], self.values[part], self.edges)
            long.append(self.long[k])
        return short, long

    def search(self, terms: np.ndarray, ranking: Ranking) -> None:
        """Add the block's documents that rank for a query to its ranking."""
        short, long = self.lists(terms)
        sums = np.zeros(len(self.ids), np.int64)
        if short:
            docs, values = (np.concatenate([x[part] for part in short]) for x in (self.docs, self.values))
            np.add.at(sums, docs, values)
        bounds = np.maximum.reduceat(sums, self.edges[:-1]) if len(sums) else sums
        for postings in long:
            bounds = bounds + postings.highest
        for w in range(len(bounds)):
            if bounds[w] < ranking.least:
                continue
            start, end = self.edges[w], self.edges[w + 1]
            scores = sums[start:end]  # a view: each window is read once
            for postings in long:
                part = slice(postings.at[w], postings.at[w + 1])
                scores[postings.docs[part] - start] += postings.values[part]
            ranking.add(scores, self.ids[start:end])


def _query_groups(queries: DataFrame, query_id: str, text: str) -> Iterator[list]:
    """The queries `(id, text)` in groups of about GROUP_BYTES of text."""
    rows = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    groups = -(-size // GROUP_BYTES)
    if groups > 1:
        rows = checkpointed(rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))), "queries")
    for group in range(groups):
        yield (rows.where(F.col("group") == group) if groups > 1 else rows).select("id", "text").collect()


def _postings(text: Column, vocabulary) -> Column:
    """`(n, terms, times)`: the length of a text in terms, and how often it holds
    which terms of the vocabulary."""

    @F.arrow_udf("struct<n:long,terms:array<int>,times:array<int>>")
    def postings(texts: pa.Array) -> pa.Array:
        number, lengths, terms, times = vocabulary.value, [], [], []
        for text in each_text(texts):
            words = plain_words(text)
            known = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
            held, n = np.unique(known[known >= 0], return_counts=True)
            lengths.append(len(words))
            terms.append(held)
            times.append(n.astype(np.int32))
        ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
        flat = lambda parts: pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *parts]))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), flat(terms), flat(times)], ["n", "terms", "times"])

    return postings(text)


def _searcher(queries, weights, documents: int, total_length: int, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(k) for _ in queries.value]
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
            docs = np.repeat(np.arange(len(sizes)), sizes)
            terms, times = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
            values = weights.value[terms] * occurrence_value(times, batch["n"].to_numpy()[docs], documents, total_length)
            block = Block(batch["id"].to_numpy(), terms, docs, values)
            for query, ranking in zip(queries.value, rankings):
                block.search(query, ranking)
        for number, ranking in enumerate(rankings):
            if len(ranking.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ranking.ids), number, np.int32)), pa.array(ranking.ids), pa.array(ranking.scores)], ["query", "id", "score"])

    return search


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The `k` documents that match each query best: `(item_id, rank, doc_id,
    score)`, with the names of the id columns given.

    Terms are runs of letters and digits of whole texts, with A-Z in lower case. A
    document's score sums, over the distinct terms of the query, the term's weight
    times the value of its occurrences; equal scores rank by ascending document id.
    Documents without a term of the query don't rank. Null and empty texts have no
    terms, as documents and as queries. Repeated rows rank side by side; rows that
    repeat a query's id are queries of their own. Documents need whole-number ids;
    those with a null id are counted but not ranked. An empty table gives an empty
    result, and other columns are not read.
    """
    spark, found = docs.sparkSession, None
    for group in _query_groups(queries, query_id, query_text):
        texts = [sorted({*plain_words((row["text"] or "").encode())}) for row in group]
        vocabulary = {term: number for number, term in enumerate(sorted({t for terms in texts for t in terms}))}
        number = spark.sparkContext.broadcast(vocabulary)
        index = docs.select(F.col(doc_id).cast("long").alias("id"), _postings(F.col(text), number).alias("p"))
        index = checkpointed(index.select("id", "p.*"), "postings")

        totals = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
        documents, total_length = totals[0], totals[1] or 0
        holding = index.select(F.explode("terms").alias("term")).groupBy("term").count()  # no more rows than the vocabulary
        weights = np.zeros(len(vocabulary), np.int64)
        for row in holding.collect():
            weights[row["term"]] = term_weight(documents, row["count"])

        wanted = spark.sparkContext.broadcast([np.array([vocabulary[t] for t in terms], np.int64) for terms in texts])
        searcher = _searcher(wanted, spark.sparkContext.broadcast(weights), documents, total_length, k)
        best = index.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(searcher, "query int, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(number, row["id"]) for number, row in enumerate(group)], f"query int, `{query_id}` {queries.schema[query_id].dataType.simpleString()}")
        best = best.join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias(doc_id), "score")
        found = best if found is None else found.union(best)
    if found is None:
        ids = queries.select(query_id).limit(0)
        return ids.select(query_id, F.lit(0).alias("rank"), F.lit(0).cast("long").alias(doc_id), F.lit(0).cast("long").alias("score"))
    return found
