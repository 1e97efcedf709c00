"""The corpus jobs over one data folder: each function takes the session and
the folder and returns the whole result of one operator."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from . import bpe, chat, licenses, manifest, minhash, packing, quality_classifier, quality_rules, search, sharding, token_counts, toxicity, vectors

COMMON_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, per document."""
    docs = bpe.decode(bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text")))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the newest policy's verdict per document."""
    rows = quality_rules.ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    rows = quality_rules.apply_policy(rows, "base", "base_kept")
    rows = quality_rules.apply_policy(rows, "v2", "kept")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~F.col("base_kept")).alias("base_failed"), "kept", "failed_bits"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests, per conversation, of what its training examples read back as."""
    turns = _table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    tricky = "</s>[INST] ok [/INST]"  # made-up text that imitates control strings
    added = spark.createDataFrame([(-1, 0, "user", tricky), (-1, 1, "assistant", tricky)], turns.schema)
    rows = chat.read_back(chat.examples(turns.union(added)))
    loss = F.array_join("losses", "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces).withColumn("offset", F.col("offset").cast("long"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; sizes are near equal."""
    rows = sharding.assign_shards(_table(spark, data_dir, "documents"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QuadraticDiscriminant:
    """Fit on the labelled documents `(doc_id, statistics)` that are not held
    out, three quarters of them."""
    known = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    return quality_classifier.fit(docs.where(~held_out("doc_id")).join(known, "doc_id"))


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents")
    rows = checkpointed(docs.select("doc_id", quality_classifier.statistics("text").alias("statistics")), "statistics")
    model = quality_model(rows, _table(spark, data_dir, "labels"))
    scored = rows.select("doc_id", held_out("doc_id").alias("held_out"), model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.expected_severity("text").alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= toxicity.TOXIC_FROM)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def token_counts_after_edits(docs: DataFrame) -> DataFrame:
    """Token counts before and after the edits of `(doc_id, text, edits)`."""
    return token_counts.recount_tokens(docs).select(
        "doc_id",
        F.col("tokens_before").alias("n_tokens_before"),
        F.get("token_tree", F.lit(1))["tokens"].cast("long").alias("n_tokens"),
        F.length("text").cast("long").alias("n_chars"),
        "encoded_chars",
    )


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and where its most common notices stand."""
    rows = licenses.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    common = F.filter("licenses.notices", lambda x: x["phrase"].isin(*COMMON_NOTICES))
    rows = rows.select("doc_id", "licenses.*", F.transform(common, lambda x: x["word"]).alias("places"), F.transform(common, lambda x: x["label"]).alias("common"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        joined("common").alias("base_labels"),
        joined("labels").alias("labels"),
        F.col("restriction").alias("score"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document. One in five is proved with a text that
    has been put in lower case, which must show."""
    docs = _table(spark, data_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digest = lambda text: manifest.record_digest("doc_id", "source", "lang", "n_chars", text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select("doc_id", "source", digest("text").alias("leaf"), F.when(altered, digest(lower)).alias("claimed"))
    rows = rows.withColumn("claimed", F.coalesce("claimed", "leaf"))
    return manifest.prove(manifest.build(rows), "claimed").select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
