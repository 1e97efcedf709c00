"""Turn a table of raw documents into packed training sequences.

Each stage reads what the one before it has written:

1. low-quality documents go,
2. toxic documents go,
3. one document of each group of near copies stays,
4. the rest is packed into sequences.

    run(spark, "/data/corpus").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandatelens.llm import minhash, packing, quality_classifier, toxicity
from mandatelens.llm.queries import quality_model
from mandatelens.session import checkpointed

# Scores from here on are kept. It is lower than the score at which a document
# counts as good, so that few good documents are lost.
KEEP_FROM = 0.5


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    statistics = quality_classifier.statistics("text")
    model = quality_model(docs.select("doc_id", statistics.alias("statistics")), _labels(spark, sf_dir))
    return docs.where(model.score(statistics) >= KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is below the toxic grades."""
    model = toxicity.fit(docs, _labels(spark, sf_dir))
    return docs.where(model.expected_severity("text") < toxicity.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document, with its sequence and the
    place in it."""
    pieces = packing.token_pieces(docs.select("doc_id", "text")).drop("text")
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near_duplicates", drop_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each result is written to the
    shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name)
    return docs
