"""One spelling for values that people have typed in several ways.

`Closed`, `closed` and `Closed ` are one status to a reader, but three to a
report. Texts that differ only in case, accents or white space around them are one
value here. It takes the spelling that the reports know, or else its most frequent one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..schema import CLIENT_SIZES, COUNTRIES, LEVELS, STAGES, STATUSES

ENGAGEMENT_NAMES = ("status", "region", "country", "practice", "level", "client_size", "lead_partner")
MILESTONE_NAMES = ("milestone",)

# The spellings that reports compare with.
KNOWN = {"status": STATUSES, "country": tuple(COUNTRIES), "level": LEVELS, "client_size": CLIENT_SIZES, "milestone": STAGES}


@F.udf(StringType(), useArrow=True)
def _decomposed(text):
    """Letters and their accents as separate characters; Spark has no function for it."""
    return None if text is None else unicodedata.normalize("NFD", text)


def spelling_key(text: Column) -> Column:
    """What all spellings of a value have in common."""
    plain = F.lower(F.regexp_replace(_decomposed(text), r"[\u0300-\u036f]", ""))
    return F.regexp_replace(plain, r"(?U)^\s+|\s+\z", "")


def spellings(typed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """`(column_name, value, harmonised, row_count)` for every text in `columns`.

    Rows are counted per text first, so keys are made once for each distinct text.
    Of equally frequent spellings the first in code point order is taken. Nulls are
    no values.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))
    texts = typed.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
    known = [(c, spelling.lower(), spelling) for c, names in KNOWN.items() for spelling in names]
    known = typed.sparkSession.createDataFrame(known, "column_name string, key string, known string")
    same = Window.partitionBy("column_name", "key")
    usual = F.min(F.struct(-F.col("row_count"), "value")).over(same)["value"]
    found = texts.withColumn("key", spelling_key(F.col("value"))).withColumn("usual", usual)
    found = found.join(F.broadcast(known), ["column_name", "key"], "left")
    return found.select("column_name", "value", F.coalesce("known", "usual").alias("harmonised"), "row_count")


def respelled(typed: DataFrame, found: DataFrame, columns: Iterable[str]) -> DataFrame:
    """`typed` with the harmonised texts of `spellings`; all else stays.

    Only texts that change are joined, which are few next to the rows.
    """
    out = typed
    for c in columns:
        changes = found.where((F.col("column_name") == c) & (F.col("value") != F.col("harmonised")))
        changes = changes.select(F.col("value").alias(c), F.col("harmonised").alias("_harmonised"))
        out = out.join(changes, c, "left").withColumn(c, F.coalesce("_harmonised", c)).drop("_harmonised")
    return out.select(typed.columns)
