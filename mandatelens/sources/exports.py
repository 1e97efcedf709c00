"""Reading the engagement exports and typing their text cells.

The exports hold every cell as text. Typing is one projection per table:
missing-value tokens become null, dates are parsed leniently (or strictly),
fees become decimals and candidate counts whole numbers. Other text is kept
exactly as exported: no trimming, case folding or Unicode normalisation.

Columns always bind by name, never by position.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import decimal_fee, is_date_or_null, lenient_date, null_tokens, strict_date, whole_number
from ..schema import (
    ENGAGEMENT_TEXT_COLUMNS,
    MILESTONE_TEXT_COLUMNS,
    MISSING_TOKENS,
    UPDATE_TEXT_COLUMNS,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A parquet table `<data_dir>/<name>.parquet` (a file or a folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _text(c: str, tokens) -> F.Column:
    return null_tokens(F.col(c), tokens).alias(c)


def type_engagements(raw: DataFrame, tokens=MISSING_TOKENS, strict_dates: bool = False) -> DataFrame:
    """Typed engagements: text columns with tokens nulled, dates, decimal fee."""
    date = strict_date if strict_dates else (lambda c, name=None: lenient_date(c))

    def tok(c):
        return null_tokens(F.col(c), tokens)

    if strict_dates:  # in a filter, so that no query can leave the check out
        raw = raw.where(is_date_or_null(tok("start_date"), "start_date") & is_date_or_null(tok("close_date"), "close_date"))
    return raw.select(
        tok("engagement_id").alias("engagement_id"),
        tok("status").alias("status"),
        date(tok("start_date"), "start_date").alias("start_date"),
        date(tok("close_date"), "close_date").alias("close_date"),
        decimal_fee(tok("fee_kEUR")).alias("fee_kEUR"),
        *[_text(c, tokens) for c in ("region", "country", "practice", "level", "client_size", "lead_partner")],
        F.col("row_seq").cast("bigint").alias("row_seq"),
    )


def type_milestones(raw: DataFrame, tokens=MISSING_TOKENS, strict_dates: bool = False) -> DataFrame:
    """Typed milestones: dates parsed, candidate counts as whole numbers."""
    date = strict_date if strict_dates else (lambda c, name=None: lenient_date(c))

    def tok(c):
        return null_tokens(F.col(c), tokens)

    if strict_dates:
        raw = raw.where(is_date_or_null(tok("milestone_date"), "milestone_date"))
    return raw.select(
        tok("engagement_id").alias("engagement_id"),
        tok("milestone").alias("milestone"),
        date(tok("milestone_date"), "milestone_date").alias("milestone_date"),
        whole_number(tok("candidate_count")).alias("candidate_count"),
        tok("notes").alias("notes"),
        F.col("row_seq").cast("bigint").alias("row_seq"),
    )


def type_updates(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Typed change-feed records of the engagement export."""

    def tok(c):
        return null_tokens(F.col(c), tokens)

    return raw.select(
        F.col("engagement_id"),
        tok("status").alias("status"),
        lenient_date(tok("close_date")).alias("close_date"),
        decimal_fee(tok("fee_kEUR")).alias("fee_kEUR"),
        tok("lead_partner").alias("lead_partner"),
        F.col("change_type"),
        F.col("extracted_at").cast("timestamp").alias("extracted_at"),
        F.col("row_seq").cast("bigint").alias("row_seq"),
    )


# ---------------------------------------------------------------- CSV files

HEADER_READS = 32  # files whose first lines are read at once

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_export(
    spark: SparkSession,
    path: str,
    columns=ENGAGEMENT_TEXT_COLUMNS,
    tokens=MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read headed CSV export files as text, binding columns by header name.

    Every cell is read as a string (no inference), so values keep their exact
    text; a declared Spark schema would bind by position, so the columns are
    selected by name instead. A cell becomes null if it is empty, unquoted-null
    or exactly a missing-value token. `multiline` accepts quoted line breaks
    inside cells; it makes each file one split, so large exports should come
    as many files.
    """
    opts = dict(CSV_OPTIONS, multiLine="true" if multiline else "false")
    # Spark takes the names from one file and binds the others by position, so
    # files are read together only if their header lines are equal. Without a
    # schema and without inference every column is text.
    headers = _header_lines(spark, path)
    reader = spark.read.options(**opts).option("inferSchema", "false")
    groups = [[f for f, header in headers.items() if header == h] for h in dict.fromkeys(headers.values())]
    groups = groups if len(groups) > 1 else [path]
    df = reduce(DataFrame.unionByName, (reader.csv(files).select(*columns, "row_seq") for files in groups))
    return df.select(
        *[_text(c, tokens) for c in columns],
        F.col("row_seq").cast("bigint").alias("row_seq"),
    )


def _header_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every file under `path`, of which nothing else is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def read(file: str) -> tuple[str, str]:
        where = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = where.getFileSystem(conf).open(where)
        try:
            return where.toString(), jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()

    with ThreadPoolExecutor(HEADER_READS) as pool:
        return dict(pool.map(read, sorted(spark.read.text(path).inputFiles())))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as headed, quoted CSV files that keep spaces, commas,
    quotes and line breaks inside cells exactly."""
    (
        df.write.mode("errorifexists")
        .options(
            header="true",
            quote='"',
            escape='"',
            quoteAll="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            encoding="UTF-8",
        )
        .csv(path)
    )


MILESTONE_COLUMNS = MILESTONE_TEXT_COLUMNS
UPDATE_COLUMNS = UPDATE_TEXT_COLUMNS
