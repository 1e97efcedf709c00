"""Encoding, decoding and edit-aware counts against the tokenizer library."""

import gc
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mandatelens.llm import bpe, token_counts

# Made-up texts with control strings, odd white space and rare letters.
TEXTS = [
    None, "", " \n\t", "plain words, and more words", "don't CAN'LL 12 3x", "<|endoftext|> a<|startoftext|>b",
    "\x1ca \x1d", "İstanbul ΣΑΣ é é ́x", "a\xa0b c", "日本語 ½ ²", "ŉ ſ ßÄ", "x" * 5000, "word " * 20000,
]


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_decoded_text_equal_the_library(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = bpe.decode(bpe.encode(docs)).collect()
    tokenizer = library()
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0)).count() == 0


def test_unknown_and_null_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, [999999, -1]), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    assert [r.decoded_text for r in bpe.decode(rows).collect()] == ["", "", ""]


def test_random_letters_encode_like_the_library():
    letters = [chr(c) for c in [*range(1, 0x250), *range(0x300, 0x320), 0x3A3, 0x1E9E, 0x212A]]
    table, tokenizer, rng = bpe.WordTable(bpe.read_tokenizer()), library(), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(letters, k=50))
        assert np.frombuffer(table.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_workers_keep_no_words_after_a_task(spark):
    docs = spark.range(0, 400, 1, 4).select(F.concat(F.lit("word"), "id").alias("text"))
    assert bpe.encode(docs).where(F.size("token_ids") > 0).count() == 400
    assert token_counts.count_tokens(docs).where("token_tree[1].tokens > 0").count() == 400

    @F.arrow_udf("long")
    def words_held(texts: pa.Array) -> pa.Array:
        held = sum(len(x) for x in gc.get_objects() if isinstance(x, bpe.WordTable))
        return pa.array([held] * len(texts), pa.int64())

    assert docs.select(words_held("text").alias("n")).agg(F.max("n")).first()[0] == 0


def test_counts_after_edits_equal_fresh_counts(spark):
    rng = random.Random(5)
    words = " ".join(rng.choice(["alpha", "be", "gamma-ray", "\n", "delta12"]) for _ in range(3000))
    edits = [(10, 4, "new"), (5000, 700, ""), (0, 0, "x"), (10**6, 5, " end"), (2000, 1, "")]
    rows = [(0, words, edits), (1, None, edits), (2, "", None), (3, "short text", [(5, 1, ""), None]), (3, "short text", [(5, 1, ""), None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    after = token_counts.recount_tokens(token_counts.count_tokens(docs)).collect()
    tokenizer = library()
    for row, (_, text, changes) in zip(after, rows):
        text = text or ""
        for at, removed, inserted in filter(None, changes or []):
            text = text[: min(at, len(text))] + inserted + text[min(at, len(text)) + removed :]
        assert (row.text or "") == text
        assert row.token_tree[1].tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert after[0].encoded_chars < 5 * 4 * token_counts.LEAF


def test_decoded_columns_leave_others_alone(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, n_chars long")
    assert bpe.encode(docs).select(F.col("n_chars")).first()[0] == 5
