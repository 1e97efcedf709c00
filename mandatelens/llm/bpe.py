"""Encode texts to token ids and decode them, one distinct word at a time.

For tokenizers that split at white space and drop it, the ids of a text are
the ids of its words in order. Tasks therefore keep a table of distinct words:
a text is split into words, a word is encoded when it is first met, and the
ids are put back together by position. Decoding looks ids up in an array of the
vocabulary's pieces, which is small and the same for every worker.

The table belongs to one task and is emptied when it reaches its size in bytes.
So memory is bounded, idle Python workers hold no words while other stages run,
and a lost executor loses nothing that its next task cannot rebuild.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import few_at_a_time

TABLE_BYTES = 256 << 20  # of a task's table of words and pieces together
ENTRY_BYTES = 180  # of an entry, besides its text and ids

# Characters that Unicode composition leaves alone and that have a one-letter
# lower case: printable ASCII and the accented Latin letters.
PLAIN_WORD = regex.compile(r"[!-~À-įı-ž]+")


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes stand for themselves, the rest count up from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + rest.index(b)) for b in range(256)]


class PieceTable(dict):
    """Packed ids of each distinct pre-token (a run of letters, a digit, ...)."""

    def __init__(self, model):
        self.model, self.letters, self.bytes = model, byte_letters(), 0

    def __missing__(self, piece: str) -> bytes:
        mapped = piece if piece.isascii() else "".join(self.letters[b] for b in piece.encode())
        ids = [t.id for t in self.model.tokenize(mapped)]
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        self.bytes += len(piece) + len(packed) + ENTRY_BYTES
        return packed


class WordTable(dict):
    """Ids of each distinct word as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer, self.find_pieces = _loaded(tokenizer_json)
        self.pieces = PieceTable(self.tokenizer.model)
        self.bytes = 0

    def __missing__(self, word: bytes) -> bytes:
        if self.bytes + self.pieces.bytes > TABLE_BYTES:
            self.clear()
            self.pieces.clear()
            self.bytes = self.pieces.bytes = 0
        text = word.decode()
        if PLAIN_WORD.fullmatch(text) and "<|" not in text:
            text = text.lower()
            ids = self.pieces[text] if text.isalpha() else b"".join([self.pieces[p] for p in self.find_pieces(text)])
        else:  # special tokens, rare scripts, combining marks
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        self.bytes += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Packed ids of a whole text; `bytes.split` splits at ASCII white space."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


_tokenizers: dict[int, tuple[Tokenizer, Callable[[str], list[str]]]] = {}


def _loaded(tokenizer_json: str) -> tuple[Tokenizer, Callable[[str], list[str]]]:
    """The tokenizer and the function that splits a word into pre-tokens. They
    are small and slow to load, so a worker keeps them from task to task."""
    key = hash(tokenizer_json)
    if key not in _tokenizers:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        split = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
        _tokenizers[key] = tokenizer, regex.compile(split["pattern"]["Regex"]).findall
    return _tokenizers[key]


_tables: WeakValueDictionary[int, WordTable] = WeakValueDictionary()


def _shared_table(tokenizer_json: str) -> WordTable:
    """The table that is in use in this worker, or a new one."""
    key = hash(tokenizer_json)
    table = _tables.get(key)
    if table is None:
        table = _tables[key] = WordTable(tokenizer_json)
    return table


def task_table(tokenizer: Broadcast[str]) -> Callable[[], WordTable]:
    """A function for use in column functions that gives the task's own table.
    All column functions of the task share it, and it goes with the last of them."""
    made: list[WordTable] = []

    def own_table() -> WordTable:
        if not made:
            made.append(_shared_table(tokenizer.value))
        return made[0]

    return own_table


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, by default `word_bpe_49k.json` in TOKENIZER_DIR.
    It is a fixed few MB, so it travels to the tasks by broadcast."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_ids(spark: SparkSession, text: str | Column, tokenizer_path: str | None = None) -> Column:
    """Token ids of a text column as one binary value (little-endian unsigned
    32-bit); null and empty texts give an empty value."""
    own_table = task_table(spark.sparkContext.broadcast(read_tokenizer(tokenizer_path)))

    def encode(texts: pa.Array) -> pa.Array:
        table = own_table()
        return pa.array([table.encode(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return F.arrow_udf(few_at_a_time(encode), "binary")(text)


def encode(docs: DataFrame, text: str = "text", into: str = "token_ids", tokenizer_path: str | None = None) -> DataFrame:
    """`docs` with the token ids of each whole text as an array column.

    Null and empty texts, and texts of white space only, give an empty array.
    Repeated rows are encoded alike. A column named `into` is replaced.
    """
    own_table = task_table(docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path)))

    def ids_of(texts: pa.Array) -> pa.Array:
        table = own_table()
        packed = [table.encode(t) for t in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype("int32")
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))

    return docs.withColumn(into, F.arrow_udf(few_at_a_time(ids_of), "array<int>")(text))


def decode(docs: DataFrame, ids: str = "token_ids", into: str = "decoded_text", tokenizer_path: str | None = None) -> DataFrame:
    """`docs` with the text of each id array: every id is looked up in the
    vocabulary and the pieces are put in a row, one space between them, as the tokenizer
    library decodes a vocabulary without a decoder.

    Null arrays and empty arrays give an empty text; ids outside the
    vocabulary are left out.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def text_of(arrays: pa.Array) -> pa.Array:
        pieces = id_to_piece(tokenizer.value)
        arrays = pc.fill_null(arrays, pa.scalar([], arrays.type))
        flat = arrays.flatten().to_numpy(zero_copy_only=False).astype("int64")
        known = (flat >= 0) & (flat < len(pieces))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(arrays).to_numpy(zero_copy_only=False))]).astype("int64")
        ends = np.concatenate([[0], np.cumsum(known)])[ends].astype("int32")
        return pc.binary_join(pa.ListArray.from_arrays(ends, pieces.take(pa.array(flat[known]))), " ")

    return docs.withColumn(into, F.arrow_udf(few_at_a_time(text_of), "string")(ids))


_pieces: dict[int, pa.Array] = {}


def id_to_piece(tokenizer_json: str) -> pa.Array:
    """Pieces of the vocabulary in the order of their ids."""
    key = hash(tokenizer_json)
    if key not in _pieces:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _pieces[key] = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.string())
    return _pieces[key]
