"""Token counts that follow edits.

A document keeps a segment tree over its text: the leaves are runs of whole
words with their number of characters and of tokens, and every node above holds
the sums of its two children. An edit finds its leaves by descending the tree,
encodes only those leaves and the one beside them that the edit may have joined
to, and updates the sums on the way up. The rest of the text is not read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import WordTable, read_tokenizer, task_table
from .words import few_at_a_time

LEAF = 512  # characters, up to the next white space
# A run of text that ends in front of white space or with the text.
_CUT = regex.compile(r"[\s\S]{%d}[^ \t-\r]*|[\s\S]+" % LEAF)

TREE = "array<struct<chars:int,tokens:int>>"


def leaves(text: str) -> list[str]:
    return _CUT.findall(text) or [""]


def build(counts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The tree as an array: node k has the children 2k and 2k + 1, the root is
    node 1 and the leaves are the second half. Node 0 is unused."""
    width = 1 << (len(counts) - 1).bit_length()
    tree = [(0, 0)] * width + counts + [(0, 0)] * (width - len(counts))
    for k in range(width - 1, 0, -1):
        tree[k] = (tree[2 * k][0] + tree[2 * k + 1][0], tree[2 * k][1] + tree[2 * k + 1][1])
    return tree


def find(tree: list[tuple[int, int]], at: int) -> tuple[int, int]:
    """The leaf that holds character `at`, and where the leaf begins."""
    k, start = 1, 0
    while 2 * k < len(tree):
        k *= 2
        if at - start >= tree[k][0] and tree[k + 1][0]:
            start += tree[k][0]
            k += 1
    return k, start


def edit(text: str, tree: list[tuple[int, int]], at: int, removed: int, inserted: str, table: WordTable) -> tuple[str, int]:
    """The text after one edit and the characters that were encoded for it.
    `tree` is updated in place. Positions beyond the text mean its end."""
    at = min(max(at, 0), len(text))
    removed = min(max(removed, 0), len(text) - at)
    # One character more on either side: words may have been joined or parted.
    first, start = find(tree, max(0, at - 1))
    last, begin = find(tree, min(len(text), at + removed + 1))
    end = begin + tree[last][0]
    new = text[start:at] + inserted + text[at + removed : end]
    tree[first] = (len(new), len(table.encode(new.encode())) // 4)
    touched = set(range(first, last + 1))
    for k in range(first + 1, last + 1):
        tree[k] = (0, 0)
    while touched := {k // 2 for k in touched if k > 1}:
        for k in touched:
            tree[k] = (tree[2 * k][0] + tree[2 * k + 1][0], tree[2 * k][1] + tree[2 * k + 1][1])
    return text[:start] + new + text[end:], len(new)


def _tree(text: str, table: WordTable) -> list[tuple[int, int]]:
    return build([(len(x), len(table.encode(x.encode())) // 4) for x in leaves(text)])


def count_tokens(docs: DataFrame, text: str = "text", into: str = "token_tree", tokenizer_path: str | None = None) -> DataFrame:
    """`docs` with the segment tree of each whole text. Its root, `[1].tokens`,
    is the token count. Null and empty texts count no tokens. A column named
    `into` is replaced."""
    own_table = task_table(docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path)))

    def trees(texts: pa.Array) -> pa.Array:
        table = own_table()
        return _tree_array([_tree(t or "", table) for t in texts.to_pylist()])

    return docs.withColumn(into, F.arrow_udf(few_at_a_time(trees), TREE)(text))


def recount_tokens(docs: DataFrame, edits: str = "edits", text: str = "text", tree: str = "token_tree", tokenizer_path: str | None = None) -> DataFrame:
    """`docs` after their edits: `text` and `tree` are replaced, `tokens_before`
    is the count before the edits, and `encoded_chars` says how much text had to
    be encoded for them.

    `edits` is an array of `(at, removed, inserted)`, applied in order: from
    character `at` on, `removed` characters give way to `inserted`. Null edits,
    and null fields in them, change nothing. Positions count characters of the
    text as the edits before have left it; those beyond its end mean the end.
    Documents whose tree is null, or all if there is no such column, have it
    built in the same pass.
    """
    own_table = task_table(docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path)))

    def edited(texts: pa.Array, trees: pa.Array, lists: pa.Array) -> pa.Array:
        table, new_texts, new_trees, before, encoded = own_table(), [], [], [], []
        for now, nodes, changes in zip(texts.to_pylist(), _tree_lists(trees), lists.to_pylist()):
            nodes, total = nodes or _tree(now or "", table), 0
            before.append(nodes[1][1])
            for c in changes or []:
                if c is not None:
                    now, n = edit(now or "", nodes, c["at"] or 0, c["removed"] or 0, c["inserted"] or "", table)
                    total += n
            new_texts.append(now)
            new_trees.append(nodes)
            encoded.append(total)
        columns = [pa.array(new_texts, pa.string()), _tree_array(new_trees), pa.array(before, pa.int64()), pa.array(encoded, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "tree", "tokens_before", "encoded_chars"])

    known = F.col(tree) if tree in docs.columns else F.lit(None).cast(TREE)
    result = F.arrow_udf(few_at_a_time(edited), f"struct<text:string,tree:{TREE},tokens_before:long,encoded_chars:long>")(text, known, edits)
    found = docs.select(F.struct("*").alias("doc"), result.alias("after"))
    new = {text: "text", tree: "tree", "tokens_before": "tokens_before", "encoded_chars": "encoded_chars"}
    return found.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in new), *(F.col("after")[field].alias(c) for c, field in new.items()))


def _tree_array(trees: list[list[tuple[int, int]]]) -> pa.Array:
    nodes = np.array([n for t in trees for n in t], np.int32).reshape(-1, 2)
    ends = np.cumsum([0, *map(len, trees)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], ["chars", "tokens"]))


def _tree_lists(trees: pa.Array) -> Iterator[list[tuple[int, int]] | None]:
    for tree in trees:
        yield list(zip(*(tree.values.field(name).to_pylist() for name in ("chars", "tokens")))) if tree.is_valid else None
