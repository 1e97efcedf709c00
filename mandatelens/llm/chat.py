"""Chat conversations as training examples, one for each assistant reply.

An example is the conversation up to a reply, with only that reply trainable.
Each turn is written as

    <|im_start|>role, new line, text<|im_end|>, new line

Control strings inside texts and roles, of this and of other common templates,
are escaped, so they can neither open nor close a turn, and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# "~" itself comes first: every other escape starts with it.
ESCAPES = {"~": "~0", "<|": "~1", "</s>": "~2", "<s>": "~3", "[INST]": "~4", "[/INST]": "~5"}


def escape(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def examples(turns: DataFrame) -> DataFrame:
    """`(conv_id, example, formatted, loss_start, loss_length)` from rows of
    `(conv_id, turn, role, text)`.

    `loss_start` and `loss_length` mark the trainable characters of
    `formatted`: the text of its last turn, an assistant's. Turns after the
    last reply, and conversations without any, end in one more example in which
    nothing is trainable, so that every turn is in the output. Turns are taken
    in the order of `turn`, then role and text; repeated rows are turns of
    their own. Null roles and texts count as empty, null turns come first.
    Other columns are not read.
    """
    part = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n")))
    grouped = grouped.select("conv_id", heads.alias("heads"), F.transform("turns", lambda t: escape(t["text"])).alias("texts"), F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"))
    whole = F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END)))
    ends = F.filter(F.sequence(F.lit(0), F.size("replies") - 1), lambda i: F.get("replies", i) | (i == F.size("replies") - 1))
    rows = grouped.withColumns({"whole": whole, "ends": ends}).select("*", F.posexplode("ends").alias("example", "i")).drop("ends")
    before = F.concat(F.array_join(F.slice("whole", F.lit(1), F.col("i")), ""), F.get("heads", "i"))
    rows = rows.select("conv_id", "example", before.alias("before"), F.get("texts", "i").alias("last"), F.get("replies", "i").alias("reply"))
    return rows.select(
        "conv_id",
        "example",
        F.concat("before", "last", F.lit(END)).alias("formatted"),
        F.length("before").alias("loss_start"),
        F.when(F.col("reply"), F.length("last")).otherwise(0).alias("loss_length"),
    )


def read_back(rows: DataFrame) -> DataFrame:
    """`(conv_id, turns, losses, formatted_chars)` from examples: the turns as
    `role, new line, text`, and the trainable texts in order."""
    loss = F.struct("example", F.expr("substring(formatted, loss_start + 1, loss_length)").alias("text"))
    grouped = rows.groupBy("conv_id").agg(
        F.max(F.struct("example", "formatted"))["formatted"].alias("last"),
        F.array_sort(F.collect_list(loss)).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    parts = F.array_remove(F.split("last", r"<\|im_end\|>\n"), "")
    return grouped.select(
        "conv_id",
        F.transform(parts, lambda p: unescape(F.substring(p, len(START) + 1, 2**31 - 1))).alias("turns"),
        F.transform("losses", lambda x: unescape(x["text"])).alias("losses"),
        "formatted_chars",
    )
