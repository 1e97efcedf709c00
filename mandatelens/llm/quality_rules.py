"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit for each rule that failed, so a policy is a bit mask: applying a
new version, or asking what a rule alone decides, reads no text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8

# Rules in the order of their bits, each a condition over the measurements.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE = ("too_few_words", "repeated_passages")
POLICIES = {"base": BASE, "v1": (*BASE, "symbols"), "v2": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of these rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the measurements the rules need, over whole texts.

    Words are runs without ASCII white space. `n_repeat_words` counts the words
    in eight-word windows that the text has twice or more, first occurrence
    included; `n_dup_lines` counts lines with a word that equal an earlier one.
    A null text measures zero everywhere. Columns with the names of the
    measurements are replaced, all others stay.
    """
    columns = docs.columns
    docs = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text"))
    both = F.coalesce(F.col("_text"), F.lit(""))
    steps = [
        {"_words": F.array_remove(F.split(both, r"[ \t-\r]+"), ""), "_lines": F.filter(F.split(both, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))},
        {"_words": F.transform("_words", lambda w: F.xxhash64(w)), "word_chars": F.length(F.array_join("_words", "")).cast("long"), "_lines": F.transform("_lines", lambda x: F.xxhash64(x))},
        {"_windows": F.expr(f"IF(size(_words) < {WINDOW}, array(), transform(sequence(0, greatest(size(_words) - {WINDOW}, 0)), i -> xxhash64({', '.join(f'get(_words, i + {k})' for k in range(WINDOW))})))")},
        {"_repeats": F.size(F.array_distinct("_windows")) < F.size("_windows")},
        # Equal windows stand side by side once sorted; then their places in order.
        {"_sorted": F.expr("IF(_repeats, array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i))), NULL)")},
        {"_places": F.expr("sort_array(filter(transform(_sorted, (x, j) -> IF(x.h <=> get(_sorted, j - 1).h OR x.h <=> get(_sorted, j + 1).h, x.i, -1)), i -> i >= 0))")},
        {
            "n_words": F.size("_words").cast("long"),
            "n_symbols": F.regexp_count(both, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.expr(f"coalesce(aggregate(transform(_places, (p, j) -> least({WINDOW}, p - coalesce(get(_places, j - 1), -{WINDOW}))), 0L, (s, x) -> s + x), 0L)"),
        },
    ]
    for step in steps:
        docs = docs.withColumns(step)
    return docs.select(*(F.col("_doc")[c].alias(c) for c in columns if c not in steps[-1] and c != "word_chars"), "word_chars", *steps[-1])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with measurements and `failed_bits`, one bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failed_bits", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(rows: DataFrame, policy: str, into: str = "kept") -> DataFrame:
    """A ledger with the verdict of one policy version."""
    return rows.withColumn(into, F.col("failed_bits").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablations(rows: DataFrame) -> DataFrame:
    """`(policy, rule, n_kept, n_kept_without)`: documents that a policy keeps,
    and would keep without one of its rules. The ledger is first counted by its
    bits, of which there are at most two to the number of rules."""
    counts = rows.groupBy("failed_bits").agg(F.count("*").alias("n"))
    cases = [(p, r, mask(names), mask(tuple(x for x in names if x != r))) for p, names in POLICIES.items() for r in names]
    sums = [
        F.struct(
            F.lit(p).alias("policy"),
            F.lit(r).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("failed_bits").bitwiseAND(F.lit(whole)) == 0, F.col("n"))), F.lit(0)).alias("n_kept"),
            F.coalesce(F.sum(F.when(F.col("failed_bits").bitwiseAND(F.lit(less)) == 0, F.col("n"))), F.lit(0)).alias("n_kept_without"),
        )
        for p, r, whole, less in cases
    ]
    return counts.agg(F.array(*sums).alias("x")).select(F.inline("x"))
