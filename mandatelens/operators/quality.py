"""Data-quality rules over typed raw engagements, and their roll-ups.

Rules are data: a name, a title, a description, a severity and a predicate on
typed rows. All rules are evaluated in one pass over the table; findings are a
DataFrame `(rule, engagement_id, row_seq)` and are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import CLOSED, OPEN, STAGES


@dataclass(frozen=True)
class QualityRule:
    name: str
    title: str
    description: str
    severity: str
    predicate: Column
    excludes: bool = False


def default_rules(mismatch_statuses=(OPEN,)) -> list[QualityRule]:
    """The three rules of the report's quality notes.

    Only the status-mismatch rule removes rows from the analytics; the notes
    also mention on-hold rows, but the report only drops 'Open' ones, so the
    statuses are a parameter.
    """
    return [
        QualityRule(
            "status_mismatch",
            "Status mismatch",
            "Engagements marked Open with a close date have been excluded from analytics.",
            "warning",
            F.col("status").isin(list(mismatch_statuses)) & F.col("close_date").isNotNull(),
            excludes=True,
        ),
        QualityRule(
            "missing_close_date",
            "Missing close date",
            "Engagements marked Closed but lacking a close date; metrics may understate volume.",
            "warning",
            (F.col("status") == CLOSED) & F.col("close_date").isNull(),
        ),
        QualityRule(
            "missing_lead",
            "Lead partner not assigned",
            "Engagements without an assigned lead partner; ownership review recommended.",
            "info",
            F.col("lead_partner").isNull(),
        ),
    ]


def quality_findings(typed: DataFrame, rules: list[QualityRule] | None = None) -> DataFrame:
    """One row per (rule, raw row) that breaks it, in one narrow pass."""
    rules = rules or default_rules()
    hits = F.array(*[F.when(r.predicate, F.lit(r.name)) for r in rules])
    return (
        typed.select(
            F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("rule"),
            "engagement_id",
            "row_seq",
        )
    )


def findings_of(findings: DataFrame, rule: str) -> DataFrame:
    """Findings of one rule: `(engagement_id, row_seq)`."""
    return findings.where(F.col("rule") == rule).select("engagement_id", "row_seq")


def flagged_ids(typed: DataFrame, rules: list[QualityRule] | None = None) -> DataFrame:
    """Distinct engagement ids (null included) of rows breaking an excluding rule.

    The distinct runs map-side first, so only one row per id and task is
    shuffled; the result grows with the data and is never broadcast by force.
    """
    rules = rules or default_rules()
    pred = None
    for r in rules:
        if r.excludes:
            pred = r.predicate if pred is None else (pred | r.predicate)
    return typed.where(pred).select("engagement_id").distinct()


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "engagement_id") -> DataFrame:
    """Rows of `df` whose key is none of `ids`; a null key equals a null id.

    An anti join on a null-safe key: Spark plans it as a hash or sort-merge
    join, and adaptive execution turns it into a broadcast when the id set
    proves small at run time, or splits a hot key of `df` across tasks.
    """
    other = ids.select(F.col(key).alias("_flagged_id"))
    return df.join(other, df[key].eqNullSafe(other["_flagged_id"]), "left_anti")


def _rule_catalog(spark: SparkSession, rules: list[QualityRule]) -> DataFrame:
    rows = [(i + 1, r.name, r.title, r.description, r.severity) for i, r in enumerate(rules)]
    return spark.createDataFrame(
        rows, "position int, rule string, title string, description string, severity string"
    )


def rule_summary(findings: DataFrame, rules: list[QualityRule] | None = None) -> DataFrame:
    """One row per rule, even at zero findings, with its count of findings."""
    rules = rules or default_rules()
    counts = findings.groupBy("rule").agg(F.count(F.lit(1)).alias("findings"))
    catalog = _rule_catalog(findings.sparkSession, rules)
    return (
        F.broadcast(catalog)
        .join(counts, "rule", "left")
        .select(
            "position",
            "rule",
            "title",
            "description",
            "severity",
            F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings"),
        )
    )


def rule_totals(summary: DataFrame) -> DataFrame:
    """Rules that fired, total findings (not de-duplicated) and their labels."""
    agg = summary.agg(
        F.count_if(F.col("findings") > 0).cast("bigint").alias("rules_fired"),
        F.coalesce(F.sum("findings"), F.lit(0)).cast("bigint").alias("total_findings"),
    )
    label = (
        F.when(F.col("rules_fired") == 0, F.lit("No warnings"))
        .when(F.col("rules_fired") == 1, F.lit("1 warning"))
        .otherwise(F.concat(F.col("rules_fired").cast("string"), F.lit(" warnings")))
    )
    return agg.select(
        "rules_fired",
        "total_findings",
        label.alias("label"),
        F.concat(F.col("total_findings").cast("string"), F.lit(" items")).alias("items_label"),
    )


def id_preview(findings: DataFrame, summary: DataFrame, visible: int = 12) -> DataFrame:
    """First `visible` ids per rule in export order, plus ' (+N more)'.

    `row_number() <= visible` lets Spark keep only the first rows of each rule
    in every task before the shuffle, so a rule with millions of findings
    moves at most `visible` rows per task.
    """
    w = Window.partitionBy("rule").orderBy("row_seq")
    first = (
        findings.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= visible)
        .groupBy("rule")
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("_n", F.coalesce("engagement_id", F.lit("null")).alias("id")))),
                    lambda s: s["id"],
                ),
                ", ",
            ).alias("_ids")
        )
    )
    more = F.col("findings") - F.lit(visible)
    preview = (
        F.when(F.col("findings") == 0, F.lit("None"))
        .when(more > 0, F.concat(F.col("_ids"), F.lit(" (+"), more.cast("string"), F.lit(" more)")))
        .otherwise(F.col("_ids"))
    )
    return summary.join(first, "rule", "left").select("rule", preview.alias("preview"))


def undated_milestones(milestones: DataFrame, stages=STAGES) -> DataFrame:
    """`(stage, findings, milestones)`: all rows of each stage and those without
    a date; the known stages are always there."""
    known = milestones.sparkSession.createDataFrame([(s,) for s in stages], "stage string")
    rows = milestones.select(F.col("milestone").alias("stage"), F.col("milestone_date").isNull().cast("bigint").alias("f"), F.lit(1).cast("bigint").alias("n"))
    rows = rows.union(known.select("stage", F.lit(0).cast("bigint"), F.lit(0).cast("bigint")))
    return rows.groupBy("stage").agg(F.sum("f").alias("findings"), F.sum("n").alias("milestones"))


def follow_up(before: DataFrame, after: DataFrame, rules: list[QualityRule] | None = None) -> DataFrame:
    """What later changes did to the findings: `(rule, engagement_id, outcome,
    lead_partner)`, outcome being 'resolved', 'open' or 'new'.

    `after` holds one typed row per engagement, whose lead partner is the one to
    ask. Both states meet in one aggregation per engagement. Rows without an id
    can't be followed, so their findings stay open.
    """
    columns = ["engagement_id", "status", "close_date", "lead_partner"]
    rows = before.select(*columns, F.lit(False).alias("later")).union(after.select(*columns, F.lit(True)))
    later = F.col("later")
    broken = lambda rule, when: F.coalesce(F.bool_or(F.when(when, rule.predicate)), F.lit(False))
    states = [F.struct(F.lit(r.name).alias("rule"), broken(r, ~later).alias("was"), broken(r, later).alias("still")) for r in rules or default_rules()]
    found = rows.groupBy("engagement_id").agg(F.array(*states).alias("states"), F.max(F.when(later, F.col("lead_partner"))).alias("lead_partner"))
    found = found.select("engagement_id", "lead_partner", F.inline("states")).where("was OR still")
    outcome = F.when(F.col("engagement_id").isNull() | (F.col("was") & F.col("still")), "open").when(F.col("was"), "resolved").otherwise("new")
    return found.select("rule", "engagement_id", outcome.alias("outcome"), "lead_partner")


def process_breaks(milestones: DataFrame, stages=STAGES, by_hand: str = "manual review") -> DataFrame:
    """`(engagement_id, rule, stage)` where milestones break the order of stages.

    'skipped': a later stage exists, this one doesn't. 'backwards': the stage is
    dated before the nearest earlier dated one, by the first dated row of each in
    export order. 'more candidates': its largest count exceeds that of the nearest
    earlier stage with a count, and no row says that candidates were added by hand.
    """
    facts = []
    for i, s in enumerate(stages):
        own = F.col("milestone") == s
        facts += [
            F.count_if(own).alias(f"rows_{i}"),
            F.min(F.when(own & F.col("milestone_date").isNotNull(), F.struct("row_seq", "milestone_date")))["milestone_date"].alias(f"day_{i}"),
            F.max(F.when(own, F.col("candidate_count"))).alias(f"most_{i}"),
            F.count_if(own & (F.col("notes") == by_hand)).alias(f"by_hand_{i}"),
        ]
    per_engagement = milestones.where("engagement_id IS NOT NULL").groupBy("engagement_id").agg(*facts)

    breaks = []
    for i, s in enumerate(stages):
        before = lambda name: F.coalesce(*[F.col(f"{name}_{j}") for j in range(i - 1, -1, -1)])
        hit = lambda rule, broken: F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(s).alias("stage")))
        if i + 1 < len(stages):
            later = F.greatest(F.lit(0), *[F.col(f"rows_{j}") for j in range(i + 1, len(stages))])
            breaks.append(hit("skipped", (F.col(f"rows_{i}") == 0) & (later > 0)))
        if i:
            breaks.append(hit("backwards", F.col(f"day_{i}") < before("day")))
            breaks.append(hit("more candidates", (F.col(f"most_{i}") > before("most")) & (F.col(f"by_hand_{i}") == 0)))
    return per_engagement.select("engagement_id", F.inline(F.array_compact(F.array(*breaks))))
