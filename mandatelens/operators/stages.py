"""Cohort milestones, the conversion funnel and stage durations.

The cohort is the sliced engagements with a close date in the current period,
whatever their status. Its milestones are the clean milestone rows whose
engagement id equals a cohort id (null-safe), each row once even if the id
repeats in the cohort, whatever the milestones' own dates.

Milestones hold one long-running programme with about a tenth of all rows.
The funnel and the stage durations first keep the milestones of the cohort,
then reduce them to one row of facts per engagement (per stage: candidate sum
and count, first dated row) with an aggregation that runs partially in every
task, which collapses that programme to a few rows per task. Because the facts are sums,
counts and "first row" minima, they combine exactly over any set of
engagements, and the same plan computes one report or many (`keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import round_binary, round_whole
from ..schema import STAGES
from . import periods


def cohort(rows: DataFrame) -> DataFrame:
    """Rows (with bounds) closing in the current period, any status."""
    cap = F.col("cap_date") if "cap_date" in rows.columns else None
    return rows.where(periods.in_current(F.col("close_date"), cap))


def cohort_ids(cohort_rows: DataFrame, keys=()) -> DataFrame:
    """Distinct (keys..., engagement_id) of the cohort, null id included."""
    return cohort_rows.select(*keys, "engagement_id").distinct()


def cohort_milestones(milestones: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Milestone rows of cohort engagements, each once."""
    ids = cohort_rows.select(F.col("engagement_id").alias("_cohort_id"))
    return milestones.join(ids, milestones["engagement_id"].eqNullSafe(ids["_cohort_id"]), "left_semi")


def _stage_col(stage: str) -> str:
    return stage.lower()


def _first(stage: str, require_date: bool) -> Column:
    cond = F.col("milestone") == stage
    if require_date:
        cond = cond & F.col("milestone_date").isNotNull()
    return F.min(F.when(cond, F.struct("row_seq", "milestone_date")))


def milestone_facts(milestones: DataFrame, stages=STAGES) -> DataFrame:
    """One row per engagement id (null included) of combinable facts:

    * `n_<stage>` / `s_<stage>`: count and sum of non-null candidate counts;
    * `d_<stage>`: first row in export order with a date, as (row_seq, date);
    * `f_<stage>`: first row in export order, dated or not;
    * `dated`: whether any row has milestone text and a date.
    """
    aggs = []
    for s in stages:
        c = _stage_col(s)
        counted = (F.col("milestone") == s) & F.col("candidate_count").isNotNull()
        aggs += [
            F.count_if(counted).alias(f"n_{c}"),
            F.sum(F.when(counted, F.col("candidate_count"))).alias(f"s_{c}"),
            _first(s, True).alias(f"d_{c}"),
            _first(s, False).alias(f"f_{c}"),
        ]
    aggs.append(F.max(F.col("milestone").isNotNull() & F.col("milestone_date").isNotNull()).alias("dated"))
    return milestones.groupBy("engagement_id").agg(*aggs)


def cohort_facts(ids: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Facts of each cohort id (null-safe join on the id); with `how='left'`
    ids without any milestone keep a row of null facts."""
    f = facts.withColumnRenamed("engagement_id", "_fid")
    return ids.join(f, ids["engagement_id"].eqNullSafe(f["_fid"]), how).drop("_fid")


def means_from_sums(sums: DataFrame, keys=(), stages=STAGES) -> DataFrame:
    """`(keys..., stage, _n, _s)` candidate counts and sums per stage to the
    rounded means of the known stages that have counts, in stage order."""
    keys = list(keys)
    order = sums.sparkSession.createDataFrame([(s, i + 1) for i, s in enumerate(stages)], "stage string, position int")
    return (
        sums.where(F.col("_n") > 0)
        .join(F.broadcast(order), "stage")
        .select(
            *keys,
            "stage",
            "position",
            round_binary(F.col("_s").cast("double") / F.col("_n").cast("double"), 1).alias("mean_candidates"),
        )
    )


def funnel_stage_means(cfacts: DataFrame, keys=(), stages=STAGES) -> DataFrame:
    """Mean candidate count per known stage, rounded to one decimal the way
    Python rounds the binary double (0.15 gives 0.1). Stages without counts
    have no row."""
    keys = list(keys)
    sums = cfacts.groupBy(*keys).agg(
        *[F.sum(f"n_{_stage_col(s)}").alias(f"n_{_stage_col(s)}") for s in stages],
        *[F.sum(f"s_{_stage_col(s)}").alias(f"s_{_stage_col(s)}") for s in stages],
    )
    arr = F.array(
        *[
            F.struct(
                F.lit(s).alias("stage"),
                F.lit(i + 1).alias("position"),
                F.col(f"n_{_stage_col(s)}").alias("_n"),
                F.col(f"s_{_stage_col(s)}").alias("_s"),
            )
            for i, s in enumerate(stages)
        ]
    )
    return means_from_sums(sums.select(*keys, F.inline(arr)).drop("position"), keys, stages)


def funnel_conversion(means: DataFrame, keys=()) -> DataFrame:
    """Each rounded stage mean as a whole percent of the first present stage
    (a base of 0 counts as 1). Runs over at most five rows per key."""
    keys = list(keys)
    base = F.first("mean_candidates").over(Window.partitionBy(*keys).orderBy("position"))
    b = F.when(base == 0, F.lit(1.0)).otherwise(base)
    return means.select(
        *keys,
        "stage",
        "position",
        "mean_candidates",
        round_whole(F.col("mean_candidates") / b * 100).cast("bigint").alias("percent"),
    )


def funnel_totals(cohort_ms: DataFrame, base_stage: str = STAGES[0]) -> DataFrame:
    """Total candidates per milestone text (unknown stages included), as a
    whole percent of the first stage's total, ranked largest first."""
    totals = (
        cohort_ms.where(F.col("milestone").isNotNull())
        .groupBy(F.col("milestone").alias("stage"))
        .agg(F.coalesce(F.sum("candidate_count"), F.lit(0)).cast("bigint").alias("total"))
    )
    base = F.max(F.when(F.col("stage") == base_stage, F.col("total"))).over(Window.partitionBy())
    pct = F.when(
        base.isNotNull() & (base != 0),
        round_whole(F.col("total").cast("double") / base.cast("double") * 100).cast("bigint"),
    )
    w = Window.orderBy(F.desc("total"), F.col("stage"))
    return totals.select("stage", "total", pct.alias("percent"), F.row_number().over(w).cast("int").alias("rank"))


def milestone_pivot(cfacts: DataFrame, keys=(), stages=STAGES) -> DataFrame:
    """One row per cohort engagement with the first dated row of each stage.

    "First" is export order (`row_seq`), not the earliest date. Engagements
    without any dated milestone row (or with a null id) have no row.
    """
    keys = list(keys)
    return cfacts.where(F.col("engagement_id").isNotNull() & F.col("dated")).select(
        *keys,
        "engagement_id",
        *[F.col(f"d_{_stage_col(s)}")["milestone_date"].alias(_stage_col(s)) for s in stages],
    )


def transitions(stages=STAGES) -> list[tuple[int, str, str, str]]:
    """(position, label, earlier stage, later stage) of adjacent stages."""
    return [(i + 1, f"{a} -> {b}", a, b) for i, (a, b) in enumerate(zip(stages, stages[1:]))]


def stage_gaps(pivot: DataFrame, keys=(), stages=STAGES) -> DataFrame:
    """Days between adjacent stages per engagement; null if either is missing,
    so a gap never bridges a skipped stage; negative gaps are kept."""
    arr = F.array(
        *[
            F.struct(
                F.lit(label).alias("transition"),
                F.lit(pos).alias("position"),
                F.datediff(F.col(_stage_col(b)), F.col(_stage_col(a))).cast("bigint").alias("days"),
            )
            for pos, label, a, b in transitions(stages)
        ]
    )
    return pivot.select(*keys, "engagement_id", F.inline(arr))


def stage_avg_duration(gaps: DataFrame, keys=()) -> DataFrame:
    """Floor of the mean gap per transition; transitions without data dropped."""
    keys = list(keys)
    return (
        gaps.where(F.col("days").isNotNull())
        .groupBy(*keys, "transition", "position")
        .agg((F.sum("days").cast("double") / F.count(F.lit(1)).cast("double")).alias("_mean"))
        .select(*keys, "transition", "position", F.floor("_mean").cast("bigint").alias("avg_days"))
    )


def stage_durations_by_level(gaps: DataFrame, members: DataFrame) -> DataFrame:
    """Mean gap per transition, split by seniority level, by client size and by both.

    `members` are the cohort's `(engagement_id, level, client_size)`. An
    engagement counts once under each distinct value or pair of its rows, so
    repeated rows change nothing; null is a value like any other.
    """
    none = F.lit(None).cast("string")
    split = lambda name, level, size: F.struct(F.lit(name).alias("split"), level.alias("level"), size.alias("client_size"))
    level, size = F.col("level"), F.col("client_size")
    splits = F.array(split("level", level, none), split("client_size", none, size), split("level and client_size", level, size))
    groups = members.select("engagement_id", F.inline(splits)).distinct()
    return (
        gaps.where(F.col("days").isNotNull())
        .join(groups, "engagement_id")
        .groupBy("split", "level", "client_size", "transition", "position")
        .agg(F.count(F.lit(1)).alias("engagements"), F.floor(F.avg("days")).cast("bigint").alias("avg_days"))
    )


def stage_avg_duration_strict(cohort_rows: DataFrame, facts: DataFrame, stages=STAGES) -> DataFrame:
    """Stage durations weighted once per cohort row, from the first row of each
    stage even when its date is null; fails if a cohort row lacks a stage.

    Cohort rows (not distinct ids) left-join the per-engagement facts, so a
    cohort id listed twice weighs twice and an id without milestones fails.
    """
    joined = cohort_facts(cohort_rows.select("engagement_id"), facts, how="left")
    missing = F.array_compact(F.array(*[F.when(F.col(f"f_{_stage_col(s)}").isNull(), F.lit(s)) for s in stages]))
    failure = F.raise_error(
        F.concat(
            F.lit("engagement "),
            F.coalesce(F.col("engagement_id"), F.lit("null")),
            F.lit(" has no milestone row for stage "),
            F.array_join(missing, ", "),
        )
    )
    # Each stage date carries the check, so no plan can drop it unevaluated.
    checked = joined.select(
        "engagement_id",
        *[
            F.when(F.size(missing) > 0, failure.cast("date"))
            .otherwise(F.col(f"f_{_stage_col(s)}")["milestone_date"])
            .alias(_stage_col(s))
            for s in stages
        ],
    )
    return stage_avg_duration(stage_gaps(checked, (), stages))
