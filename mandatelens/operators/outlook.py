"""How likely open engagements are to be completed rather than cancelled.

What tells most is the stage that a search has reached and how long nothing has
happened since. The ended engagements show how that went before: each spent some days in
each such state, and the share of these days that belongs to completed engagements is
the chance of an engagement found in that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CANCELLED, CLOSED, STAGES

IDLE_STEP = 15  # days without news that make one step
IDLE_STEPS = 12  # the last step has no end
PRIOR_DAYS = 200  # weight of the overall share in states that few engagements were in


def known_on(engagements: DataFrame, as_of: DataFrame) -> DataFrame:
    """The engagement rows that had started on the day `as_of` (one row,
    `anchor_date`), with `ended` and `completed` as they were known then."""
    ended = F.coalesce(F.col("close_date") <= F.col("anchor_date"), F.lit(False))
    rows = engagements.crossJoin(F.broadcast(as_of)).where(F.col("start_date") <= F.col("anchor_date"))
    still_open = F.col("close_date").isNull() & ~F.col("status").eqNullSafe(CLOSED) | (F.col("close_date") > F.col("anchor_date"))
    return rows.select(
        "row_seq",
        "engagement_id",
        "fee_kEUR",
        "start_date",
        "anchor_date",
        still_open.alias("open"),
        F.when(ended, F.col("close_date")).alias("end_date"),
        F.when(ended & F.col("status").isin(CLOSED, CANCELLED), F.col("status") == CLOSED).alias("completed"),
    )


def progress(known: DataFrame, milestones: DataFrame, as_of: DataFrame) -> DataFrame:
    """`(engagement_id, day, stage, until)`: from `day` on, and before `until`, the
    furthest stage was number `stage` (0: none) and nothing else happened.

    Starts and dated milestones up to `as_of` count. They are reduced to one row per
    engagement and day first, so no engagement has more rows than the calendar.
    """
    reached = F.coalesce(F.array_position(F.array(*map(F.lit, STAGES)), F.col("milestone")), F.lit(0))
    dated = milestones.crossJoin(F.broadcast(as_of)).where(F.col("milestone_date") <= F.col("anchor_date"))
    events = dated.select("engagement_id", F.col("milestone_date").alias("day"), reached.cast("int").alias("stage"))
    events = events.union(known.select("engagement_id", "start_date", F.lit(0))).where("engagement_id IS NOT NULL")
    in_order = Window.partitionBy("engagement_id").orderBy("day")
    return events.groupBy("engagement_id", "day").agg(F.max("stage").alias("stage")).select(
        "engagement_id", "day", F.max("stage").over(in_order).alias("stage"), F.lead("day").over(in_order).alias("until")
    )


def past_days(known: DataFrame, moves: DataFrame) -> DataFrame:
    """`(stage, step, days, completed_days)`: the days that ended engagements spent at
    each stage and idle step. At most a row for each of these."""
    ended = known.where("completed IS NOT NULL").select("engagement_id", "start_date", "end_date", "completed")
    since, until = F.greatest("start_date", "day"), F.least("end_date", "until")
    spans = ended.join(moves, "engagement_id").select("stage", "completed", F.datediff(until, since).alias("length")).where("length > 0")
    last = F.least(F.lit(IDLE_STEPS - 1), F.floor((F.col("length") - 1) / IDLE_STEP)).cast("int")
    steps = spans.select("*", F.explode(F.sequence(F.lit(0), last)).alias("step"))
    upto = F.when(F.col("step") == IDLE_STEPS - 1, F.col("length")).otherwise(F.least(F.col("length"), (F.col("step") + 1) * IDLE_STEP))
    days = upto - F.col("step") * IDLE_STEP
    return steps.groupBy("stage", "step").agg(F.sum(days).alias("days"), F.sum(F.when(F.col("completed"), days).otherwise(0)).alias("completed_days"))


def completion_outlook(known: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per open row of `known`: its chance to be completed, and the part of its fee
    to expect.

    Rows without an id count as having reached no stage. If nothing has ended yet,
    every chance is one half.
    """
    past = past_days(known, moves)
    overall = past.agg(F.coalesce(F.sum("completed_days") / F.sum("days"), F.lit(0.5)).alias("overall"))
    latest = moves.where("until IS NULL").select("engagement_id", "day", "stage")
    idle = F.datediff("anchor_date", F.greatest("start_date", "day"))
    now = known.where("open").join(latest, "engagement_id", "left").select(
        "row_seq",
        "engagement_id",
        "fee_kEUR",
        F.coalesce("stage", F.lit(0)).alias("stage"),
        F.least(F.lit(IDLE_STEPS - 1), F.floor(idle / IDLE_STEP)).cast("int").alias("step"),
    )
    now = now.join(F.broadcast(past), ["stage", "step"], "left").crossJoin(F.broadcast(overall))
    days, completed = (F.coalesce(c, F.lit(0)) for c in ("days", "completed_days"))
    chance = (completed + PRIOR_DAYS * F.col("overall")) / (days + PRIOR_DAYS)
    now = now.withColumn("completion_probability", chance)
    return now.select("row_seq", "engagement_id", "fee_kEUR", "completion_probability", (F.col("fee_kEUR").cast("double") * F.col("completion_probability")).alias("expected_revenue"))
