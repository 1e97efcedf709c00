"""The six headline KPIs, their cards, trend colouring and variants.

All six KPIs of both periods come from ONE conditional aggregation over the
sliced rows (each row is tested against the broadcast one-row bounds), so a
scorecard is a single scan with a partial aggregate per task and a one-row
final merge: no shuffle of rows at any scale.

"Closed in the period" means "has a close date in the period": revenue
counts cancelled rows too; only the closed/cancelled counts, the time to
close and the completion rate test the status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import grouped_int, round_binary, round_whole, signed_delta, signed_delta_one_decimal
from ..schema import CANCELLED, CLOSED, FEE_TYPE
from . import periods

KPI_TITLES = (
    "Revenue",
    "Engagements opened",
    "Engagements closed",
    "Engagements cancelled",
    "Avg. time to close",
    "Completion rate",
)
KPI_COLUMNS = ("revenue", "opened", "closed", "cancelled", "avg_days", "completion")
# Whether a rise is good news, per KPI in the order above.
KPI_POSITIVE_IS_GOOD = (True, True, True, False, False, True)


def period_aggregates(capped: bool) -> list[Column]:
    cap = F.col("cap_date") if capped else None
    close, start, status = F.col("close_date"), F.col("start_date"), F.col("status")
    days = F.datediff(close, start).cast("bigint")
    out = []
    for p, in_p in (
        ("cur", lambda c: periods.in_current(c, cap)),
        ("prev", periods.in_previous),
    ):
        closed_row = in_p(close) & (status == CLOSED)
        timed = closed_row & start.isNotNull()
        out += [
            F.sum(F.when(in_p(close), F.col("fee_kEUR"))).alias(f"revenue_{p}"),
            F.count_if(in_p(start)).alias(f"opened_{p}"),
            F.count_if(closed_row).alias(f"closed_{p}"),
            F.count_if(in_p(close) & (status == CANCELLED)).alias(f"cancelled_{p}"),
            F.sum(F.when(timed, days)).alias(f"days_sum_{p}"),
            F.count_if(timed).alias(f"days_n_{p}"),
        ]
    return out


def kpi_aggregates(rows_with_bounds: DataFrame, group_cols=(), capped: bool = False) -> DataFrame:
    """Raw sums and counts of both periods, optionally per group."""
    return rows_with_bounds.groupBy(*group_cols).agg(*period_aggregates(capped))


def kpi_values(aggs: DataFrame, keep=()) -> DataFrame:
    """Per period: revenue, counts, mean days (null if none) and rate."""
    cols = [F.col(c) for c in keep]
    for p in ("cur", "prev"):
        closed = F.coalesce(F.col(f"closed_{p}"), F.lit(0))
        cancelled = F.coalesce(F.col(f"cancelled_{p}"), F.lit(0))
        cols += [
            F.coalesce(F.col(f"revenue_{p}"), F.lit(0)).cast("double").alias(f"revenue_{p}"),
            F.coalesce(F.col(f"opened_{p}"), F.lit(0)).cast("double").alias(f"opened_{p}"),
            F.coalesce(closed, F.lit(0)).cast("double").alias(f"closed_{p}"),
            F.coalesce(cancelled, F.lit(0)).cast("double").alias(f"cancelled_{p}"),
            (F.col(f"days_sum_{p}").cast("double") / F.col(f"days_n_{p}").cast("double")).alias(f"mean_days_{p}"),
            F.coalesce(
                F.try_divide(closed.cast("double"), (closed + cancelled).cast("double")), F.lit(0.0)
            ).alias(f"completion_{p}"),
        ]
    return aggs.select(*cols)


def _cards_array() -> Column:
    structs = []
    for i, (title, name, good) in enumerate(zip(KPI_TITLES, KPI_COLUMNS, KPI_POSITIVE_IS_GOOD)):
        if name == "avg_days":
            cur = F.coalesce(F.col("mean_days_cur"), F.lit(0.0))
            prev = F.coalesce(F.col("mean_days_prev"), F.lit(0.0))
        else:
            cur, prev = F.col(f"{name}_cur"), F.col(f"{name}_prev")
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(title).alias("title"),
                cur.alias("cur_value"),
                prev.alias("prev_value"),
                (cur - prev).alias("delta"),
                F.lit(good).alias("positive_is_good"),
                F.lit(name).alias("_kind"),
            )
        )
    return F.array(*structs)


def _value_label() -> Column:
    cur, kind = F.col("cur_value"), F.col("_kind")
    return (
        F.when(kind == "revenue", F.concat(grouped_int(cur), F.lit(" kEUR")))
        .when(kind == "avg_days", F.when(cur == 0, F.lit("n/a")).otherwise(F.concat(grouped_int(cur), F.lit(" d"))))
        .when(kind == "completion", F.concat(round_whole(cur * 100).cast("long").cast("string"), F.lit("%")))
        .otherwise(grouped_int(cur))
    )


def _delta_label(one_decimal: bool = False) -> Column:
    d, kind = F.col("delta"), F.col("_kind")
    fmt = signed_delta_one_decimal if one_decimal else signed_delta
    return (
        F.when(kind == "revenue", fmt(d, d, " kEUR"))
        .when(kind == "avg_days", fmt(d, d, " d"))
        .when(kind == "completion", fmt(d, d * 100, " pp"))
        .otherwise(fmt(d, d, ""))
    )


def kpi_cards(values: DataFrame, keep=(), labels: bool = True, one_decimal_deltas: bool = False) -> DataFrame:
    """Six ordered cards per input row, with display labels. Changes are
    labelled in whole units, or with one decimal on request."""
    keep = list(keep)
    cards = values.select(*keep, F.inline(_cards_array()))
    cols = keep + ["position", "title", "cur_value", "prev_value", "delta"]
    if labels:
        cols += [
            "positive_is_good",
            _value_label().alias("value_label"),
            _delta_label(one_decimal_deltas).alias("delta_label"),
        ]
    return cards.select(*cols)


def kpi_scorecard(sliced: DataFrame, bounds: DataFrame) -> DataFrame:
    """The six KPI cards of a slice for given bounds (always six rows)."""
    aggs = kpi_aggregates(periods.with_bounds(sliced, bounds), capped="cap_date" in bounds.columns)
    return kpi_cards(kpi_values(aggs), labels=True)


def single_from_values(v: DataFrame, name: str) -> DataFrame:
    """One KPI from `kpi_values` output."""
    if name == "avg_days":
        cur = F.coalesce(F.col("mean_days_cur"), F.lit(0.0))
        prev = F.coalesce(F.col("mean_days_prev"), F.lit(0.0))
    else:
        cur, prev = F.col(f"{name}_cur"), F.col(f"{name}_prev")
    return v.select(cur.alias("cur_value"), prev.alias("prev_value"), (cur - prev).alias("delta"))


def kpi_trend(cards: DataFrame) -> DataFrame:
    """Arrow direction and sentiment from the sign of the unrounded change."""
    d = F.col("delta")
    up = d >= 0
    sentiment = (
        F.when(d == 0, F.lit("neutral"))
        .when(up == F.col("positive_is_good"), F.lit("positive"))
        .otherwise(F.lit("negative"))
    )
    return cards.select(
        "position",
        "title",
        F.when(up, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        sentiment.alias("sentiment"),
    )


COARSE_TITLES = (
    "Revenue",
    "Opened engagements",
    "Closed engagements",
    "Cancelled engagements",
    "Average time (days)",
    "Completed rate",
)


def kpi_scorecard_coarse(sliced: DataFrame, bounds: DataFrame) -> DataFrame:
    """The cards with whole revenue, floored days and two-decimal rates."""
    return coarse_cards(kpi_values(kpi_aggregates(periods.with_bounds(sliced, bounds))))


def coarse_cards(v: DataFrame) -> DataFrame:
    """Coarse cards from `kpi_values` output."""
    cur_days, prev_days = F.col("mean_days_cur"), F.col("mean_days_prev")
    rows = [
        (round_whole(F.col("revenue_cur")), F.col("revenue_cur") - F.col("revenue_prev")),
        (F.col("opened_cur"), F.col("opened_cur") - F.col("opened_prev")),
        (F.col("closed_cur"), F.col("closed_cur") - F.col("closed_prev")),
        (F.col("cancelled_cur"), F.col("cancelled_cur") - F.col("cancelled_prev")),
        (F.floor(cur_days).cast("double"), F.floor(cur_days - prev_days).cast("double")),
        (
            round_binary(F.col("completion_cur"), 2),
            round_binary(F.col("completion_cur") - F.col("completion_prev"), 2),
        ),
    ]
    arr = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("title"), val.alias("value"), dl.alias("delta"))
            for i, (t, (val, dl)) in enumerate(zip(COARSE_TITLES, rows))
        ]
    )
    return v.select(F.inline(arr))


# ------------------------------------------------------------ the daily cube

FEE_SUM_TYPE = FEE_TYPE
#
# Every KPI is a sum over rows whose close date or start date falls in a
# period, split by status. So the rows can be reduced once, before any bound
# is known, to one row per (date kind, date, status class, region,
# practice): its size is bounded by the calendar and the categories, not by
# the number of engagements. The anchor, the bounds and the KPIs of any
# slice, timeframe or as-of date are then computed on that small table.

CUBE_KEYS = ("kind", "d", "status_class", "region", "practice")


def kpi_cube(engagements: DataFrame) -> DataFrame:
    """Daily sums of clean engagement rows.

    kind 'close': rows by close date, with fee sum, row count and, for
    'Closed' rows with a start date, the sum and count of days to close;
    kind 'start': rows by start date, with the row count.
    """
    status = F.col("status")
    status_class = (
        F.when(status == CLOSED, F.lit(CLOSED)).when(status == CANCELLED, F.lit(CANCELLED)).otherwise(F.lit("other"))
    )
    timed = (status == CLOSED) & F.col("start_date").isNotNull()
    facts = F.array(
        F.struct(
            F.lit("close").alias("kind"),
            F.col("close_date").alias("d"),
            F.col("fee_kEUR").alias("fee"),
            F.when(timed, F.datediff("close_date", "start_date")).cast("bigint").alias("days"),
        ),
        F.struct(
            F.lit("start").alias("kind"),
            F.col("start_date").alias("d"),
            F.lit(None).cast(FEE_SUM_TYPE).alias("fee"),
            F.lit(None).cast("bigint").alias("days"),
        ),
    )
    return (
        engagements.select(status_class.alias("status_class"), "region", "practice", F.inline(facts))
        .where(F.col("d").isNotNull())
        .groupBy(*CUBE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("fee").alias("fee"),
            F.sum("days").alias("days_sum"),
            F.count("days").alias("days_n"),
        )
    )


def cube_with_bounds(cube: DataFrame, timeframe: str) -> DataFrame:
    """Cube rows carrying the anchor (latest date of the whole cube) and the
    bounds of a timeframe, in the same plan as the cube: the anchor is a
    maximum over the cube's rows, whose number is bounded by the calendar
    and the categories, so the engagement rows are read once."""
    anchor = F.max("d").over(Window.partitionBy())
    return cube.withColumn("anchor_date", anchor).select("*", *periods.bounds_columns(F.col("anchor_date"), timeframe))


def cube_slice(cube: DataFrame, region=None, practice=None) -> DataFrame:
    """Cube rows of one region and practice (same rule as `slice_filter`)."""
    return periods.slice_filter(cube, region, practice)


def cube_period_aggregates(capped: bool = False) -> list[Column]:
    """The columns of `period_aggregates`, summed from cube rows."""
    cap = F.col("cap_date") if capped else None
    d, kind, cls = F.col("d"), F.col("kind"), F.col("status_class")
    out = []
    for p, in_p in (
        ("cur", lambda c: periods.in_current(c, cap)),
        ("prev", periods.in_previous),
    ):
        closing = (kind == "close") & in_p(d)
        out += [
            F.sum(F.when(closing, F.col("fee"))).alias(f"revenue_{p}"),
            F.sum(F.when((kind == "start") & in_p(d), F.col("n"))).alias(f"opened_{p}"),
            F.sum(F.when(closing & (cls == CLOSED), F.col("n"))).alias(f"closed_{p}"),
            F.sum(F.when(closing & (cls == CANCELLED), F.col("n"))).alias(f"cancelled_{p}"),
            F.sum(F.when(closing, F.col("days_sum"))).alias(f"days_sum_{p}"),
            F.sum(F.when(closing, F.col("days_n"))).alias(f"days_n_{p}"),
        ]
    return out


def cube_kpi_aggregates(cube_with_bounds: DataFrame, group_cols=(), capped: bool = False) -> DataFrame:
    return cube_with_bounds.groupBy(*group_cols).agg(*cube_period_aggregates(capped))
