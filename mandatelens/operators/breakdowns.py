"""Current-versus-previous breakdowns by dimension, and the active-status mix.

Every breakdown is one conditional aggregation: rows closing in either
period are grouped by the dimension value once, counting or summing each
period with `count_if` / `sum(when(...))`. The group-by runs a partial
aggregate in every task, so a heavily skewed value (one partner with a
seventh of all rows) costs one row per task in the shuffle. Zero fill is
implicit (a value seen in one period only gets 0 for the other); a fixed
domain is a broadcast literal table of its few values.

Inputs are rows that already carry their period bounds (`cur_start`,
`prev_start`). `keys` names extra grouping columns, such as a report id when
many reports are computed in one pass; positions are numbered within each
key, over the already-aggregated rows (one per distinct value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import round_whole
from ..schema import CANCELLED, CLOSED, COUNTRIES, PERIOD_LABELS, period_labels
from . import periods


def _closing_rows(rows: DataFrame, key: str, keys=(), weight: str | None = None) -> DataFrame:
    close = F.col("close_date")
    return rows.where(F.col(key).isNotNull() & (close >= F.col("prev_start"))).select(
        *keys,
        F.col(key).alias("key"),
        periods.in_current(close).alias("_cur"),
        periods.in_previous(close).alias("_prev"),
        "fee_kEUR",
        _weight(weight).alias("_w"),
    )


def _labels(timeframe):
    """Legend labels of a timeframe given as text, or as a column when many
    reports of different timeframes are computed together."""
    if isinstance(timeframe, str):
        cur, prev = period_labels(timeframe)
        return [F.lit(cur).alias("cur_label"), F.lit(prev).alias("prev_label")]
    cur = prev = None
    for tf, (c, p) in PERIOD_LABELS.items():
        cur = (F.when if cur is None else cur.when)(timeframe == tf, F.lit(c))
        prev = (F.when if prev is None else prev.when)(timeframe == tf, F.lit(p))
    default_cur, default_prev = period_labels("month")
    return [cur.otherwise(F.lit(default_cur)).alias("cur_label"), prev.otherwise(F.lit(default_prev)).alias("prev_label")]


def _code_point_position(df: DataFrame, key: str = "key", keys=()) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(key))
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def _weight(weight: str | None):
    return F.col(weight) if weight else F.lit(1)


def period_counts(rows: DataFrame, key: str, keys=(), weight: str | None = None) -> DataFrame:
    """`(keys..., key, cur_count, prev_count)` for values seen in either period.

    `weight` names a column of row counts when the input is already
    aggregated (one row standing for that many engagement rows)."""
    return (
        _closing_rows(rows, key, keys, weight)
        .groupBy(*keys, "key")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_cur"), F.col("_w"))), F.lit(0)).cast("bigint").alias("cur_count"),
            F.coalesce(F.sum(F.when(F.col("_prev"), F.col("_w"))), F.lit(0)).cast("bigint").alias("prev_count"),
        )
    )


def period_compare(
    rows: DataFrame,
    dimension: str = "practice",
    domain: list[str] | tuple[str, ...] | None = None,
    timeframe: str = "month",
    keys=(),
    weight: str | None = None,
) -> DataFrame:
    """Row counts per dimension value in both periods, zero-filled.

    Without a domain: one row per value seen, in code-point order. With a
    domain: exactly its values in its order, other values dropped; no rows
    when neither period has any non-null value.
    """
    keys = list(keys)
    counts = period_counts(rows, dimension, keys, weight)
    cols = [*keys, "key", "position", "cur_count", "prev_count", *_labels(timeframe)]
    if domain is None:
        return _code_point_position(counts, keys=keys).select(*cols)
    spark = rows.sparkSession
    dom = spark.createDataFrame([(v, i + 1) for i, v in enumerate(domain)], "key string, position int")
    # One row per key that saw any value; each gets the whole (tiny) domain.
    seen = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_values")).where(F.col("_values") > 0)
    framed = seen.crossJoin(F.broadcast(dom)) if keys else F.broadcast(seen).crossJoin(F.broadcast(dom))
    return framed.join(counts, [*keys, "key"], "left").select(
        *keys,
        "key",
        "position",
        F.coalesce("cur_count", F.lit(0)).cast("bigint").alias("cur_count"),
        F.coalesce("prev_count", F.lit(0)).cast("bigint").alias("prev_count"),
        *_labels(timeframe),
    )


def revenue_by_country(rows: DataFrame, timeframe: str = "month", keys=()) -> DataFrame:
    """Exact fee sums per country in both periods, zero-filled, by code."""
    keys = list(keys)
    sums = (
        _closing_rows(rows, "country", keys)
        .groupBy(*keys, "key")
        .agg(
            F.sum(F.when(F.col("_cur"), F.col("fee_kEUR"))).alias("_c"),
            F.sum(F.when(F.col("_prev"), F.col("fee_kEUR"))).alias("_p"),
        )
    )
    return _code_point_position(sums, keys=keys).select(
        *keys,
        F.col("key").alias("country"),
        "position",
        F.coalesce("_c", F.lit(0)).cast("double").alias("cur_revenue"),
        F.coalesce("_p", F.lit(0)).cast("double").alias("prev_revenue"),
        *_labels(timeframe),
    )


def country_map():
    """Literal maps code -> three-letter code and code -> name."""
    iso3 = F.create_map(*[x for code, (i3, _) in COUNTRIES.items() for x in (F.lit(code), F.lit(i3))])
    name = F.create_map(*[x for code, (_, n) in COUNTRIES.items() for x in (F.lit(code), F.lit(n))])
    return iso3, name


def with_country_names(df: DataFrame, code: str = "country") -> DataFrame:
    """Adds iso3 and country_name; unknown codes are copied into both."""
    iso3, name = country_map()
    c = F.col(code)
    return df.withColumn("iso3", F.coalesce(F.try_element_at(iso3, c), c)).withColumn(
        "country_name", F.coalesce(F.try_element_at(name, c), c)
    )


def country_lookup(engagements: DataFrame) -> DataFrame:
    """Each distinct non-null country code with its map code and name."""
    codes = engagements.where(F.col("country").isNotNull()).select("country").distinct()
    return with_country_names(codes).select("country", "iso3", "country_name")


def revenue_by_country_geo(rows: DataFrame, timeframe: str = "month", keys=()) -> DataFrame:
    """Revenue by country rounded half-to-even, with change and map names."""
    keys = list(keys)
    r = revenue_by_country(rows, timeframe, keys)
    cur, prev = round_whole(F.col("cur_revenue")), round_whole(F.col("prev_revenue"))
    return with_country_names(r).select(
        *keys,
        "country",
        "position",
        "iso3",
        "country_name",
        cur.alias("cur_revenue"),
        prev.alias("prev_revenue"),
        (cur - prev).alias("delta"),
        "cur_label",
        "prev_label",
    )


def revenue_by_country_sparse(rows: DataFrame) -> DataFrame:
    """Fee sums per (period, country) only where rows exist."""
    return (
        rows.select(periods.period_of(F.col("close_date")).alias("period"), "country", "fee_kEUR")
        .where(F.col("period").isNotNull() & F.col("country").isNotNull())
        .groupBy("period", "country")
        .agg(F.coalesce(F.sum("fee_kEUR"), F.lit(0)).cast("double").alias("revenue"))
    )


def period_frequency(rows: DataFrame, dimensions=("level", "client_size", "lead_partner")) -> DataFrame:
    """Counts of every observed value per dimension and period, ranked.

    The dimensions are unpivoted into one `(dimension, value)` column pair so
    the three counts are one aggregation; the rank runs over the aggregated
    rows of each (dimension, period).
    """
    unpivoted = rows.select(
        periods.period_of(F.col("close_date")).alias("period"),
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
        ).alias("_d"),
    )
    counts = (
        unpivoted.where(F.col("period").isNotNull() & F.col("_d.value").isNotNull())
        .groupBy(F.col("_d.dimension").alias("dimension"), "period", F.col("_d.value").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    w = Window.partitionBy("dimension", "period").orderBy(F.desc("n"), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def partner_efficiency(rows: DataFrame) -> DataFrame:
    """Closings, completion rate, days to close and revenue of each lead partner
    and period: in total, by level, by client size and by both.

    All four splits are grouping sets of one aggregation, so the rows are read
    once and a partner with very many of them is summed up in every task."""
    status, close = F.col("status"), F.col("close_date")
    kept = rows.where(F.col("lead_partner").isNotNull()).withColumn("period", periods.period_of(close)).where("period IS NOT NULL")
    always, by = ["period", "lead_partner"], ["level", "client_size"]
    days = F.when(status == CLOSED, F.datediff(close, F.col("start_date")))
    sums = kept.groupingSets([always, [*always, "level"], [*always, "client_size"], [*always, *by]], *always, *by).agg(
        F.count(F.when(status == CLOSED, 1)).alias("closed"),
        F.count(F.when(status == CANCELLED, 1)).alias("cancelled"),
        F.coalesce(F.avg(days), F.lit(0.0)).alias("avg_days"),
        F.coalesce(F.sum("fee_kEUR"), F.lit(0)).cast("double").alias("revenue"),
        *(F.grouping(c).alias(f"no_{c}") for c in by),
    )
    names = F.concat_ws(" and ", *(F.when(F.col(f"no_{c}") == 0, F.lit(c)) for c in by))
    ended = F.col("closed") + F.col("cancelled")
    rate = F.when(ended > 0, F.col("closed") / ended).otherwise(0.0)
    split = F.when(names == "", F.lit("total")).otherwise(names)
    return sums.select(*always, split.alias("split"), *by, "closed", "cancelled", rate.alias("completion_rate"), "avg_days", "revenue")


def active_engagements(sliced: DataFrame) -> DataFrame:
    """Rows with no close date whose status is not exactly 'Closed' (a null
    status or an undated cancellation counts as active)."""
    return sliced.where(F.col("close_date").isNull() & ~F.col("status").eqNullSafe(CLOSED))


def status_breakdown(sliced: DataFrame, keys=(), weight: str | None = None) -> DataFrame:
    """Count, share and rank per non-null status among active rows."""
    keys = list(keys)
    counts = (
        active_engagements(sliced)
        .where(F.col("status").isNotNull())
        .groupBy(*keys, "status")
        .agg(F.sum(_weight(weight)).cast("bigint").alias("n"))
    )
    w_total = Window.partitionBy(*keys)
    w_rank = Window.partitionBy(*keys).orderBy(F.desc("n"), F.col("status"))
    return counts.select(
        *keys,
        "status",
        "n",
        (F.col("n").cast("double") / F.sum("n").over(w_total).cast("double")).alias("share"),
        F.row_number().over(w_rank).cast("int").alias("rank"),
    )


def revenue_by_status(rows: DataFrame) -> DataFrame:
    """Fee sums per status of rows with period bounds: closings in the current
    and the previous period, and active rows. A null status is one of its own."""
    period = periods.period_of(F.col("close_date"))
    active = F.col("close_date").isNull() & ~F.col("status").eqNullSafe(CLOSED)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("fee_kEUR"))), F.lit(0)).cast("double")
    return rows.where(period.isNotNull() | active).groupBy("status").agg(
        total(period == "current").alias("cur_revenue"), total(period == "previous").alias("prev_revenue"), total(active).alias("waiting_revenue")
    )
