"""Named jobs of the report, each reading the exports of a data folder.

Every job takes `(spark, data_dir, ...)` with keyword parameters that default
to the report's defaults (timeframe 'month', no slice) and returns a lazy
DataFrame; nothing runs until the caller acts on it. The start-up typing,
quality exclusion and anchor are part of every plan, so each job reads the
whole exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import backlog, breakdowns, forecast, kpis, outlook, periods, quality, stages, trends
from ..schema import CLIENT_SIZES, LEVELS, TIMEFRAMES
from ..session import checkpointed
from ..sources import exports
from .dataset import Dataset, load_dataset


def _sliced(ds: Dataset, region, practice) -> DataFrame:
    return periods.slice_filter(ds.engagements, region, practice)


# ------------------------------------------------------------- start-up job


def parse_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = exports.read_table(spark, data_dir, "engagements")
    return exports.type_engagements(raw).select("row_seq", "start_date", "close_date")


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = exports.read_table(spark, data_dir, "engagements")
    return exports.type_engagements(raw, strict_dates=True).select("row_seq", "start_date", "close_date")


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir).findings


def dq_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.findings_of(load_dataset(spark, data_dir).findings, "status_mismatch")


def dq_missing_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.findings_of(load_dataset(spark, data_dir).findings, "missing_close_date")


def dq_missing_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.findings_of(load_dataset(spark, data_dir).findings, "missing_lead")


def exclude_flagged_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir).engagements


def exclude_flagged_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir).milestones


def dq_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_summary(load_dataset(spark, data_dir).findings)


def dq_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_totals(quality.rule_summary(load_dataset(spark, data_dir).findings))


def dq_id_preview(spark: SparkSession, data_dir: str, visible: int = 12) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return quality.id_preview(ds.findings, quality.rule_summary(ds.findings), visible)


def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir).anchor


def anchor_date_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.anchor_date(load_dataset(spark, data_dir).raw_engagements)


def timeframe_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.all_timeframe_bounds(load_dataset(spark, data_dir).anchor, tuple(TIMEFRAMES))


def dimension_values(spark: SparkSession, data_dir: str, dimensions=("region", "practice")) -> DataFrame:
    """'all' at position 0, then the distinct non-null values in code-point order."""
    eng = load_dataset(spark, data_dir).engagements
    vals = (
        eng.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])).alias("d"))
        .select("d.dimension", "d.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    ranked = vals.withColumn(
        "position", F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
    )
    alls = spark.createDataFrame([(d, 0, "all") for d in dimensions], "dimension string, position int, value string")
    return alls.unionByName(ranked.select("dimension", "position", "value"))


def dimension_values_first_seen(spark: SparkSession, data_dir: str, dimensions=("region", "practice")) -> DataFrame:
    """Distinct values (null kept) in order of first appearance, 'all' last."""
    eng = load_dataset(spark, data_dir).engagements
    firsts = (
        eng.select(
            "row_seq",
            F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])).alias("d"),
        )
        .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
        .agg(F.min("row_seq").alias("_first"))
    )
    ranked = firsts.withColumn(
        "position", F.row_number().over(Window.partitionBy("dimension").orderBy("_first")).cast("int")
    )
    last = ranked.groupBy("dimension").agg((F.max("position") + 1).cast("int").alias("position")).select(
        "dimension", "position", F.lit("all").alias("value")
    )
    return ranked.select("dimension", "position", "value").unionByName(last)


# ------------------------------------------------------------ slices & KPIs


def slice_filter(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return _sliced(ds, region, practice).select("engagement_id", "region", "practice", "row_seq")


def period_split(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return periods.period_split(_sliced(ds, region, practice), ds.bounds(timeframe))


def kpi_inputs(ds: Dataset, timeframe: str, region=None, practice=None):
    """The daily cube of the clean rows and its slice, carrying the bounds.

    The anchor is taken over the whole cube before slicing, and the KPIs
    read the same cube, so the engagement rows are reduced in one pass.
    """
    cube = kpis.kpi_cube(ds.engagements)
    rows = kpis.cube_slice(kpis.cube_with_bounds(cube, timeframe), region, practice)
    return cube, rows


def _kpi_values(ds: Dataset, timeframe, region, practice) -> DataFrame:
    _, rows = kpi_inputs(ds, timeframe, region, practice)
    return kpis.kpi_values(kpis.cube_kpi_aggregates(rows))


def _kpi(name):
    def job(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
        return kpis.single_from_values(_kpi_values(load_dataset(spark, data_dir), timeframe, region, practice), name)

    job.__name__ = f"kpi_{name}"
    job.__doc__ = f"The {name} KPI of a slice: current, previous and change."
    return job


kpi_revenue = _kpi("revenue")
kpi_opened = _kpi("opened")
kpi_closed = _kpi("closed")
kpi_cancelled = _kpi("cancelled")
kpi_avg_time_to_close = _kpi("avg_days")
kpi_completion_rate = _kpi("completion")


def kpi_scorecard(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """The six KPI cards of a slice against the previous period."""
    return kpis.kpi_cards(_kpi_values(load_dataset(spark, data_dir), timeframe, region, practice), labels=True)


def flagship_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did the last quarter compare with the one before, all slices?"""
    return kpi_scorecard(spark, data_dir, timeframe="quarter")


def kpi_trend(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return kpis.kpi_trend(kpi_scorecard(spark, data_dir, timeframe, region, practice))


def kpi_scorecard_coarse(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return kpis.coarse_cards(_kpi_values(load_dataset(spark, data_dir), timeframe, region, practice))


# --------------------------------------------------------------- breakdowns


def _rows(ds: Dataset, timeframe, region, practice) -> DataFrame:
    """Sliced clean engagements carrying the bounds of a timeframe."""
    return periods.with_bounds(_sliced(ds, region, practice), ds.bounds(timeframe))


def period_compare(
    spark: SparkSession, data_dir: str, dimension="practice", domain=None, timeframe="month", region=None, practice=None
) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return breakdowns.period_compare(_rows(ds, timeframe, region, practice), dimension, domain, timeframe)


def level_distribution(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return period_compare(spark, data_dir, "level", LEVELS, timeframe, region, practice)


def size_distribution(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return period_compare(spark, data_dir, "client_size", CLIENT_SIZES, timeframe, region, practice)


def lead_partner_counts(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return period_compare(spark, data_dir, "lead_partner", None, timeframe, region, practice)


def revenue_by_country(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return breakdowns.revenue_by_country(_rows(ds, timeframe, region, practice), timeframe)


def revenue_by_country_geo(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return breakdowns.revenue_by_country_geo(_rows(ds, timeframe, region, practice), timeframe)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.country_lookup(load_dataset(spark, data_dir).engagements)


def revenue_by_country_sparse(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return breakdowns.revenue_by_country_sparse(_rows(ds, timeframe, region, practice))


def period_frequency(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return breakdowns.period_frequency(_rows(ds, timeframe, region, practice))


def active_engagements(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    sliced = _sliced(load_dataset(spark, data_dir), region, practice)
    return breakdowns.active_engagements(sliced).select("engagement_id", "status", "row_seq")


def status_breakdown(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    return breakdowns.status_breakdown(_sliced(load_dataset(spark, data_dir), region, practice))


# ------------------------------------------------------------ funnel, stages


def _cohort_facts(ds: Dataset, timeframe, region, practice) -> DataFrame:
    c = stages.cohort(_rows(ds, timeframe, region, practice))
    return stages.milestone_facts(stages.cohort_milestones(ds.milestones, c))


def cohort_milestones(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return stages.cohort_milestones(ds.milestones, stages.cohort(_rows(ds, timeframe, region, practice)))


def funnel_stage_means(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return stages.funnel_stage_means(_cohort_facts(load_dataset(spark, data_dir), timeframe, region, practice))


def funnel_conversion(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return stages.funnel_conversion(funnel_stage_means(spark, data_dir, timeframe, region, practice))


def funnel_totals(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return stages.funnel_totals(cohort_milestones(spark, data_dir, timeframe, region, practice))


def milestone_pivot(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return stages.milestone_pivot(_cohort_facts(load_dataset(spark, data_dir), timeframe, region, practice))


def stage_gaps(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return stages.stage_gaps(milestone_pivot(spark, data_dir, timeframe, region, practice))


def stage_avg_duration(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return stages.stage_avg_duration(stage_gaps(spark, data_dir, timeframe, region, practice))


def stage_durations_by_level(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """Whether searches for some seniority levels or client sizes take longer between stages."""
    ds = load_dataset(spark, data_dir)
    cohort = stages.cohort(_rows(ds, timeframe, region, practice)).select("engagement_id", "level", "client_size").distinct()
    members = checkpointed(cohort, "cohort")  # read for its milestones and for its groups
    facts = stages.milestone_facts(stages.cohort_milestones(ds.milestones, members))
    return stages.stage_durations_by_level(stages.stage_gaps(stages.milestone_pivot(facts)), members)


def stage_avg_duration_strict(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    c = stages.cohort(_rows(ds, timeframe, region, practice))
    return stages.stage_avg_duration_strict(c, stages.milestone_facts(stages.cohort_milestones(ds.milestones, c)))


# ------------------------------------------------------------------- trends


def revenue_trend_weekly(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return trends.revenue_trend_weekly(_rows(load_dataset(spark, data_dir), timeframe, region, practice))


def revenue_trend_monthly(spark: SparkSession, data_dir: str, timeframe="quarter", region=None, practice=None) -> DataFrame:
    return trends.revenue_trend_monthly(_rows(load_dataset(spark, data_dir), timeframe, region, practice))


def revenue_trend_month_end(spark: SparkSession, data_dir: str, timeframe="quarter", region=None, practice=None) -> DataFrame:
    return trends.revenue_trend_month_end(_rows(load_dataset(spark, data_dir), timeframe, region, practice))


def revenue_to_date(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """Revenue up to each day of a calendar month, quarter or year beside that of the one
    before, to see early whether a period is ahead."""
    ds = load_dataset(spark, data_dir)
    so_far = trends.revenue_so_far(ds.engagements, _sliced(ds, region, practice), timeframe)
    return trends.beside_previous(checkpointed(so_far, "days"), timeframe)


# ------------------------------------------------------ quantiles, forecast


def time_to_close_quantiles(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    return forecast.time_to_close_quantiles(_rows(load_dataset(spark, data_dir), timeframe, region, practice))


def revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3, region=None, practice=None, by: str | None = None
) -> DataFrame:
    """Monthly revenue of the `horizon` months after the last finished one, from trend and seasonality of the clean closings; one series per
    value of `by` ('region' or 'practice') when given."""
    ds = load_dataset(spark, data_dir)
    sliced = _sliced(ds, region, practice)
    keys = [by] if by else []
    if by:
        sliced = sliced.where(F.col(by).isNotNull())
    history = forecast.whole_months(forecast.monthly_revenue(sliced, keys), ds.anchor)
    return forecast.forecast_revenue(history, horizon, keys=keys)


def revenue_by_status(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """Revenue of the period and the one before it per exact status, and the
    fees of engagements that are still active, whatever the timeframe."""
    ds = load_dataset(spark, data_dir)
    return breakdowns.revenue_by_status(periods.with_bounds(_sliced(ds, region, practice), ds.bounds(timeframe)))


def milestone_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milestone rows without a valid date, per stage, before any exclusion."""
    return quality.undated_milestones(exports.type_milestones(exports.read_table(spark, data_dir, "milestones")))


def milestone_process_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagements whose milestones break the process, which distorts the funnel and the durations."""
    return quality.process_breaks(exports.type_milestones(exports.read_table(spark, data_dir, "milestones")))


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the revenue forecast would have been off in each finished month."""
    ds = load_dataset(spark, data_dir)
    return forecast.rolling_backtest(checkpointed(forecast.finished_months(ds.engagements, ds.anchor), "months"))


# ------------------------------------------------------- backlog, partners


def open_backlog_history(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    """Number, age and waiting fees of the engagements open at each month end."""
    ds = load_dataset(spark, data_dir)
    return backlog.open_backlog_history(ds.engagements, _sliced(ds, region, practice))


def active_engagement_progress(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    """How far each active engagement has come and how long it has stood still."""
    ds = load_dataset(spark, data_dir)
    return backlog.active_progress(breakdowns.active_engagements(_sliced(ds, region, practice)), ds.milestones, ds.anchor)


def completion_outlook(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The chance of each engagement open on `as_of` (default: the anchor) to be completed, and
    the revenue to expect of it, from what was known on that day."""
    ds = load_dataset(spark, data_dir)
    day = ds.anchor if as_of is None else spark.range(1).select(F.lit(as_of).cast("date").alias("anchor_date"))
    known = checkpointed(outlook.known_on(ds.engagements, day), "known")
    moves = checkpointed(outlook.progress(known, ds.milestones, day), "progress")
    return outlook.completion_outlook(known, moves)


def opening_cohort_outcomes(spark: SparkSession, data_dir: str, region=None, practice=None) -> DataFrame:
    """How many engagements of each opening quarter ended, and how, within a number of months."""
    ds = load_dataset(spark, data_dir)
    return backlog.opening_cohort_outcomes(_sliced(ds, region, practice), ds.anchor)


def partner_efficiency(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """Lead partners compared by what they closed in the period and the one before."""
    return breakdowns.partner_efficiency(_rows(load_dataset(spark, data_dir), timeframe, region, practice))
