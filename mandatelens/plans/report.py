"""The report: one long table per (timeframe, region, practice), its export,
request validation and the batch export of all requested reports.

Reports are computed many at a time. The clean engagements are first reduced
in one pass to report facts: per section (country, level, client size,
partner, active status, KPI closings and openings, cohort ids), one row per
(key, date, region, practice) with counts and sums. A table of report specs
`(report_id, timeframe, region, practice)` is joined to these facts, so
each fact is copied once per report whose slice contains it, carrying that
report's period bounds. The copies are summed per key and period at once, so what
the sections read doesn't grow with the engagements; every section is then an
aggregation keyed by `report_id`. One report is the special case of a one-row spec table. The
join is split by which slice filters a spec uses (region and practice,
region only, practice only, none), so each part is an equi-join; only the
unsliced specs, at most one per timeframe, are attached to every fact, as a
broadcast of at most four rows. Facts that no period of any requested
timeframe can use are dropped before the copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import slug, slug_text
from ..operators import breakdowns, kpis, periods, stages, trends
from ..schema import CANCELLED, CLIENT_SIZES, CLOSED, FEE_TYPE, LEVELS, TIMEFRAMES
from ..sources import commits
from ..session import checkpointed
from .dataset import Dataset, load_dataset

KEYS = ["report_id", "timeframe"]

# Sections of the report in export order, with the column that numbers the
# rows of each section (item) and the column that identifies them (key).
SECTIONS = (
    ("kpis", "position", "position"),
    ("revenue_by_country", "position", "country"),
    ("funnel", "position", "stage"),
    ("status", "rank", "status"),
    ("revenue_trend", "bucket", "bucket"),
    ("stage_durations", "position", "transition"),
    ("level", "position", "key"),
    ("client_size", "position", "key"),
    ("lead_partner", "position", "key"),
)
SECTION_NAMES = tuple(s for s, _, _ in SECTIONS)

def _slice_value(c: Column) -> Column:
    """A slice parameter, or null when it turns the filter off."""
    return F.when(c.isNull() | (c == "") | (c == "all"), F.lit(None).cast("string")).otherwise(c)


def report_name(timeframe: Column, region: Column, practice: Column) -> Column:
    """`<timeframe>_<region slug>_<practice slug>`; a missing, empty or 'all'
    slice value is 'all'."""
    return F.concat_ws("_", timeframe, slug(region), slug(practice))


def report_name_text(timeframe: str, region: str | None, practice: str | None) -> str:
    return f"{timeframe}_{slug_text(region)}_{slug_text(practice)}"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: whether the report can serve it, why not, and its name."""
    valid = F.coalesce(F.col("timeframe").isin(list(TIMEFRAMES)), F.lit(False))
    return requests.select(
        "request_id",
        valid.alias("valid"),
        F.when(~valid, F.lit("unknown timeframe")).alias("reason"),
        F.when(valid, report_name(F.col("timeframe"), F.col("region"), F.col("practice"))).alias("report_name"),
    )


def report_id(timeframe: Column, region: Column, practice: Column) -> Column:
    """What identifies a report: its timeframe and exactly what it filters by.

    Names can't, as they ignore case ('EMEA' and 'emea' share one) and may hold
    any character. The id is a digest, which is also safe as a folder name."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("all")) for c in (timeframe, _slice_value(region), _slice_value(practice))]
    return F.substring(F.sha2(F.concat_ws("/", *parts), 256), 1, 32)


def distinct_reports(requests: DataFrame) -> DataFrame:
    """The reports that `(timeframe, region, practice)` rows ask for, one row for
    each: `(report_id, report_name, timeframe, region, practice)`."""
    region, practice = _slice_value(F.col("region")), _slice_value(F.col("practice"))
    asked = requests.select("timeframe", region.alias("region"), practice.alias("practice")).distinct()
    columns = [F.col(c) for c in ("timeframe", "region", "practice")]
    return asked.select(report_id(*columns).alias("report_id"), report_name(*columns).alias("report_name"), *columns)


def specs_from_requests(requests: DataFrame) -> DataFrame:
    """The distinct reports of all valid requests."""
    return distinct_reports(requests.where(F.col("timeframe").isin(list(TIMEFRAMES))))


def single_spec(spark: SparkSession, timeframe: str, region: str | None, practice: str | None) -> DataFrame:
    periods.check_timeframe(timeframe)
    return distinct_reports(spark.createDataFrame([(timeframe, region, practice)], "timeframe string, region string, practice string"))


def report_bounds(anchor: DataFrame, specs: DataFrame) -> DataFrame:
    """Specs with their period bounds and slice filters (one row per report)."""
    return specs.crossJoin(F.broadcast(anchor)).select(
        *KEYS,
        F.col("region").alias("_region"),
        F.col("practice").alias("_practice"),
        *periods.bounds_for_timeframe_column(F.col("anchor_date"), F.col("timeframe")),
    )


def report_facts(engagements: DataFrame) -> DataFrame:
    """Clean rows reduced, in one pass, to what the report sections need:
    one row per (section, key, date, region, practice) with the row count
    `n`, fee sum, and days-to-close sum and count.

    Sections: `country`, `level`, `client_size`, `lead_partner` (by close
    date), `status` (active rows, no date), `kpi_close` (by close date and
    status class), `kpi_start` (by start date) and `cohort` (engagement id by
    close date, for the funnel and stage durations). Apart from `cohort`,
    the size is bounded by days x values x regions x practices, whatever the
    number of rows.
    """
    status, close = F.col("status"), F.col("close_date")
    status_class = (
        F.when(status == CLOSED, F.lit(CLOSED)).when(status == CANCELLED, F.lit(CANCELLED)).otherwise(F.lit("other"))
    )
    timed = (status == CLOSED) & F.col("start_date").isNotNull()
    days = F.when(timed, F.datediff(close, F.col("start_date"))).cast("bigint")
    no_fee = F.lit(None).cast(FEE_TYPE)
    no_days = F.lit(None).cast("bigint")
    active = close.isNull() & ~status.eqNullSafe(CLOSED)

    def fact(section, key, d, fee=no_fee, day=no_days, keep=F.lit(True)):
        return F.when(
            keep,
            F.struct(F.lit(section).alias("section"), key.cast("string").alias("key"), d.alias("d"), fee.alias("fee"), day.alias("days")),
        )

    facts = F.array(
        fact("country", F.col("country"), close, fee=F.col("fee_kEUR"), keep=close.isNotNull() & F.col("country").isNotNull()),
        fact("level", F.col("level"), close, keep=close.isNotNull() & F.col("level").isNotNull()),
        fact("client_size", F.col("client_size"), close, keep=close.isNotNull() & F.col("client_size").isNotNull()),
        fact("lead_partner", F.col("lead_partner"), close, keep=close.isNotNull() & F.col("lead_partner").isNotNull()),
        fact("status", status, F.lit(None).cast("date"), keep=active & status.isNotNull()),
        fact("kpi_close", status_class, close, fee=F.col("fee_kEUR"), day=days, keep=close.isNotNull()),
        fact("kpi_start", F.lit(None), F.col("start_date"), keep=F.col("start_date").isNotNull()),
        fact("cohort", F.col("engagement_id"), close, keep=close.isNotNull()),
    )
    return (
        engagements.select("region", "practice", F.explode(F.array_compact(facts)).alias("f"))
        .select("region", "practice", "f.*")
        .groupBy("section", "key", "d", "region", "practice")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("fee").alias("fee"),
            F.sum("days").alias("days_sum"),
            F.count("days").alias("days_n"),
        )
    )


def recent_rows(engagements: DataFrame, bounded: DataFrame) -> DataFrame:
    """Clean rows that can matter to some report: still active, or closed or
    started on or after the earliest previous-period start."""
    earliest = bounded.agg(F.min("prev_start").alias("_earliest"))
    e = F.col("_earliest")
    return (
        engagements.crossJoin(F.broadcast(earliest))
        .where(F.col("close_date").isNull() | (F.col("close_date") >= e) | (F.col("start_date") >= e))
        .drop("_earliest")
    )


def useful_rows(facts: DataFrame, bounded: DataFrame) -> DataFrame:
    """Facts any report can use: undated (active status) or dated on or
    after the earliest previous-period start of any report."""
    earliest = bounded.agg(F.min("prev_start").alias("_earliest"))
    return (
        facts.crossJoin(F.broadcast(earliest))
        .where(F.col("d").isNull() | (F.col("d") >= F.col("_earliest")))
        .drop("_earliest")
    )


def expand_to_reports(useful: DataFrame, bounded: DataFrame) -> DataFrame:
    """Rows copied once per report whose slice holds them.

    Only the slice patterns that some report uses are joined; finding them
    reads at most four boolean pairs from the spec table."""
    has_r, has_p = F.col("_region").isNotNull(), F.col("_practice").isNotNull()
    patterns = {(r["r"], r["p"]) for r in bounded.select(has_r.alias("r"), has_p.alias("p")).distinct().collect()}
    parts = []
    if (True, True) in patterns:
        both = bounded.where(has_r & has_p)
        parts.append(useful.join(both, (useful["region"] == both["_region"]) & (useful["practice"] == both["_practice"])))
    if (True, False) in patterns:
        only_r = bounded.where(has_r & ~has_p)
        parts.append(useful.join(only_r, useful["region"] == only_r["_region"]))
    if (False, True) in patterns:
        only_p = bounded.where(~has_r & has_p)
        parts.append(useful.join(only_p, useful["practice"] == only_p["_practice"]))
    if (False, False) in patterns:
        # At most one unsliced report per timeframe: a broadcast of <= 4 rows.
        parts.append(useful.crossJoin(F.broadcast(bounded.where(~has_r & ~has_p))))
    if not parts:
        return useful.join(bounded, F.lit(False)).drop("_region", "_practice")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_region", "_practice")


def period_sums(rows: DataFrame) -> DataFrame:
    """Facts of reports summed per section, key and period; the first day of a period
    stands for all its dates. `kpi_close` keeps the dates, for the revenue trend.
    Dates before both periods are left out."""
    d, cur, prev = F.col("d"), F.col("cur_start"), F.col("prev_start")
    day = F.when(F.col("section") == "kpi_close", d).when(d >= cur, cur).when(d >= prev, prev)
    return (
        rows.where(d.isNull() | (d >= prev))
        .groupBy(*KEYS, "cur_start", "prev_start", "section", "key", day.alias("d"))
        .agg(*[F.sum(c).alias(c) for c in ("n", "fee", "days_sum", "days_n")])
    )


def _part(rows: DataFrame, section: str, key_as: str, date_as: str = "close_date") -> DataFrame:
    return rows.where(F.col("section") == section).select(
        *KEYS,
        "cur_start",
        "prev_start",
        F.col("key").alias(key_as),
        F.col("d").alias(date_as),
        F.col("fee").alias("fee_kEUR"),
        "n",
        "days_sum",
        "days_n",
    )


def report_sections(ds: Dataset, specs: DataFrame) -> dict[str, DataFrame]:
    """Every section of every report in `specs`, keyed by report."""
    # Only rows some period can use are reduced to facts, once, and the facts
    # and their sums per report are written to the checkpoint folder
    # (shared storage, lineage cut) because every section reads them.
    # So are the bounds, which would otherwise be derived anew from all
    # engagements in every job that uses them.
    bounded = checkpointed(report_bounds(ds.anchor, specs), "report-bounds")
    facts = checkpointed(report_facts(recent_rows(ds.engagements, bounded)), "report-facts")
    useful, in_cohort = useful_rows(facts, bounded), F.col("section") == "cohort"
    rows = checkpointed(period_sums(expand_to_reports(useful.where(~in_cohort), bounded)), "report-rows")
    tf = F.col("timeframe")
    spec_keys = specs.select(*KEYS)

    cube = rows.where(F.col("section").isin("kpi_close", "kpi_start")).select(
        *KEYS,
        "cur_start",
        "prev_start",
        F.when(F.col("section") == "kpi_close", F.lit("close")).otherwise(F.lit("start")).alias("kind"),
        F.col("key").alias("status_class"),
        "d",
        "n",
        "fee",
        "days_sum",
        "days_n",
    )
    aggs = spec_keys.join(kpis.cube_kpi_aggregates(cube, KEYS), KEYS, "left")
    cards = kpis.kpi_cards(kpis.kpi_values(aggs, keep=KEYS), keep=KEYS, labels=True)
    up = F.col("delta") >= 0
    cards = cards.withColumn("direction", F.when(up, F.lit("up")).otherwise(F.lit("down"))).withColumn(
        "sentiment",
        F.when(F.col("delta") == 0, F.lit("neutral"))
        .when(up == F.col("positive_is_good"), F.lit("positive"))
        .otherwise(F.lit("negative")),
    )

    cohort_rows = _part(expand_to_reports(useful.where(in_cohort), bounded), "cohort", "engagement_id")
    ids = checkpointed(stages.cohort_ids(stages.cohort(cohort_rows), KEYS), "cohort-ids")
    # Facts only of engagements in some cohort, reduced before the join.
    cohort_ms = stages.cohort_milestones(ds.milestones, ids.select("engagement_id").distinct())
    milestone_facts = checkpointed(stages.milestone_facts(cohort_ms), "milestone-facts")
    cfacts = stages.cohort_facts(ids, milestone_facts)
    means = stages.funnel_stage_means(cfacts, KEYS)
    gaps = stages.stage_gaps(stages.milestone_pivot(cfacts, KEYS), KEYS)

    revenue = _part(rows, "kpi_close", "status_class")
    weekly = trends.revenue_trend_weekly(revenue.where(tf == "month"), KEYS).withColumnRenamed("week_end", "bucket")
    monthly = trends.revenue_trend_monthly(revenue.where(tf != "month"), KEYS).withColumnRenamed("month_start", "bucket")

    return {
        "kpis": cards,
        "revenue_by_country": breakdowns.revenue_by_country_geo(_part(rows, "country", "country"), tf, KEYS),
        "funnel": stages.funnel_conversion(means, KEYS),
        "status": breakdowns.status_breakdown(_part(rows, "status", "status"), KEYS, weight="n"),
        "revenue_trend": weekly.unionByName(monthly),
        "stage_durations": stages.stage_avg_duration(gaps, KEYS),
        "level": breakdowns.period_compare(_part(rows, "level", "level"), "level", LEVELS, tf, KEYS, weight="n"),
        "client_size": breakdowns.period_compare(
            _part(rows, "client_size", "client_size"), "client_size", CLIENT_SIZES, tf, KEYS, weight="n"
        ),
        "lead_partner": breakdowns.period_compare(
            _part(rows, "lead_partner", "lead_partner"), "lead_partner", None, tf, KEYS, weight="n"
        ),
    }


def _as_text(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType
    if isinstance(t, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def _is_number(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))


def to_long(df: DataFrame, section: str, item: str, key: str, keys=KEYS) -> DataFrame:
    """One row per (source row, source column): numbers in `value`, text,
    dates (yyyy-MM-dd) and flags in `label`."""
    cells = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        number = _is_number(f.dataType)
        cells.append(
            F.struct(
                F.lit(f.name).alias("metric"),
                (F.col(f.name).cast("double") if number else F.lit(None).cast("double")).alias("value"),
                (F.lit(None).cast("string") if number else _as_text(df, f.name)).alias("label"),
            )
        )
    return df.select(
        *keys,
        F.lit(section).alias("section"),
        _as_text(df, item).alias("item"),
        _as_text(df, key).alias("key"),
        F.inline(F.array(*cells)),
    )


def _trend_long(df: DataFrame) -> DataFrame:
    # The trend's date column is named after its bucket: week_end for the
    # weekly trend of monthly reports, month_start otherwise.
    metric = F.when(F.col("timeframe") == "month", F.lit("week_end")).otherwise(F.lit("month_start"))
    date_text = F.date_format("bucket", "yyyy-MM-dd")
    cells = F.array(
        F.struct(metric.alias("metric"), F.lit(None).cast("double").alias("value"), date_text.alias("label")),
        F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value"), F.lit(None).cast("string").alias("label")),
    )
    return df.select(*KEYS, F.lit("revenue_trend").alias("section"), date_text.alias("item"), date_text.alias("key"), F.inline(cells))


def bundle_long(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections of all reports as `(report_id, timeframe, section, item,
    key, metric, value, label)`."""
    parts = []
    for name, item, key in SECTIONS:
        df = sections[name]
        parts.append(_trend_long(df) if name == "revenue_trend" else to_long(df, name, item, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_bundle(spark: SparkSession, data_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """Every KPI and chart table of one report as one long table."""
    ds = load_dataset(spark, data_dir)
    spec = single_spec(spark, timeframe, region, practice)
    return bundle_long(report_sections(ds, spec)).drop(*KEYS)


def report_header(specs: DataFrame, report_date: dt.date) -> DataFrame:
    """Header row of each report: name, date, timeframe and slice labels."""
    return specs.select(
        "report_id",
        "report_name",
        F.lit(report_date).cast("date").alias("report_date"),
        F.date_format(F.lit(report_date).cast("date"), "MMMM dd, yyyy").alias("report_date_label"),
        "timeframe",
        F.coalesce("region", F.lit("All regions")).alias("region_label"),
        F.coalesce("practice", F.lit("All industries")).alias("practice_label"),
    )


def _export(ds: Dataset, specs: DataFrame, report_date: dt.date, out_dir: str, batch_id: str) -> str:
    """Compute and publish the reports of all specs. Returns the run folder."""
    return publish_reports(specs, bundle_long(report_sections(ds, specs)), report_date, out_dir, batch_id)


def publish_reports(specs: DataFrame, long: DataFrame, report_date: dt.date, out_dir: str, batch_id: str) -> str:
    """Write headers and sections (as `bundle_long` gives them) of all specs under
    one new run folder and publish one commit record per report. Returns the run
    folder."""
    run = f"{out_dir.rstrip('/')}/_runs/run={commits.new_run_id()}"
    report_header(specs, report_date).repartition("report_id").write.partitionBy("report_id").parquet(f"{run}/header")
    long = long.drop("timeframe")
    # One task per (report, section) writes that folder: one file each, not
    # one small file per task and folder.
    long.repartition("report_id", "section").write.partitionBy("report_id", "section").parquet(f"{run}/sections")
    records = specs.select(
        F.col("report_id").alias("item"),
        F.lit(batch_id).alias("batch_id"),
        F.concat(F.lit(f"{run}/sections/report_id="), F.col("report_id")).alias("path"),
        F.concat(F.lit(f"{run}/header/report_id="), F.col("report_id")).alias("detail"),
    )
    commits.publish(records, out_dir)
    return run


def _published(spark: SparkSession, out_dir: str, timeframe: str, region: str | None, practice: str | None):
    item = single_spec(spark, timeframe, region, practice).first()["report_id"]
    record = commits.latest(spark, out_dir).where(F.col("item") == item).first()
    if record is None:
        raise FileNotFoundError(f"no export of {report_name_text(timeframe, region, practice)} for these filters in {out_dir}")
    return record


def read_section(spark: SparkSession, out_dir: str, section: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """Rows of one section of a report's latest export; empty if it has none."""
    rows = spark.read.parquet(_published(spark, out_dir, timeframe, region, practice)["path"])
    return rows.where(F.col("section") == section).drop("section")


def read_header(spark: SparkSession, out_dir: str, timeframe="month", region=None, practice=None) -> DataFrame:
    """The header row of a report's latest export."""
    return spark.read.parquet(_published(spark, out_dir, timeframe, region, practice)["detail"])


def report_export(
    spark: SparkSession,
    data_dir: str,
    timeframe="month",
    region=None,
    practice=None,
    report_date: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one report; returns `(report_name, section, rows_written)` for
    the nine sections (0 for an empty section, which writes no table)."""
    from ..session import work_dir

    out_dir = out_dir or work_dir(spark, "reports")
    ds = load_dataset(spark, data_dir)
    spec = single_spec(spark, timeframe, region, practice)
    report_date = report_date or ds.anchor.first()["anchor_date"] or dt.date.today()
    run = _export(ds, spec, report_date, out_dir, commits.new_run_id())
    written = spark.read.parquet(f"{run}/sections").groupBy("section").agg(F.count(F.lit(1)).alias("rows_written"))
    name = report_name_text(timeframe, region, practice)
    frame = spark.createDataFrame([(name, s) for s in SECTION_NAMES], "report_name string, section string")
    return frame.join(written, "section", "left").select(
        "report_name", "section", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")
    )


def report_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..sources.exports import read_table

    return validate_requests(read_table(spark, data_dir, "report_requests"))


def batch_report_export(
    spark: SparkSession,
    data_dir: str,
    report_date: dt.date | None = None,
    out_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Serve all report requests: quarantine invalid ones, export each
    distinct report once in one pass, record the outcome per request.

    Every call is a new batch unless `batch_id` names an earlier one. Reports
    already published under that id are not exported again, so a stopped batch
    resumes where it stopped.
    """
    from ..session import work_dir
    from ..sources.exports import read_table

    out_dir = out_dir or work_dir(spark, "reports")
    batch_id = batch_id or commits.new_run_id()
    requests = read_table(spark, data_dir, "report_requests")
    checked = validate_requests(requests)
    published = commits.commits(spark, out_dir).where(F.col("batch_id") == batch_id)
    rejected = f"{out_dir.rstrip('/')}/_rejected"
    if not commits.commits(spark, rejected).where(F.col("batch_id") == batch_id).take(1):  # a resumed batch keeps its first
        quarantine = f"{rejected}/batch_id={batch_id}/attempt={commits.new_run_id()}"
        checked.where(~F.col("valid")).join(requests, "request_id").write.parquet(quarantine)
        commits.publish_one(spark, rejected, "requests", quarantine, batch_id)
    ds = load_dataset(spark, data_dir)
    done = published.select(F.col("item").alias("report_id"))
    todo = checkpointed(specs_from_requests(requests).join(done, "report_id", "left_anti"), "reports")
    report_date = report_date or ds.anchor.first()["anchor_date"] or dt.date.today()
    if todo.take(1):
        _export(ds, todo, report_date, out_dir, batch_id)
    return checked.select(
        "request_id",
        F.when(F.col("valid"), F.lit("written")).otherwise(F.lit("rejected")).alias("status"),
        "report_name",
    )
