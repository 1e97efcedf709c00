"""The start-up job: typed raw tables, quality findings, clean tables, anchor.

`Dataset` bundles lazy DataFrames; building one runs nothing. Quality rules
are evaluated on the raw typed rows, then every engagement id with a
status-mismatch row is dropped from both tables (valid rows sharing the id
included, orphan milestones kept), and the anchor is taken from the clean
engagements before any slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import periods, quality, spelling
from ..sources import exports


@dataclass(frozen=True)
class Dataset:
    raw_engagements: DataFrame
    raw_milestones: DataFrame
    findings: DataFrame
    flagged: DataFrame
    engagements: DataFrame
    milestones: DataFrame
    anchor: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.engagements.sparkSession

    def bounds(self, timeframe: str) -> DataFrame:
        return periods.timeframe_bounds(self.anchor, timeframe)


def build_dataset(
    typed_engagements: DataFrame,
    typed_milestones: DataFrame,
    rules: list[quality.QualityRule] | None = None,
) -> Dataset:
    rules = rules or quality.default_rules()
    findings = quality.quality_findings(typed_engagements, rules)
    flagged = quality.flagged_ids(typed_engagements, rules)
    clean_eng = quality.exclude_ids(typed_engagements, flagged)
    clean_ms = quality.exclude_ids(typed_milestones, flagged)
    return Dataset(
        raw_engagements=typed_engagements,
        raw_milestones=typed_milestones,
        findings=findings,
        flagged=flagged,
        engagements=clean_eng,
        milestones=clean_ms,
        anchor=periods.anchor_date(clean_eng),
    )


def load_dataset(spark: SparkSession, data_dir: str, strict_dates: bool = False) -> Dataset:
    """Dataset over the parquet exports `engagements` and `milestones` of a
    folder, or over the published output of the start-up job when `data_dir`
    holds one (typed tables: no re-typing, and date filters apply to real
    date columns)."""
    if not strict_dates and _startup_paths(spark, data_dir):
        return read_startup(spark, data_dir)
    return load_exports(spark, data_dir, strict_dates)


def load_exports(spark: SparkSession, data_dir: str, strict_dates: bool = False) -> Dataset:
    """Dataset over the exports of a folder, whatever else it holds."""
    eng = exports.type_engagements(exports.read_table(spark, data_dir, "engagements"), strict_dates=strict_dates)
    ms = exports.type_milestones(exports.read_table(spark, data_dir, "milestones"), strict_dates=strict_dates)
    return build_dataset(eng, ms)


STARTUP_TABLES = ("raw_engagements", "raw_milestones", "engagements", "milestones", "quality_findings", "anchor")


def write_startup(ds: Dataset, out_dir: str, run_id: str | None = None) -> str:
    """Write clean engagements and milestones, the findings and the anchor
    under a new run folder, then publish them as the current start-up
    output. An earlier run's files are left in place and stop being current
    as soon as the new commit records are appended."""
    from ..sources import commits

    run = f"{out_dir.rstrip('/')}/startup/run={run_id or commits.new_run_id()}"
    ds.raw_engagements.write.parquet(f"{run}/raw_engagements")
    ds.raw_milestones.write.parquet(f"{run}/raw_milestones")
    ds.engagements.write.parquet(f"{run}/engagements")
    ds.milestones.write.parquet(f"{run}/milestones")
    ds.findings.write.parquet(f"{run}/quality_findings")
    ds.anchor.coalesce(1).write.parquet(f"{run}/anchor")
    spark = ds.spark
    records = spark.createDataFrame(
        [(f"startup/{t}", None, f"{run}/{t}", None) for t in STARTUP_TABLES],
        "item string, batch_id string, path string, detail string",
    )
    commits.publish(records, out_dir)
    return run


def _startup_paths(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """The current path of each published start-up table. Other jobs may have
    commit records in the same folder; they don't count."""
    from ..sources import commits

    items = [f"startup/{t}" for t in STARTUP_TABLES]
    return {r["item"]: r["path"] for r in commits.latest(spark, out_dir).where(F.col("item").isin(items)).collect()}


def read_startup(spark: SparkSession, out_dir: str) -> Dataset:
    """The current published start-up output as a Dataset of stored tables,
    for jobs that should not re-derive the clean tables from the exports."""
    latest = _startup_paths(spark, out_dir)
    missing = [t for t in STARTUP_TABLES if f"startup/{t}" not in latest]
    if missing:
        raise FileNotFoundError(f"no published start-up output in {out_dir} (missing {missing})")
    read = {t: spark.read.parquet(latest[f"startup/{t}"]) for t in STARTUP_TABLES}
    return Dataset(
        raw_engagements=read["raw_engagements"],
        raw_milestones=read["raw_milestones"],
        findings=read["quality_findings"],
        flagged=read["quality_findings"].where(F.col("rule") == "status_mismatch").select("engagement_id").distinct(),
        engagements=read["engagements"],
        milestones=read["milestones"],
        anchor=read["anchor"],
    )


def startup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the start-up job on the exports of `data_dir` and return the
    published clean engagements."""
    from ..session import work_dir

    out_dir = out_dir or work_dir(spark, "startup")
    write_startup(load_exports(spark, data_dir), out_dir)
    return read_startup(spark, out_dir).engagements


def harmonised_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both exports to `out_dir`, which must not hold them yet, with one spelling
    per value, and return every text with its new spelling.

    All jobs can read `out_dir` in place of `data_dir`.
    """
    from ..session import checkpointed, work_dir

    out_dir = (out_dir or work_dir(spark, "harmonised")).rstrip("/")
    engagements = exports.type_engagements(exports.read_table(spark, data_dir, "engagements"))
    milestones = exports.type_milestones(exports.read_table(spark, data_dir, "milestones"))
    tables = [("engagements", engagements, spelling.ENGAGEMENT_NAMES), ("milestones", milestones, spelling.MILESTONE_NAMES)]
    found = checkpointed(spelling.spellings(*tables[0][1:]).union(spelling.spellings(*tables[1][1:])), "spellings")
    for name, typed, columns in tables:
        spelling.respelled(typed, found, columns).write.parquet(f"{out_dir}/{name}.parquet")
    return found
