"""Session settings and the shared work folder of jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time (broadcast when a side proves small, split skewed partitions) and sizes
# shuffle partitions from the data; decimals sum exactly; ANSI mode makes bad
# casts fail loudly, which is why the jobs use the try_ forms on purpose.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for a large cluster: start with about three shuffle
    partitions per core and let adaptive execution coalesce them towards
    256 MB, read files in 512 MB splits, and split partitions that are five
    times the median and above 512 MB in skewed joins."""
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "512m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    }


def local_session(cores: int = 8, app: str = "mandatelens", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    On a cluster it must be set to shared storage. Only a local-mode session
    that has none gets a fresh folder of its own, which is then registered as
    the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="mandatelens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Plain file-system path of a `file:` URI (other schemes unchanged)."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """`df` written as a parquet table in a new folder under the shared
    checkpoint folder and read back: the lineage is cut, a lost executor
    re-reads the files instead of recomputing, and the files give adaptive
    execution real sizes for its join choices."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
