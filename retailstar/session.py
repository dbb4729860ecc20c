"""Spark session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact decimal and date semantics (ANSI), UTC
# for timestamp-to-date conversions, adaptive execution so shuffle partitions
# coalesce, skewed join partitions split and small runtime sides broadcast.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def shuffle_partitions_for(shuffled_bytes: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partitions so that each holds about ``target_bytes``.

    Set ``spark.sql.shuffle.partitions`` from the largest shuffle a job does
    (the deduplicated sale columns for most reports); adaptive execution then
    coalesces small partitions towards the advisory size and splits skewed
    ones, so erring high is cheap while erring low spills.
    """
    return max(1, -(-shuffled_bytes // target_bytes))


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "retailstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:  # else the one that spark-submit names
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and commit markers below it. It is
    read from the session, never invented, because a machine-local folder
    would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
