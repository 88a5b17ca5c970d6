"""Spark session defaults and the shared working folder used by jobs that persist data."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC clock, adaptive execution with skew handling,
# dynamic partition overwrite so re-running a date replaces only that date.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict:
    """Partition sizing for a job reading ``input_bytes`` on ``cores`` executor cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each so a task's input fits in
    executor memory; the shuffle starts with enough partitions for the input (never fewer than
    twice the cores) and adaptive execution coalesces small ones and splits skewed ones.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the settings results depend on (time zone, overwrite mode) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    A cluster names it; jobs never invent a machine-local folder there. Only a local-mode
    session without the setting gets a fresh private folder, which is then registered as
    the session's checkpoint folder so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if configured.startswith("file:"):
            configured = "/" + configured[len("file:"):].lstrip("/")
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder, for one run of ``job``."""
    return os.path.join(shared_dir(spark), job, f"run-{uuid.uuid4().hex[:12]}")


def table_dir(spark: SparkSession, root: str, table: str) -> str:
    """The folder of a table that all runs over the data under ``root`` share, under the shared folder."""
    dataset = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tables", dataset, table)
