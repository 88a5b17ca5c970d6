"""Readers for the Parquet tables a data root holds, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text payload columns of the landed transaction feed, in file order.
FEED_PAYLOAD_COLUMNS = (
    "transaction_id", "merchant_id", "merchant_name", "customer_id", "amount", "currency", "txn_ts",
    "status", "transaction_type", "payment_method", "failure_reason", "device_id", "ip_address",
    "source_system",
)
# Load metadata stamped on every landed row.
FEED_LOAD_COLUMNS = ("ingestion_timestamp", "source_file", "pipeline_run_id")


def table_path(root: str, name: str) -> str:
    single = os.path.join(root, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in root else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data root; column pruning and filters push down into the scan.

    The tables hold UTC times, so the session clock is pinned to UTC before anything is parsed.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """One partition value of a partitioned dataset; the typed literal lets Spark prune folders."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).txn_raw``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
