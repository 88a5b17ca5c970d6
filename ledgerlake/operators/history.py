"""Versioned dimensions: keep every state of a master table with the period in which it held.

A history is stored partitioned by the end of each version's period. Current versions have no end and
share one partition, so applying a snapshot rewrites the current versions and the partition of the
snapshot's date, and never touches what ended earlier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import sinks
from .dedup import keep_first


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions: the key, the tracked columns, valid_from, valid_to (null while current) and is_current."""
    return spark.read.parquet(path).withColumn("is_current", F.col("valid_to").isNull())


def next_versions(before: DataFrame, snapshot: DataFrame, date: dt.date, key: str, tracked: Sequence[str]) -> DataFrame:
    """Current versions (key, tracked columns, valid_from) brought up to a snapshot, with valid_to.

    A version whose row is gone or has other tracked values ends at ``date``; a new or changed row starts one.
    Nulls equal nulls. Rows without a key are left out, and of several with one key the first by the tracked
    columns counts.
    """
    values = F.struct(*tracked)
    new = keep_first(snapshot.where(F.col(key).isNotNull()).select(key, *tracked), [key], [])
    both = (before.select(key, values.alias("_old"), "valid_from")
            .join(new.select(key, values.alias("_new")), key, "full_outer"))
    same = F.col("_old").eqNullSafe(F.col("_new"))
    ended = F.when(F.col("_old").isNotNull(), F.struct(
        F.col("_old").alias("values"), "valid_from", F.when(~same, F.lit(date)).alias("valid_to")))
    started = F.when(F.col("_new").isNotNull() & ~same, F.struct(
        F.col("_new").alias("values"), F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    return (both.select(key, F.explode(F.array(ended, started)).alias("version")).where("version IS NOT NULL")
            .select(key, "version.values.*", "version.valid_from", "version.valid_to"))


def apply_snapshot(spark: SparkSession, snapshot: DataFrame, date: dt.date, path: str, key: str,
                   tracked: Sequence[str]) -> None:
    """Bring the history at ``path`` up to a snapshot of the master table taken on ``date``.

    Snapshots are applied in date order. Applying the latest again changes nothing; a corrected one
    of the same date replaces it. An earlier date than the latest change is refused.
    """
    if not sinks.exists(spark, path):
        nothing = snapshot.select(key, *tracked, F.lit(None).cast("date").alias("valid_from")).limit(0)
        sinks.write_partitioned(next_versions(nothing, snapshot, date, key, tracked), path, "valid_to")
        return
    stored = spark.read.parquet(path)
    latest = stored.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and latest > date:
        raise ValueError(f"the history already reaches {latest}, so the snapshot of {date} comes too late")
    # What held just before this date, whether or not the snapshot was applied already.
    before = stored.where((F.col("valid_to").isNull() | (F.col("valid_to") == F.lit(date))) & (F.col("valid_from") < F.lit(date)))
    versions = next_versions(before, snapshot, date, key, tracked)
    sinks.replace_partitions(spark, versions.select(*stored.columns), path, "valid_to", [None, date])
