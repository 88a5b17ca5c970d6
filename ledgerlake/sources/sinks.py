"""Writers: partition replacement, upserts by key, high-water-mark incremental loads, appends.

Parquet has no MERGE, so an upsert stages the merged rows of the partitions it touches in the
shared folder first (a written table also cuts the lineage), then replaces exactly those
partitions with dynamic overwrite. Partitions an updated key has moved out of are rewritten
too, empty if nothing is left in them. One writer per table is assumed; the replacement is
not atomic across partitions.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..operators.dedup import keep_first
from ..session import new_run_dir

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset is at ``path``; a folder without any file is none."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The dataset at ``path``, or no rows with the schema of ``like`` if nothing was written there."""
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], like.schema)


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "overwrite") -> None:
    """Write partitioned by ``by``, replacing only the partition values present.

    The rebalance hint groups rows by partition value so each value gets few files, and lets
    adaptive execution split a value holding a large share of the rows over several tasks. A new
    table is written in place; only an existing one needs its partitions to be moved in.
    """
    overwrite = "dynamic" if exists(df.sparkSession, path) else "static"
    (df.hint("rebalance", by).write.mode(mode).option("partitionOverwriteMode", overwrite)
       .partitionBy(by).parquet(path))


def write_partitioned_by(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write partitioned by several columns, replacing only the partition combinations present."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def saved_table(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to a new folder and read it from there, so that it is computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_folder(path: str, by: str, value) -> str:
    text = HIVE_NULL if value is None else (value.isoformat() if isinstance(value, dt.date) else str(value))
    return os.path.join(path, f"{by}={text}")


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, by: str, touched: Sequence) -> None:
    """Make the partitions in ``touched`` hold exactly ``rows`` (which must lie in them).

    ``rows`` is staged to the shared folder before the target is overwritten, because it is
    usually derived from the target itself.
    """
    staging = new_run_dir(spark, "staging")
    rows.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    write_partitioned(staged, path, by)
    present = {r[0] for r in staged.select(by).distinct().collect()}
    data_cols = [c for c in staged.columns if c != by]
    for value in touched:
        if value not in present:
            staged.select(*data_cols).limit(0).write.mode("overwrite").parquet(_partition_folder(path, by, value))


def stored(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write partitioned by ``by`` and return the table under ``path``, also when it is empty."""
    write_partitioned(df, path, by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _holding(target: DataFrame, keys: DataFrame, key: str, search: Column | None) -> DataFrame:
    """Stored rows with one of the keys. The keys' range is a literal filter that Parquet statistics answer."""
    lowest, highest = keys.agg(F.min(key), F.max(key)).first()
    within = F.lit(False) if lowest is None else F.col(key).between(F.lit(lowest), F.lit(highest))
    return target.where(within if search is None else within & search).join(keys, key, "left_semi")


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str, by: str,
           search: Column | None = None, replaced: DataFrame | None = None) -> None:
    """Insert or replace rows by ``key``: the batch row wins. ``batch`` holds one row per key.

    ``replaced`` lists the keys whose stored rows go, if these are more than the batch has: the newest
    version of a record may no longer qualify for the table.

    Only partitions holding a batch key (before or after) are rewritten. Finding where the batch
    keys live reads the key and partition columns of the target, and only of row groups whose keys reach
    into the batch's range. ``search`` (a condition on the partition column) narrows that scan further
    when the caller knows how far back updates can reach.
    """
    if not exists(spark, path):
        write_partitioned(batch, path, by)
        return
    target = spark.read.parquet(path)
    batch = batch.select(*target.columns)
    keys = batch.select(key) if replaced is None else replaced.select(key)
    moved = _holding(target, keys, key, search).select(by)
    touched = sorted({r[0] for r in batch.select(by).union(moved).distinct().collect()},
                     key=lambda v: (v is None, v))
    scope = target.where(F.col(by).isin([v for v in touched if v is not None])
                         | (F.col(by).isNull() if None in touched else F.lit(False)))
    merged = scope.join(keys, key, "left_anti").unionByName(batch)
    replace_partitions(spark, merged, path, by, touched)


def merge_latest(spark: SparkSession, batch: DataFrame, path: str, key: str, by: str,
                 order: Sequence[Column], search: Column | None = None) -> list:
    """Merge rows into a partitioned table keeping, per key, the first row by ``order`` among the
    stored row and the batch rows; replays and out-of-order batches give the same table.

    ``search`` narrows where stored keys are looked for, as in ``upsert``. Returns the partition
    values rewritten.
    """
    if not exists(spark, path):
        first = keep_first(batch, [key], list(order))
        write_partitioned(first, path, by)
        return sorted({r[0] for r in first.select(by).distinct().collect()}, key=lambda v: (v is None, v))
    target = spark.read.parquet(path)
    batch = batch.select(*target.columns)
    keys = batch.select(key).distinct()
    moved = _holding(target, keys, key, search).select(by)
    touched = sorted({r[0] for r in batch.select(by).union(moved).distinct().collect()},
                     key=lambda v: (v is None, v))
    scope = target.where(F.col(by).isin([v for v in touched if v is not None])
                         | (F.col(by).isNull() if None in touched else F.lit(False)))
    merged = keep_first(scope.unionByName(batch), [key], list(order))
    replace_partitions(spark, merged, path, by, touched)
    return touched


def high_water_mark(spark: SparkSession, path: str, loaded_at: str):
    """Largest load time already in the target; None for a missing or empty target."""
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(loaded_at)).first()[0]


def incremental_load(spark: SparkSession, source: DataFrame, path: str, key: str, loaded_at: str, by: str,
                     tie_break: Sequence[Column] = (), up_to=None) -> int:
    """Load source rows strictly newer than the target's high-water mark and upsert them by key.

    Within the new rows the latest per key wins (``tie_break`` orders equal load times).
    ``up_to`` optionally caps the load times taken by this run. Returns the rows upserted; a run
    with nothing new writes nothing.
    """
    mark = high_water_mark(spark, path, loaded_at)
    new = source if mark is None else source.where(F.col(loaded_at) > F.lit(mark))
    if up_to is not None:
        new = new.where(F.col(loaded_at) <= F.lit(up_to))
    batch = keep_first(new, [key], [F.col(loaded_at).desc_nulls_last(), *tie_break])
    staging = new_run_dir(spark, "batch")
    batch.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    count = staged.count()
    if count:
        upsert(spark, staged, path, key, by)
    return count


def insert_if_absent(spark: SparkSession, batch: DataFrame, path: str, key: str, by: str | None = None) -> None:
    """Append only batch rows whose key the target lacks; existing rows always win."""
    if exists(spark, path):
        batch = batch.join(spark.read.parquet(path).select(key), key, "left_anti")
    writer = batch.write.mode("append")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, defaults: dict | None = None) -> None:
    """Append a batch, filling NULLs of the given columns with their defaults."""
    if defaults:
        df = df.fillna(defaults)
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV export, replacing whatever the folder held. Values keep their outer white space."""
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Save a small run record (a dict of plain values) as one JSON document."""
    spark.createDataFrame([(json.dumps(record, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, folder: str | None = None) -> DataFrame:
    """Publish a result under ``name``: a view (lazy) or a table (written Parquet, read back)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if folder is None:
        raise ValueError("a table needs a folder")
    df.write.mode("overwrite").parquet(folder)
    table = spark.read.parquet(folder)
    table.createOrReplaceTempView(name)
    return table
