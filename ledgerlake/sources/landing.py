"""Landed CSV files: bronze ingestion by date folder, and type inference for files of unknown schema.

Bronze keeps every landed value as text (an explicit all-string schema, never Spark's schema
inference), stamps provenance from the folder date and the file each row came from, and is
written partitioned by ingest date so re-ingesting a date replaces only that date.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.parse import trim_any
from . import sinks
from .tables import FEED_PAYLOAD_COLUMNS


def text_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_raw(spark: SparkSession, path: str, columns: Iterable[str] = FEED_PAYLOAD_COLUMNS) -> DataFrame:
    """Header CSV with every column read as text; empty values arrive as NULL."""
    cols = list(columns)
    df = (spark.read.schema(text_schema(cols)).option("header", True).option("mode", "PERMISSIVE")
          .option("enforceSchema", False).option("recursiveFileLookup", True).csv(path))
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols],
                     F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("ingestion_timestamp"))


def ingest_bronze(spark: SparkSession, landing_root: str, days: Iterable[dt.date], bronze_path: str | None = None,
                  on_missing: str = "skip", columns: Iterable[str] = FEED_PAYLOAD_COLUMNS, prefix: str = "") -> DataFrame:
    """Read the date folders ``landing_root/<prefix><yyyy-MM-dd>/`` of the requested days in one scan, with
    any folders in them, as bronze rows stamped with ingest_date (the folder's date), ingestion_timestamp
    (when the row's file was landed), pipeline_run_id (run-yyyyMMdd) and source_file.

    A day without a folder is skipped or raises (``on_missing`` = skip / raise). With
    ``bronze_path`` the rows are written partitioned by ingest_date (dynamic overwrite), so
    re-ingesting a day replaces only that day.
    """
    cols = list(columns)
    wanted = sorted(set(days))
    pattern = os.path.join(landing_root, "{" + ",".join(prefix + d.isoformat() for d in wanted) + "}")
    try:
        rows = read_csv_raw(spark, pattern, cols) if wanted else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = None
    if rows is None:
        if on_missing == "raise" and wanted:
            raise FileNotFoundError(f"no landed folder for {wanted[0]}")
        schema = text_schema(cols).add("ingest_date", "date").add("ingestion_timestamp", "timestamp") \
            .add("pipeline_run_id", "string").add("source_file", "string")
        return spark.createDataFrame([], schema)
    folder = re.escape(os.path.basename(landing_root.rstrip("/")))
    day = F.to_date(F.regexp_extract("source_file", f"/{folder}/{re.escape(prefix)}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/", 1))
    bronze = rows.select(
        *cols, day.alias("ingest_date"), "ingestion_timestamp",
        F.concat(F.lit("run-"), F.date_format(day, "yyyyMMdd")).alias("pipeline_run_id"), "source_file")
    if on_missing == "raise":
        present = {r[0] for r in bronze.select("ingest_date").distinct().collect()}
        missing = [d for d in wanted if d not in present]
        if missing:
            raise FileNotFoundError(f"no landed folder for {missing[0]}")
    if bronze_path is not None:
        sinks.write_partitioned(bronze, bronze_path, "ingest_date")
        bronze = sinks.read_or_empty(spark, bronze_path, bronze).where(F.col("ingest_date").isin(wanted))
    return bronze


# Inferred types, most specific first; a column takes the first type all its values fit.
_TYPE_TESTS = (
    ("BOOLEAN", lambda v: F.lower(v).isin("true", "false")),
    ("BIGINT", lambda v: v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull()),
    ("DOUBLE", lambda v: v.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")),
    ("TIMESTAMP", lambda v: v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
     & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()),
    ("DATE", lambda v: v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()),
)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Per column of a text frame: the narrowest type all its non-empty trimmed values fit, and how
    many such values there are. One pass in long form (column_name, value)."""
    cols = df.columns
    long = df.unpivot([], cols, "column_name", "value").withColumn("value", trim_any("value")) \
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
    value = F.col("value")
    counts = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_empty_count"),
        *[F.count_if(test(value)).alias(f"_{name}") for name, test in _TYPE_TESTS])
    inferred = F.lit("STRING")
    for name, _ in reversed(_TYPE_TESTS):
        inferred = F.when((F.col("non_empty_count") > 0) & (F.col(f"_{name}") == F.col("non_empty_count")),
                          F.lit(name)).otherwise(inferred)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts.select("column_name", inferred.alias("inferred_type"), "non_empty_count"),
                      "column_name", "left").select(
        "column_name", F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type"),
        F.coalesce("non_empty_count", F.lit(0)).cast("long").alias("non_empty_count"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV of unknown schema, cast to the inferred type of each column."""
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    types = {r["column_name"]: r["inferred_type"] for r in infer_column_types(text).collect()}
    return text.select(*[trim_any(c).try_cast(types[c].lower()).alias(c) if types[c] != "STRING" else F.col(c)
                         for c in text.columns])
