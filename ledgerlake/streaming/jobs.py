"""Structured Streaming jobs over landed files.

All three jobs read a folder of arriving Parquet files with ``readStream`` (each file is taken
once; the checkpoint records which), and handle each micro-batch with ``foreachBatch`` so a
batch can be written to more than one sink and deduplicated in order. Every write is keyed by
the micro-batch id or merged by key, so a replayed batch (after a failure or restart) rewrites
its own output instead of adding to it.

* ``quality_ingest``: row-local critical rules route every row to a clean or a quarantine sink.
* ``first_arrival_dedup``: the first arrival of each key survives; later copies within the
  allowed delay are dropped. Keys kept by earlier batches live in a state table partitioned by
  the kept date, so each batch reads only the days its delay can reach.
* ``latest_state``: the newest snapshot per key is merged into a persisted table; the result
  does not depend on how the stream was cut into batches.

``dedup_within_watermark`` is the purely declarative variant for sources that deliver each
key's copies in event-time order across micro-batches.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.parse import is_blank, trim_any
from ..operators.dedup import keep_first
from ..operators.expectations import Rule, quarantine
from ..sources import sinks

# Row-local rules applied to arriving feed files; all critical.
STREAM_SUITE = (
    Rule("S1", "not_null", "transaction_id", "CRITICAL"),
    Rule("S2", "between", "amount", "CRITICAL", {"min": 0, "max": 1000000}),
    Rule("S3", "in_set", "currency", "CRITICAL", {"values": ["INR", "USD", "EUR"]}),
)


def read_landing(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 16) -> DataFrame:
    """Stream of rows from Parquet files arriving in ``folder`` (patterns name several), oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hand every micro-batch that is due to ``handler(batch, batch_id)``.

    Streams switch adaptive execution off, which would cut a batch of any size into as many pieces as there are
    shuffle partitions, and write a file for each piece and partition of a table. These streams hold no state of
    their own, so it is switched on again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handler(batch, batch_id)

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch under its number, replacing what an earlier attempt of it left."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def route_rows(batch: DataFrame, suite: Sequence[Rule] = STREAM_SUITE) -> DataFrame:
    """Every row with its route (CLEAN / QUARANTINE) and the failed rules as type:column."""
    flagged = quarantine(batch, suite)
    return (flagged.withColumn("route", F.when(F.col("_quarantined"), "QUARANTINE").otherwise("CLEAN"))
            .withColumnRenamed("_quarantine_reason", "reasons").drop("_quarantined"))


def quality_ingest(spark: SparkSession, landing: str, schema: StructType, clean_path: str, quarantine_path: str,
                   checkpoint: str, columns: Sequence[str], suite: Sequence[Rule] = STREAM_SUITE,
                   files_per_batch: int = 16) -> None:
    """Check each arriving file once and write its rows to the clean or the quarantine sink."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_rows(batch.select(*columns), suite).persist()
        try:
            write_batch(routed.where(F.col("route") == "CLEAN"), clean_path, batch_id)
            write_batch(routed.where(F.col("route") == "QUARANTINE"), quarantine_path, batch_id)
        finally:
            routed.unpersist()

    run_batches(read_landing(spark, landing, schema, files_per_batch), handle, checkpoint)


def first_arrival_dedup(spark: SparkSession, landing: str, schema: StructType, out_path: str, state_path: str,
                        checkpoint: str, key: str, event_time: str, delay: dt.timedelta,
                        files_per_batch: int = 16) -> None:
    """Keep the first arrival (earliest ``event_time``) of each trimmed ``key``; drop later arrivals
    within ``delay`` of the kept one, across micro-batches and restarts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(~is_blank(key)).withColumn(key, trim_any(key))
        seconds = int(delay.total_seconds())
        horizon = rows.agg(F.date_format(F.timestamp_seconds(F.unix_seconds(F.min(event_time)) - seconds),
                                         "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        if horizon is None:
            return
        survivors = keep_first(rows, [key], [F.col(event_time).asc_nulls_last()])
        if sinks.exists(spark, state_path):
            seen = (spark.read.parquet(state_path)
                    .where((F.col("kept_date") >= F.lit(horizon[:10]).cast("date")) & (F.col("batch_id") < batch_id))
                    .where(F.col("kept_at") >= F.lit(horizon).cast("timestamp")).select(key))
            survivors = survivors.join(seen, key, "left_anti")
        write_batch(survivors, out_path, batch_id)
        # Equal times leave the choice of the kept row open, so the state is taken from the rows that were written.
        kept = os.path.join(out_path, f"batch_id={batch_id}")
        if sinks.exists(spark, kept):
            state = spark.read.parquet(kept).select(key, F.col(event_time).alias("kept_at"), F.to_date(event_time).alias("kept_date"),
                                                    F.lit(batch_id).alias("batch_id"))
            (state.hint("rebalance", "kept_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("kept_date", "batch_id").parquet(state_path))

    run_batches(read_landing(spark, landing, schema, files_per_batch), handle, checkpoint)


def latest_state(spark: SparkSession, landing: str, schema: StructType, table_path: str, checkpoint: str,
                 key: str, order: Sequence[Column], partition_by: str, partition_expr: Column,
                 files_per_batch: int = 16) -> None:
    """Merge the newest snapshot of each key (first by ``order``) into the table at ``table_path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(key).isNotNull()).withColumn(partition_by, partition_expr)
        newest = keep_first(rows, [key], list(order))
        sinks.merge_latest(spark, newest, table_path, key, partition_by, list(order))

    run_batches(read_landing(spark, landing, schema, files_per_batch), handle, checkpoint)


def dedup_within_watermark(stream: DataFrame, key: str, event_time: str, delay: str) -> DataFrame:
    """Declarative streaming dedup: drop repeats of ``key`` seen within ``delay`` of the first copy.

    The first copy *processed* wins, so use it when each micro-batch holds one event time per key
    (for example one landed load per batch); state older than the watermark is evicted.
    """
    return (stream.withColumn(event_time, F.col(event_time).cast("timestamp"))
            .withWatermark(event_time, delay).dropDuplicatesWithinWatermark([key]))


def sink_folders(root: str) -> dict[str, str]:
    """Standard layout of a streaming job's folders under one root."""
    return {name: os.path.join(root, name) for name in ("clean", "quarantine", "out", "state", "table", "checkpoint")}
