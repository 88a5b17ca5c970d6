"""Payment failures while the feed arrives: failure rate per payment method and hour, with alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.parse import pct
from ..plans.silver import PARSED_FEED_SQL, parse_feed, valid_rows
from ..sources import sinks
from .jobs import read_landing, run_batches, write_batch

#: Rows may report events that are up to this old; older ones are left out.
MOST_DAYS_LATE = 20
#: An hour raises an alert from so many attempts on, if more than this share of them failed.
MIN_ATTEMPTS, ALERT_PCT = 10, 30


def attempts(feed: DataFrame, most_days_late: int = MOST_DAYS_LATE) -> DataFrame:
    """Valid payments with a plausible event time: payment_method, transaction_ts and whether it failed.

    Rows dated after their load or too long before it are left out one by one, so a wrong date never makes other
    rows late.
    """
    late = F.expr(f"INTERVAL {most_days_late} DAYS")
    in_time = F.col("transaction_ts").between(F.col("ingestion_timestamp") - late, F.col("ingestion_timestamp"))
    return valid_rows(parse_feed(feed)).where(in_time).select(
        "payment_method", "transaction_ts", F.coalesce(F.col("status") == "FAILED", F.lit(False)).alias("is_failed"))


def hourly_failures(rows: DataFrame) -> DataFrame:
    """Attempts and failures per payment method and hour."""
    return (rows.groupBy("payment_method", F.window("transaction_ts", "1 hour").alias("hour"))
            .agg(F.count("*").alias("attempts"), F.count_if("is_failed").alias("failed"))
            .select("payment_method", F.col("hour.start").alias("window_start"), "attempts", "failed"))


def with_alerts(hours: DataFrame, min_attempts: int = MIN_ATTEMPTS, alert_pct: float = ALERT_PCT) -> DataFrame:
    """Add the failure rate and whether the hour raises an alert."""
    return (hours.withColumn("failure_rate_pct", pct(F.col("failed"), F.col("attempts")))
            .withColumn("alert", (F.col("attempts") >= min_attempts) & (F.col("failed") * 100 > F.col("attempts") * alert_pct)))


def monitor_failures(spark: SparkSession, landing: str, schema: StructType, folder: str, files_per_batch: int = 16) -> DataFrame:
    """Process the files that have arrived in ``landing`` since the last run, and return all hours so far.

    Each micro-batch writes the counts of its own rows under its number, which a repeated batch overwrites. An hour's
    state is the sum of them, so hours never close, and a restart goes on counting where the last run ended.
    """
    counts = os.path.join(folder, "counts")
    run_batches(read_landing(spark, landing, schema, files_per_batch),
                lambda batch, number: write_batch(hourly_failures(attempts(batch)), counts, number), os.path.join(folder, "counted"))
    return with_alerts(stored_hours(spark, counts))


def stored_hours(spark: SparkSession, path: str) -> DataFrame:
    """The counts of every hour, summed over the micro-batches that the stream has written."""
    schema = "payment_method string, window_start timestamp, attempts bigint, failed bigint"
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(path).groupBy("payment_method", "window_start")
            .agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed")))


HOURLY_FAILURES_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT payment_method, date_trunc('hour', transaction_ts) AS window_start, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  round(100.0 * count(*) FILTER (WHERE status = 'FAILED') / count(*), 2)::DOUBLE AS failure_rate_pct,
  count(*) >= 10 AND 100 * count(*) FILTER (WHERE status = 'FAILED') > 30 * count(*) AS alert
FROM parsed WHERE transaction_id IS NOT NULL AND amount >= 0
  AND transaction_ts BETWEEN ingestion_timestamp - INTERVAL 20 DAY AND ingestion_timestamp
GROUP BY ALL"""
