"""Late settlements while payments and gateway settlements arrive: an alert for every purchase that isn't settled in time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.silver import PARSED_FEED_SQL, parse_feed, valid_rows
from ..sources import sinks
from .jobs import read_landing, run_batches, write_batch

#: Payments may be reported up to this many days late; other times are taken for mistakes.
MOST_DAYS_LATE = 20
#: A purchase is to be settled within this many days.
DAYS_TO_SETTLE = 4

_STATE = "transaction_id string, paid struct<paid_at: timestamp, minus_amount: decimal(18,2)>, settled_at timestamp, clock timestamp"


def payment_rows(feed: DataFrame) -> DataFrame:
    """State that each completed purchase of the feed adds to its transaction."""
    late = F.expr(f"INTERVAL {MOST_DAYS_LATE} DAYS")
    purchase = ((F.col("status") == "COMPLETED") & (F.col("transaction_type") == "PURCHASE")
                & F.col("transaction_ts").between(F.col("ingestion_timestamp") - late, F.col("ingestion_timestamp")))
    return valid_rows(parse_feed(feed)).where(purchase).select(
        "transaction_id", F.struct(F.col("transaction_ts").alias("paid_at"), (-F.col("amount")).cast("decimal(18,2)").alias("minus_amount")).alias("paid"),
        F.lit(None).cast("timestamp").alias("settled_at"), F.lit(None).cast("timestamp").alias("clock"))


def settlement_rows(settlements: DataFrame) -> DataFrame:
    """State that each settlement adds to its transaction."""
    return settlements.select(
        "transaction_id", F.lit(None).cast("struct<paid_at: timestamp, minus_amount: decimal(18,2)>").alias("paid"),
        F.when(F.col("settlement_status") == "SETTLED", F.col("settled_at")).alias("settled_at"), F.col("settled_at").alias("clock"))


def merge_states(states: DataFrame) -> DataFrame:
    """Per transaction: its earliest completed purchase, its first successful settlement and the latest settlement time of any kind.

    All three are minima or maxima, so neither the order of arrival nor repeated rows matter, and states of parts merge
    into the state of the whole. If the first settlement came too late, no other was in time; it is all that has to be
    remembered.
    """
    return states.groupBy("transaction_id").agg(
        F.min("paid").alias("paid"), F.min("settled_at").alias("settled_at"), F.max("clock").alias("clock"))


def overdue(states: DataFrame) -> DataFrame:
    """Purchases that were due before the latest settlement and not settled by then: LATE if settled since, else UNSETTLED."""
    now = states.agg(F.max("clock").alias("now"))
    due = F.col("paid.paid_at") + F.expr(f"INTERVAL {DAYS_TO_SETTLE} DAYS")
    return (states.where("paid IS NOT NULL").withColumn("due_at", due).crossJoin(F.broadcast(now))  # one row
            .where((F.col("due_at") < F.col("now")) & (F.col("settled_at").isNull() | (F.col("settled_at") > F.col("due_at"))))
            .select("transaction_id", (-F.col("paid.minus_amount")).cast("decimal(18,2)").alias("amount"), F.col("paid.paid_at").alias("paid_at"),
                    "due_at", "settled_at", F.when(F.col("settled_at").isNull(), "UNSETTLED").otherwise("LATE").alias("alert")))


def watch_settlements(spark: SparkSession, feed: str, feed_schema: StructType, settlements: str, settlement_schema: StructType,
                      folder: str, files_per_batch: int = 16) -> DataFrame:
    """Process what has arrived in both landing folders since the last run, raise new alerts and return all purchases overdue now.

    Each micro-batch writes the states of its own transactions under its number, which a repeated batch overwrites. The
    state of a transaction is what they merge into, however long ago they came, so a restart goes on where the last
    run ended. The table ``raised`` holds each transaction's first alert; later runs never raise it again.
    """
    parts, raised = os.path.join(folder, "parts"), os.path.join(folder, "raised")
    arrived = (payment_rows(read_landing(spark, feed, feed_schema, files_per_batch))
               .unionByName(settlement_rows(read_landing(spark, settlements, settlement_schema, files_per_batch))))
    run_batches(arrived, lambda batch, number: write_batch(merge_states(batch), parts, number), os.path.join(folder, "followed"))
    alerts = overdue(stored_states(spark, parts))
    sinks.insert_if_absent(spark, alerts, raised, "transaction_id")
    return alerts


def stored_states(spark: SparkSession, path: str) -> DataFrame:
    """The state of every transaction, merged from what the micro-batches have written."""
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], _STATE)
    return merge_states(spark.read.schema(_STATE).parquet(path))


OVERDUE_SETTLEMENTS_SQL = f"""WITH {PARSED_FEED_SQL},
p AS (
  SELECT transaction_id, arg_min(amount, (transaction_ts, -amount)) AS amount, min(transaction_ts) AS paid_at FROM parsed
  WHERE transaction_id IS NOT NULL AND amount >= 0 AND status = 'COMPLETED' AND transaction_type = 'PURCHASE'
    AND transaction_ts BETWEEN ingestion_timestamp - INTERVAL 20 DAY AND ingestion_timestamp GROUP BY transaction_id)
SELECT p.transaction_id, amount, paid_at, paid_at + INTERVAL 4 DAY AS due_at, min(s.settled_at) AS settled_at,
  CASE WHEN min(s.settled_at) IS NULL THEN 'UNSETTLED' ELSE 'LATE' END AS alert
FROM p LEFT JOIN settlements s ON s.transaction_id = p.transaction_id AND s.settlement_status = 'SETTLED'
WHERE paid_at + INTERVAL 4 DAY < (SELECT max(settled_at) FROM settlements)
GROUP BY ALL HAVING count(*) FILTER (WHERE s.settled_at <= paid_at + INTERVAL 4 DAY) = 0"""
