"""Restate published days: find the days whose figures late or resent transactions changed, and rebuild those only.

A day's figures are published two days after it, from what was loaded until then. Later loads may add rows
to the day, take rows from it or change them. Both states of every transaction come from one pass: a load
decides what is published from its own date until the next load that brings the same transaction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from .gold import daily_summary, merchant_performance
from .silver import (DEDUP_COLUMNS, PARSED_FEED_SQL, SILVER_COLUMNS, enrich, newest_first, parse_feed, valid_rows)

#: A day is published at midnight, this many days after it began.
PUBLISHED_AFTER_DAYS = 2


def transaction_states(raw: DataFrame, published_after_days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """Silver rows (before enrichment) that were published or are final for their own day, with flags for both.

    At most one row per transaction and load date can be either, so a transaction that was resent
    very often is cut down before its loads are put in order.
    """
    valid = valid_rows(parse_feed(raw)).select(*DEDUP_COLUMNS).withColumn("_load_date", F.to_date("ingestion_timestamp"))
    loads = keep_first(valid, ["transaction_id", "_load_date"], newest_first())
    next_load = F.lead("_load_date").over(Window.partitionBy("transaction_id").orderBy("_load_date"))
    last_date = F.date_add("transaction_date", published_after_days - 1)
    published = (F.col("_load_date") <= last_date) & (F.col("_next").isNull() | (F.col("_next") > last_date))
    return (loads.withColumn("_next", next_load)
            .withColumn("is_published", F.coalesce(published, F.lit(False))).withColumn("is_final", F.col("_next").isNull())
            .where("is_published OR is_final").drop("_load_date", "_next"))


def restated_days(states: DataFrame) -> DataFrame:
    """Days on which published and final rows differ: counts of added, removed and changed rows, and both revenues.

    A row that was only loaded again with the same content doesn't restate its day.
    """
    compared = F.struct(*[c for c in DEDUP_COLUMNS if c != "ingestion_timestamp"])
    sides = (states.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date", "transaction_id")
             .agg(F.max(F.when(F.col("is_published"), compared)).alias("old"),
                  F.max(F.when(F.col("is_final"), compared)).alias("new")))
    old, new = F.col("old"), F.col("new")

    def revenue(side: str):
        completed = F.when(F.col(f"{side}.status") == "COMPLETED", F.col(f"{side}.amount"))
        return F.coalesce(F.sum(completed), F.lit(0)).cast("decimal(28,2)")

    return (sides.groupBy(F.col("transaction_date").alias("report_date")).agg(
                F.count_if(old.isNull()).alias("rows_added"), F.count_if(new.isNull()).alias("rows_removed"),
                F.count_if(F.coalesce(old != new, F.lit(False))).alias("rows_changed"),
                revenue("old").alias("published_revenue"), revenue("new").alias("restated_revenue"))
            .where("rows_added > 0 OR rows_removed > 0 OR rows_changed > 0"))


GOLD = {"merchant_performance": merchant_performance, "daily_summary": daily_summary}


def publish(states: DataFrame, merchants: DataFrame, folder: str) -> None:
    """Store the gold tables as they were published, one partition per day."""
    silver = enrich(states.where("is_published").drop("is_published", "is_final"), merchants).select(*SILVER_COLUMNS)
    for name, build in GOLD.items():
        sinks.write_partitioned(build(silver), os.path.join(folder, name), "report_date")


def restate(spark: SparkSession, raw: DataFrame, merchants: DataFrame, folder: str) -> DataFrame:
    """Bring the published gold tables under ``folder`` up to date and return the restated days.

    Final silver is stored there by transaction date. The restated days of both gold tables are rebuilt from
    it, reading their partitions only; all other days stay as they are.
    """
    report_path, silver_path = os.path.join(folder, "restated_days"), os.path.join(folder, "silver")
    states = transaction_states(raw)
    report = restated_days(states)
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.schema(report.schema).parquet(report_path)
    final = states.where("is_final").drop("is_published", "is_final")
    silver = sinks.stored(enrich(final, merchants).select(*SILVER_COLUMNS), silver_path, "transaction_date")
    days = sorted(row.report_date for row in report.select("report_date").collect())
    if days:
        changed = silver.where(F.col("transaction_date").isin(days))
        for name, build in GOLD.items():
            sinks.replace_partitions(spark, build(changed), os.path.join(folder, name), "report_date", days)
    return report


def build_restate_published_days(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gold tables day by day as their loads allowed, then restate the days that changed since."""
    raw, merchants = read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim")
    folder = new_run_dir(spark, "restatement")
    publish(transaction_states(raw), merchants, folder)
    return restate(spark, raw, merchants, folder)


RESTATED_DAYS_SQL = f"""WITH {PARSED_FEED_SQL},
valid AS (
  SELECT transaction_id, amount, status, transaction_type, payment_method, currency, merchant_id, customer_id, transaction_ts,
         CAST(transaction_ts AS DATE) AS transaction_date, ingestion_timestamp
  FROM parsed WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND amount >= 0),
days AS (SELECT DISTINCT transaction_date AS d FROM valid WHERE transaction_date IS NOT NULL),
candidates AS (
  SELECT d, 'old' AS side, valid.* FROM days JOIN valid ON ingestion_timestamp < CAST(d + 2 AS TIMESTAMP)
    AND transaction_id IN (SELECT transaction_id FROM valid v WHERE v.transaction_date = d)
  UNION ALL SELECT NULL, 'new', valid.* FROM valid),
kept AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY side, d, transaction_id ORDER BY ingestion_timestamp DESC, amount DESC,
    transaction_ts DESC NULLS LAST, status DESC NULLS LAST, transaction_type NULLS FIRST, payment_method NULLS FIRST,
    currency NULLS FIRST, merchant_id NULLS FIRST, customer_id NULLS FIRST) = 1),
o AS (SELECT * FROM kept WHERE side = 'old' AND transaction_date = d),
n AS (SELECT * FROM kept WHERE side = 'new' AND transaction_date IS NOT NULL),
pairs AS (
  SELECT coalesce(o.transaction_date, n.transaction_date) AS report_date, o.transaction_id AS old_id, n.transaction_id AS new_id,
    (o.amount, o.status, o.transaction_type, o.payment_method, o.currency, o.merchant_id, o.customer_id, o.transaction_ts)
      IS DISTINCT FROM
    (n.amount, n.status, n.transaction_type, n.payment_method, n.currency, n.merchant_id, n.customer_id, n.transaction_ts) AS differs,
    CASE WHEN o.status = 'COMPLETED' THEN o.amount END AS old_revenue, CASE WHEN n.status = 'COMPLETED' THEN n.amount END AS new_revenue
  FROM o FULL JOIN n ON o.transaction_id = n.transaction_id AND o.transaction_date = n.transaction_date)
SELECT report_date, count(*) FILTER (WHERE old_id IS NULL) AS rows_added, count(*) FILTER (WHERE new_id IS NULL) AS rows_removed,
  count(*) FILTER (WHERE old_id IS NOT NULL AND new_id IS NOT NULL AND differs) AS rows_changed,
  coalesce(sum(old_revenue), 0)::DECIMAL(28,2) AS published_revenue, coalesce(sum(new_revenue), 0)::DECIMAL(28,2) AS restated_revenue
FROM pairs GROUP BY report_date HAVING rows_added > 0 OR rows_removed > 0 OR rows_changed > 0"""
