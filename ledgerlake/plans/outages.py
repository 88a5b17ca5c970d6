"""Merchant outages: stretches in which a merchant's payments kept failing without one success."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .silver import SILVER_SQL, load_silver

AS_OF = dt.date(2026, 6, 30)
MIN_FAILURES = 3


def merchant_outages(silver: DataFrame, as_of: dt.date = AS_OF, min_failures: int = MIN_FAILURES) -> DataFrame:
    """One row per unbroken run of at least ``min_failures`` failed payments of a merchant.

    All failures between two successes have the same number of successes before them, so that number names
    the run. It is counted within each merchant's hours and then over the hours, so no task has to order all
    rows of a large merchant. Only completed and failed rows with a merchant and a time count.
    """
    rows = (silver.where(F.col("merchant_id").isNotNull() & (F.col("transaction_date") <= F.lit(as_of))
                         & F.col("status").isin("COMPLETED", "FAILED"))
            .select("merchant_id", "transaction_id", "transaction_ts", "customer_id", "amount",
                    (F.col("status") == "COMPLETED").alias("ok"), F.date_trunc("hour", "transaction_ts").alias("hour")))
    hours = rows.groupBy("merchant_id", "hour").agg(F.count_if("ok").alias("n_ok"))
    earlier_hours = Window.partitionBy("merchant_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("merchant_id", "hour", F.coalesce(F.sum("n_ok").over(earlier_hours), F.lit(0)).alias("before"))
    earlier_rows = (Window.partitionBy("merchant_id", "hour").orderBy("transaction_ts", "transaction_id")
                    .rowsBetween(Window.unboundedPreceding, -1))
    runs = (rows.withColumn("in_hour", F.coalesce(F.count_if("ok").over(earlier_rows), F.lit(0)))
            .join(hours, ["merchant_id", "hour"]).withColumn("run", F.col("before") + F.col("in_hour")))
    failed = ~F.col("ok")
    first = F.min(F.when(failed, F.struct("transaction_ts", "transaction_id")))
    return (runs.groupBy("merchant_id", "run").agg(
                first.alias("first"), F.max(F.when(failed, F.col("transaction_ts"))).alias("last_failure_at"),
                F.max(F.when(F.col("ok"), F.col("transaction_ts"))).alias("recovered_at"),
                F.count_if(failed).alias("failed_txns"),
                F.count_distinct(F.when(failed, F.col("customer_id"))).alias("affected_customers"),
                F.sum(F.when(failed, F.col("amount"))).cast("decimal(28,2)").alias("failed_amount"))
            .where(F.col("failed_txns") >= min_failures)
            .select("merchant_id", F.col("first.transaction_id").alias("first_transaction_id"),
                    F.col("first.transaction_ts").alias("started_at"), "last_failure_at", "recovered_at", "failed_txns",
                    "affected_customers", "failed_amount"))


def build_merchant_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages of all merchants in the feed."""
    return merchant_outages(load_silver(spark, root))


MERCHANT_OUTAGES_SQL = f"""WITH {SILVER_SQL},
r AS (
  SELECT *, count(*) FILTER (WHERE status = 'COMPLETED') OVER w AS run
  FROM silver WHERE merchant_id IS NOT NULL AND transaction_date <= DATE '2026-06-30' AND status IN ('COMPLETED', 'FAILED')
  WINDOW w AS (PARTITION BY merchant_id ORDER BY transaction_ts, transaction_id ROWS UNBOUNDED PRECEDING)),
ok AS (SELECT merchant_id, run, transaction_ts FROM r WHERE status = 'COMPLETED')
SELECT f.merchant_id, arg_min(transaction_id, (f.transaction_ts, transaction_id)) AS first_transaction_id,
  min(f.transaction_ts) AS started_at, max(f.transaction_ts) AS last_failure_at, any_value(ok.transaction_ts) AS recovered_at,
  count(*) AS failed_txns, count(DISTINCT customer_id) AS affected_customers, sum(amount)::DECIMAL(28,2) AS failed_amount
FROM r f LEFT JOIN ok ON ok.merchant_id = f.merchant_id AND ok.run = f.run + 1
WHERE f.status = 'FAILED' GROUP BY f.merchant_id, f.run HAVING count(*) >= 3"""
