"""Gold tables over silver transactions: merchant performance, daily summary, customer lifetime value.

Each is one ``groupBy().agg()``; Spark aggregates partially inside every map task, so the
shuffle carries one row per group and task whatever the skew of merchants or customers.
Revenue counts COMPLETED amounts only and is summed as exact decimal, then returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import pct
from ..session import new_run_dir
from ..sources import sinks
from .silver import SILVER_SQL, load_silver


def completed_revenue(amount: str = "amount", status: str = "status") -> Column:
    """Sum of COMPLETED amounts, 0 when none."""
    return F.coalesce(F.sum(F.when(F.col(status) == "COMPLETED", F.col(amount))), F.lit(0))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def failure_rate(status: str = "status", total: Column | None = None) -> Column:
    """100 * FAILED rows / rows, rounded half-up to two places."""
    return pct(count_where(F.col(status) == "FAILED"), total if total is not None else F.count(F.lit(1)))


def merchant_performance(silver: DataFrame, daily: bool = True) -> DataFrame:
    """Revenue, row count and failure rate per merchant and day (or all-time with ``daily=False``)."""
    # merchant attributes come from the merchant dimension (one row per id), so grouping by them
    # gives the same groups and keeps the aggregation hash-based
    keys = ["merchant_id", "transaction_date"] if daily else ["merchant_id"]
    agg = silver.groupBy(*keys, "merchant_name", "category", "city").agg(
        completed_revenue().cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("txn_count"),
        failure_rate().alias("failure_rate_pct"),
    )
    report_date = F.col("transaction_date") if daily else F.lit(None).cast("date")
    return agg.select("merchant_id", report_date.alias("report_date"), "merchant_name", "category", "city",
                      "total_revenue", "txn_count", "failure_rate_pct")


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per transaction date: revenue, rows, distinct customers and merchants, failure rate."""
    return silver.groupBy(F.col("transaction_date").alias("report_date")).agg(
        completed_revenue().cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_txns"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        failure_rate().alias("failure_rate_pct"),
    )


def customer_ltv(silver: DataFrame) -> DataFrame:
    """Per customer: completed spend, rows, mean amount, first and last date, modal payment method."""
    return silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        completed_revenue().cast("double").alias("lifetime_value"),
        F.count(F.lit(1)).alias("txn_count"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
        F.mode("payment_method", deterministic=True).alias("preferred_payment_method"),
    )


def build_merchant_performance(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold table partitioned by report date and return it."""
    return sinks.stored(merchant_performance(load_silver(spark, root), daily=True), new_run_dir(spark, "merchant_performance"), "report_date")


def build_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold table partitioned by report date and return it."""
    return sinks.stored(daily_summary(load_silver(spark, root)), new_run_dir(spark, "daily_summary"), "report_date")


def build_customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return customer_ltv(load_silver(spark, root))


MERCHANT_PERFORMANCE_SQL = f"""WITH {SILVER_SQL}
SELECT merchant_id, transaction_date AS report_date, max(merchant_name) AS merchant_name,
       max(category) AS category, max(city) AS city,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DOUBLE) AS total_revenue,
       count(*) AS txn_count,
       round(100.0 * count(*) FILTER (WHERE status = 'FAILED') / count(*), 2) AS failure_rate_pct
FROM silver GROUP BY merchant_id, transaction_date"""

DAILY_SUMMARY_SQL = f"""WITH {SILVER_SQL}
SELECT transaction_date AS report_date,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DOUBLE) AS total_revenue,
       count(*) AS total_txns, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT merchant_id) AS unique_merchants,
       round(100.0 * count(*) FILTER (WHERE status = 'FAILED') / count(*), 2) AS failure_rate_pct
FROM silver GROUP BY transaction_date"""

CUSTOMER_LTV_SQL = f"""WITH {SILVER_SQL},
methods AS (
  SELECT customer_id, payment_method, count(*) AS n FROM silver
  WHERE customer_id IS NOT NULL AND payment_method IS NOT NULL GROUP BY 1, 2
),
modal AS (
  SELECT customer_id, payment_method FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method ASC) AS rn FROM methods
  ) WHERE rn = 1
)
SELECT s.customer_id,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DOUBLE) AS lifetime_value,
       count(*) AS txn_count, CAST(avg(amount) AS DOUBLE) AS avg_amount,
       min(transaction_date) AS first_txn_date, max(transaction_date) AS last_txn_date,
       any_value(m.payment_method) AS preferred_payment_method
FROM silver s LEFT JOIN modal m ON s.customer_id = m.customer_id
WHERE s.customer_id IS NOT NULL GROUP BY s.customer_id"""
