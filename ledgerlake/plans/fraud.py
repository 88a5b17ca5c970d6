"""Fraud alerts: transactions that stand out from the same customer's earlier behaviour."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .silver import SILVER_SQL, load_silver

AS_OF = dt.date(2026, 6, 30)
BURST_ROWS, BURST_MINUTES = 5, 60
FAILURES, FAILURE_HOURS = 3, 24
#: An amount is high from this many earlier transactions on, if it is more than this many times their mean.
EARLIER_ROWS, TIMES_MEAN = 5, 5

_MINUTE = 60_000_000


def _with_history(rows: DataFrame) -> DataFrame:
    """Rows with counts over the last hour and day, and count and sum of all earlier amounts of the customer.

    The short spans reach back one day at most, so each row also stands in the next day's group. Longer history
    comes from daily totals. No task has to order all rows of a very active customer.
    """
    day = F.col("transaction_date")
    totals = rows.groupBy("customer_id", "transaction_date").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    earlier_days = Window.partitionBy("customer_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("customer_id", "transaction_date", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("n_before"),
                           F.coalesce(F.sum("total").over(earlier_days), F.lit(0)).cast("decimal(28,2)").alias("total_before"))
    grouped = rows.withColumn("day", F.explode(F.array(day, F.date_add(day, 1)))).withColumn("at", F.unix_micros("transaction_ts"))
    own = F.col("day") == day
    in_time = Window.partitionBy("customer_id", "day").orderBy("at")
    earlier = in_time.rangeBetween(Window.unboundedPreceding, -1)
    return (grouped
            .withColumn("recent", F.count("*").over(in_time.rangeBetween(-BURST_MINUTES * _MINUTE, 0)))
            .withColumn("failures", F.count_if(F.col("status") == "FAILED").over(in_time.rangeBetween(-FAILURE_HOURS * 60 * _MINUTE, 0)))
            .withColumn("n_today", F.count_if(own).over(earlier))
            .withColumn("total_today", F.coalesce(F.sum(F.when(own, F.col("amount"))).over(earlier), F.lit(0)).cast("decimal(28,2)"))
            .where(own).join(before, ["customer_id", "transaction_date"])
            .withColumn("n_earlier", F.col("n_before") + F.coalesce("n_today", F.lit(0)))
            .withColumn("total_earlier", (F.col("total_before") + F.col("total_today")).cast("decimal(28,2)")))


def _signals() -> Column:
    high = (F.col("n_earlier") >= EARLIER_ROWS) & (F.col("amount") * F.col("n_earlier") > F.col("total_earlier") * TIMES_MEAN)
    return F.array_compact(F.array(
        F.when(F.col("recent") >= BURST_ROWS, F.lit("BURST")),
        F.when((F.col("status") == "COMPLETED") & (F.col("failures") >= FAILURES), F.lit("AFTER_FAILURES")),
        F.when(high, F.lit("HIGH_AMOUNT"))))


def fraud_alerts(silver: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per suspicious transaction up to ``as_of``, with its signals and a severity.

    BURST: many transactions within an hour. AFTER_FAILURES: a success after several failures within a day.
    HIGH_AMOUNT: far above the customer's mean so far. Only rows up to a transaction's own time count, so later
    ones never change an alert. Rows without a customer or a time are left out.
    """
    rows = (silver.where(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull() & (F.col("transaction_date") <= F.lit(as_of)))
            .select("transaction_id", "customer_id", "transaction_ts", "transaction_date", "amount", "status"))
    found = _with_history(rows).withColumn("signals", _signals()).where(F.size("signals") > 0)
    severity = F.element_at(F.array(F.lit("MEDIUM"), F.lit("HIGH"), F.lit("CRITICAL")), F.size("signals"))
    return found.select("transaction_id", "customer_id", "transaction_ts", "amount", "signals", severity.alias("severity"))


def blocking_impact(alerts: DataFrame) -> DataFrame:
    """Per severity, the flagged transactions and the customers that blocking them would hit."""
    return alerts.groupBy("severity").agg(F.count("*").alias("transactions"), F.count_distinct("customer_id").alias("customers"))


def build_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Store the alerts of all customers with a summary of what blocking them would hit, and return the alerts."""
    folder = new_run_dir(spark, "fraud_alerts")
    alerts = fraud_alerts(load_silver(spark, root))
    alerts.write.parquet(os.path.join(folder, "alerts"))
    stored = spark.read.schema(alerts.schema).parquet(os.path.join(folder, "alerts"))
    blocking_impact(stored).write.parquet(os.path.join(folder, "blocking_impact"))
    return stored


FRAUD_ALERTS_SQL = f"""WITH {SILVER_SQL},
r AS (
  SELECT *, count(*) OVER (w RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW) AS recent,
    count(*) FILTER (WHERE status = 'FAILED') OVER (w RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS failures,
    count(*) OVER (w RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS n, sum(amount) OVER (w RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS total
  FROM silver WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL AND transaction_date <= DATE '2026-06-30'
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_ts)),
s AS (
  SELECT *, list_filter([CASE WHEN recent >= 5 THEN 'BURST' END, CASE WHEN status = 'COMPLETED' AND failures >= 3 THEN 'AFTER_FAILURES' END,
    CASE WHEN n >= 5 AND amount * n > 5 * total THEN 'HIGH_AMOUNT' END], lambda x: x IS NOT NULL) AS signals
  FROM r)
SELECT transaction_id, customer_id, transaction_ts, amount, signals, ['MEDIUM', 'HIGH', 'CRITICAL'][len(signals)] AS severity
FROM s WHERE len(signals) > 0"""
