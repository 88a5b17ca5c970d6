"""Customer erasure: profiles go, and transactions lose what points to the person while the ledger keeps every row.

Tables are stored in partitions, and only those with rows of the customers are rewritten. A request that was
carried out finds no rows any more, so repeating it changes neither the tables nor the log.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import clean_text
from ..sources import sinks

ERASED = "ERASED"
#: What points to a person in a transaction.
IDENTIFYING = ("customer_id", "device_id", "ip_address")
#: Partition columns of the stored tables.
FEED_BY, PROFILES_BY = "load_date", "registration_month"


def store_customer_data(profiles: DataFrame, feed: DataFrame, folder: str) -> None:
    """Store customer profiles and the transaction feed so that erasing can find and replace their partitions."""
    sinks.write_partitioned(profiles.withColumn(PROFILES_BY, F.date_format("registration_date", "yyyy-MM")),
                            os.path.join(folder, "cust_profiles"), PROFILES_BY)
    sinks.write_partitioned(feed.withColumn(FEED_BY, F.to_date("ingestion_timestamp")), os.path.join(folder, "txn_raw"), FEED_BY)


def _rewrite(spark: SparkSession, path: str, by: str, customers: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
    """Apply ``change`` to the partitions of a table that hold rows of the customers; returns the number of such rows.

    ``change`` gets rows with ``_asked``: whether their customer asked for erasure.
    """
    if not sinks.exists(spark, path):
        return 0
    stored = spark.read.parquet(path)
    asked = customers.select(clean_text("customer_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    marked = stored.join(asked, clean_text("customer_id") == F.col("_id"), "left").withColumn("_asked", F.col("_id").isNotNull())
    held = marked.where("_asked").groupBy(by).count().collect()
    if not held:
        return 0
    touched = [row[by] for row in held]
    within = F.col(by).isin([value for value in touched if value is not None])
    scope = marked.where(within | F.col(by).isNull() if None in touched else within)
    sinks.replace_partitions(spark, change(scope).select(*stored.columns), path, by, touched)
    return sum(row["count"] for row in held)


def erase_customers(spark: SparkSession, customers: DataFrame, folder: str) -> DataFrame:
    """Erase customers (customer_id) from the data stored under ``folder`` and return the erasure log.

    Ids match after trimming. Profiles are removed; in transactions the identifying columns become ERASED.
    The log has a row for each table and run that changed rows, and nothing about whose they were.
    """
    def anonymous(rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: F.when(F.col("_asked"), F.lit(ERASED)).otherwise(F.col(c)) for c in IDENTIFYING})

    # The feed goes first: if a run breaks off, the profiles still tell who asked.
    changed = [("txn_raw", _rewrite(spark, os.path.join(folder, "txn_raw"), FEED_BY, customers, anonymous)),
               ("cust_profiles", _rewrite(spark, os.path.join(folder, "cust_profiles"), PROFILES_BY, customers,
                                          lambda rows: rows.where("NOT _asked")))]
    log = os.path.join(folder, "erasure_log")
    entries = spark.createDataFrame([row for row in changed if row[1]], "table_name string, rows_changed bigint")
    sinks.append_rows(entries.withColumn("erased_at", F.current_timestamp()), log)
    return spark.read.parquet(log)
