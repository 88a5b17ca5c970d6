"""Nightly medallion load: landed feed → bronze → silver → gold, with a run record per load.

A load is every feed row sharing a ``pipeline_run_id``. ``run_loads`` processes any set of
loads in one pass (one night, or a backfill of many nights — both give the same tables):

* bronze: every landed row with provenance, partitioned by ingest date and run id, so a
  re-run replaces exactly its own load;
* a load whose reject share exceeds the threshold is HALTED and writes nothing past bronze;
* silver: the valid rows of the other loads are merged by transaction id into the
  transaction-date partitions they touch (newest load wins), including partitions a
  re-dated id has left;
* gold: merchant performance and the daily summary are recomputed for the touched dates only,
  customer lifetime value for the touched customers only (the table is bucketed by customer);
* the run record (per-load counts and status, the run's stage counts: input, after filter, after
  dedup, output, and its times) is saved as JSON.

Re-running any load leaves every table as it was.

Command line::

    python -m ledgerlake.plans.medallion --input FEED --merchants DIM --output ROOT [--run-date D]
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import pct
from ..sources import sinks
from ..sources.tables import read_table
from ..session import apply_job_conf, build_session, new_run_dir
from .gold import customer_ltv, daily_summary, merchant_performance
from .silver import SILVER_COLUMNS, enrich, parse_feed, valid_rows

RECORD_COLUMNS = ("pipeline_run_id", "ingest_date", "rows_in", "rows_rejected", "rows_repeated", "rows_loaded",
                  "reject_pct", "run_status")


def silver_order():
    return [F.col("ingestion_timestamp").desc_nulls_last(), F.col("amount").desc_nulls_last(),
            F.col("transaction_ts").desc_nulls_last(), F.col("status").desc_nulls_last()]


def load_stats(feed: DataFrame, max_reject_pct: float = 20.0) -> DataFrame:
    """Per load: rows in, rejected (no id, or a NULL, unparsable or negative amount), repeated and
    loaded ids, reject share and status."""
    parsed = parse_feed(feed)
    valid = (F.col("transaction_id").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") >= 0))
    per = parsed.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~valid).alias("rows_rejected"),
        F.count_if(valid).alias("_valid"),
        F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("rows_loaded"),
        F.to_date(F.min("ingestion_timestamp")).alias("ingest_date"),
        F.min("ingestion_timestamp").alias("_first_load"))
    return per.select(
        "pipeline_run_id", "ingest_date", "rows_in", "rows_rejected",
        (F.col("_valid") - F.col("rows_loaded")).alias("rows_repeated"), "rows_loaded",
        pct(F.col("rows_rejected"), F.col("rows_in")).alias("reject_pct"),
        F.when(pct(F.col("rows_rejected"), F.col("rows_in")) > max_reject_pct, "HALTED").otherwise("SUCCESS")
        .alias("run_status"), "_first_load")


def bronze_rows(feed: DataFrame, stats: DataFrame) -> DataFrame:
    """Landed rows with their load's ingest date (provenance columns kept). ``stats`` has one row
    per load of the run (a few per night, a few thousand for a multi-year backfill), so it is
    broadcast."""
    return feed.join(F.broadcast(stats.select("pipeline_run_id", "ingest_date")), "pipeline_run_id")


def run_loads(spark: SparkSession, feed: DataFrame, merchants: DataFrame, out_root: str,
              run_ids=None, max_reject_pct: float = 20.0) -> DataFrame:
    """Process the given loads (all loads of ``feed`` when ``run_ids`` is None); return their records."""
    started = dt.datetime.now(dt.timezone.utc)
    if run_ids is not None:
        feed = feed.where(F.col("pipeline_run_id").isin(list(run_ids)))
    stats = load_stats(feed, max_reject_pct).persist()
    try:
        sinks.write_partitioned_by(bronze_rows(feed, stats), os.path.join(out_root, "bronze"),
                                   ["ingest_date", "pipeline_run_id"])
        ok = stats.where(F.col("run_status") == "SUCCESS").select("pipeline_run_id")
        admitted = feed.join(F.broadcast(ok), "pipeline_run_id", "left_semi")
        rows = valid_rows(parse_feed(admitted))
        silver_batch = enrich(rows, merchants).select(*SILVER_COLUMNS)
        silver_path = os.path.join(out_root, "silver")
        customers = None
        if ok.limit(1).count():
            customers = touched_customers(spark, silver_batch, silver_path)
            touched = sinks.merge_latest(spark, silver_batch, silver_path, "transaction_id", "transaction_date",
                                         silver_order())
        else:
            touched = []
        counts = {}
        if touched:
            refresh_gold(spark, silver_path, out_root, touched, customers)
            admitted_stats = stats.where(F.col("run_status") == "SUCCESS").agg(
                F.sum("rows_in").alias("rows"), F.sum(F.col("rows_in") - F.col("rows_rejected")).alias("valid")).first()
            counts = {"input": admitted_stats["rows"], "after_filter": admitted_stats["valid"],
                      "after_dedup": silver_batch.select("transaction_id").distinct().count(),
                      "output_touched_dates": _rows_in_dates(spark, silver_path, touched)}
        records = stats.select(*RECORD_COLUMNS).orderBy("ingest_date", "pipeline_run_id")
        finished = dt.datetime.now(dt.timezone.utc)
        record = {"started_at": started.isoformat(), "finished_at": finished.isoformat(),
                  "touched_dates": [str(d) for d in touched], "stage_counts": counts,
                  "loads": [r.asDict() for r in records.collect()]}
        sinks.write_json_record(spark, record, os.path.join(out_root, "runs", f"run_{started:%Y%m%dT%H%M%S%f}"))
        return records
    finally:
        stats.unpersist()


def _rows_in_dates(spark: SparkSession, path: str, touched) -> int:
    dates = [d for d in touched if d is not None]
    silver = spark.read.parquet(path)
    return silver.where(F.col("transaction_date").isin(dates)
                        | (F.col("transaction_date").isNull() if None in touched else F.lit(False))).count()


# Hash buckets of the customer lifetime-value table; a load rewrites only buckets it touches.
LTV_BUCKETS = 64


def touched_customers(spark: SparkSession, batch: DataFrame, silver_path: str) -> DataFrame:
    """Customers whose lifetime value a batch can change: those of its rows and those of the stored
    rows it replaces. Staged in the shared folder, because silver is rewritten next."""
    ids = batch.select("customer_id")
    if sinks.exists(spark, silver_path):
        replaced = (spark.read.parquet(silver_path).join(batch.select("transaction_id"), "transaction_id", "left_semi")
                    .select("customer_id"))
        ids = ids.unionByName(replaced)
    staging = new_run_dir(spark, "touched_customers")
    ids.where(F.col("customer_id").isNotNull()).distinct().write.parquet(staging)
    return spark.read.parquet(staging)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(LTV_BUCKETS)).cast("int")


def refresh_ltv(spark: SparkSession, silver: DataFrame, customers: DataFrame, path: str) -> None:
    """Recompute lifetime value for the touched customers only and replace their buckets.

    The recompute reads silver rows of those customers (a semi-join), and a customer left with no
    rows drops out of the table.
    """
    fresh = customer_ltv(silver.join(customers, "customer_id", "left_semi")).withColumn("bucket", _bucket())
    if not sinks.exists(spark, path):
        sinks.write_partitioned(fresh, path, "bucket")
        return
    buckets = sorted(r[0] for r in customers.select(_bucket().alias("b")).distinct().collect())
    stored = spark.read.parquet(path)
    kept = stored.where(F.col("bucket").isin(buckets)).join(customers, "customer_id", "left_anti")
    sinks.replace_partitions(spark, kept.unionByName(fresh.select(*stored.columns)), path, "bucket", buckets)


def refresh_gold(spark: SparkSession, silver_path: str, out_root: str, touched, customers: DataFrame | None) -> None:
    """Rewrite the gold partitions of the touched dates and the touched customers' lifetime values."""
    silver = spark.read.parquet(silver_path)
    dates = [d for d in touched if d is not None]
    scope = silver.where(F.col("transaction_date").isin(dates)
                         | (F.col("transaction_date").isNull() if None in touched else F.lit(False)))
    sinks.replace_partitions(spark, merchant_performance(scope, daily=True),
                             os.path.join(out_root, "gold", "merchant_performance"), "report_date", touched)
    sinks.replace_partitions(spark, daily_summary(scope), os.path.join(out_root, "gold", "daily_summary"),
                             "report_date", touched)
    if customers is not None:
        refresh_ltv(spark, silver, customers, os.path.join(out_root, "gold", "customer_ltv"))


def build_daily_medallion_load(spark: SparkSession, root: str) -> DataFrame:
    """Run every load of the feed into a fresh output root and return the run records."""
    out_root = new_run_dir(spark, "medallion")
    records = run_loads(spark, read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim"), out_root)
    return records


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run nightly loads from a landed feed into bronze, silver and gold.")
    parser.add_argument("--input", required=True, help="landed feed (Parquet)")
    parser.add_argument("--merchants", required=True, help="merchant dimension (Parquet)")
    parser.add_argument("--output", required=True, help="output root for bronze, silver, gold and run records")
    parser.add_argument("--run-date", help="process only the loads first ingested on this date (yyyy-MM-dd)")
    parser.add_argument("--max-reject-pct", type=float, default=20.0)
    args = parser.parse_args(argv)
    spark = build_session()
    apply_job_conf(spark)
    feed = spark.read.parquet(args.input)
    run_ids = None
    if args.run_date:
        day = dt.date.fromisoformat(args.run_date)
        firsts = feed.groupBy("pipeline_run_id").agg(F.to_date(F.min("ingestion_timestamp")).alias("d"))
        run_ids = [r[0] for r in firsts.where(F.col("d") == F.lit(day)).select("pipeline_run_id").collect()]
    records = run_loads(spark, feed, spark.read.parquet(args.merchants), args.output, run_ids, args.max_reject_pct)
    records.show(truncate=False)


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

DAILY_MEDALLION_LOAD_SQL = """
WITH p AS (
  SELECT pipeline_run_id, ingestion_timestamp,
    nullif(regexp_replace(transaction_id, '^\\s+|\\s+$', '', 'g'), '') AS tid,
    TRY_CAST(replace(nullif(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), ''), ',', '') AS DECIMAL(18,2)) AS a
  FROM txn_raw),
s AS (SELECT pipeline_run_id, CAST(min(ingestion_timestamp) AS DATE) AS ingest_date, count(*) AS rows_in,
        count(*) FILTER (WHERE NOT (tid IS NOT NULL AND a IS NOT NULL AND a >= 0)) AS rows_rejected,
        count(*) FILTER (WHERE tid IS NOT NULL AND a IS NOT NULL AND a >= 0)
          - count(DISTINCT tid) FILTER (WHERE tid IS NOT NULL AND a IS NOT NULL AND a >= 0) AS rows_repeated,
        count(DISTINCT tid) FILTER (WHERE tid IS NOT NULL AND a IS NOT NULL AND a >= 0) AS rows_loaded
      FROM p GROUP BY 1)
SELECT pipeline_run_id, ingest_date, rows_in, rows_rejected, rows_repeated, rows_loaded,
  round(100.0 * rows_rejected / rows_in, 2) AS reject_pct,
  CASE WHEN round(100.0 * rows_rejected / rows_in, 2) > 20 THEN 'HALTED' ELSE 'SUCCESS' END AS run_status
FROM s"""


if __name__ == "__main__":
    main()
