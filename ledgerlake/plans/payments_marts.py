"""Payments warehouse models: staging views, incremental transaction fact, daily GMV, thirty-day
merchant tiers, merchant and customer dimensions and the daily revenue trend.

Models are plain DataFrame functions; ``build_payments_models`` publishes them in dependency
order as views, written tables or an incrementally maintained fact.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import sha256_hex
from ..functions.parse import mean_half_up, pct, years_crossed
from ..operators.dedup import keep_first
from ..sources import sinks
from ..sources.tables import read_table
from ..session import new_run_dir
from .silver import PARSED_FEED_SQL, STAGE_TRANSACTIONS_SQL, parse_feed, stage_transactions

AS_OF = dt.date(2026, 6, 30)

# Thirty-day GMV lower bounds of each merchant tier, highest first.
TIER_BOUNDS = (("PLATINUM", 1000000), ("GOLD", 500000), ("SILVER", 100000))

FACT_COLUMNS = ("transaction_id", "transaction_date", "customer_id", "customer_tier", "merchant_id", "merchant_name",
                "business_category", "merchant_city", "amount", "currency", "payment_method", "transaction_status",
                "failure_reason", "gmv_contribution", "_loaded_at")


def staged_fact_rows(raw: DataFrame) -> DataFrame:
    """Feed rows with an id and a positive amount, stamped with their load time (no dedup)."""
    parsed = parse_feed(raw)
    return parsed.where(F.col("transaction_id").isNotNull() & (F.col("amount") > 0)).select(
        "transaction_id", "transaction_date", "customer_id", "merchant_id", "amount", "currency", "payment_method",
        F.col("status").alias("transaction_status"), "failure_reason", "transaction_ts",
        F.col("ingestion_timestamp").alias("_loaded_at"))


def fact_tie_break() -> list[Column]:
    """Order among staged rows loaded at the same time: larger amount, then later event time."""
    return [F.col("amount").desc_nulls_last(), F.col("transaction_ts").desc_nulls_last()]


def enrich_fact(rows: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Customer tier and merchant attributes by left joins; GMV contribution of completed rows."""
    cust = customers.select("customer_id", F.col("account_tier").alias("customer_tier"))
    merch = merchants.select("merchant_id", "merchant_name", "business_category", "merchant_city")
    return (rows.join(cust, "customer_id", "left").join(merch, "merchant_id", "left")
            .withColumn("gmv_contribution", F.when(F.col("transaction_status") == "COMPLETED", F.col("amount"))
                        .otherwise(F.lit(0)).cast("decimal(18,2)"))
            .select(*FACT_COLUMNS))


def fact_transactions(raw: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One-shot build of the transaction fact: the newest staged row per id, enriched."""
    latest = keep_first(staged_fact_rows(raw), ["transaction_id"],
                        [F.col("_loaded_at").desc_nulls_last(), *fact_tie_break()])
    return enrich_fact(latest, customers, merchants)


def load_fact_incrementally(spark: SparkSession, raw: DataFrame, customers: DataFrame, merchants: DataFrame,
                            path: str, up_to=None) -> int:
    """One incremental run of the fact at ``path`` (partitioned by transaction_date)."""
    mark = sinks.high_water_mark(spark, path, "_loaded_at")
    staged = staged_fact_rows(raw)
    if mark is not None:
        staged = staged.where(F.col("_loaded_at") > F.lit(mark))
    if up_to is not None:
        staged = staged.where(F.col("_loaded_at") <= F.lit(up_to))
    batch = keep_first(staged, ["transaction_id"], [F.col("_loaded_at").desc_nulls_last(), *fact_tie_break()])
    enriched = enrich_fact(batch, customers, merchants)
    scratch = new_run_dir(spark, "fact_batch")
    enriched.write.mode("overwrite").parquet(scratch)
    staged_batch = spark.read.parquet(scratch)
    n = staged_batch.count()
    if n:
        sinks.upsert(spark, staged_batch, path, "transaction_id", "transaction_date")
    return n


def daily_gmv(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per date and known merchant: count, completed GMV, failed amount and count, failure rate."""
    rows = fact.where(F.col("transaction_date").isNotNull()).select(
        "transaction_date", "merchant_id", "amount", "transaction_status")
    per = rows.groupBy("transaction_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.sum(F.when(F.col("transaction_status") == "COMPLETED", F.col("amount"))), F.lit(0))
        .cast("decimal(28,2)").alias("gmv_inr"),
        F.coalesce(F.sum(F.when(F.col("transaction_status") == "FAILED", F.col("amount"))), F.lit(0))
        .cast("decimal(28,2)").alias("failed_amount_inr"),
        F.count_if(F.coalesce(F.col("transaction_status") == "FAILED", F.lit(False))).alias("failed_count"),
    )
    dim = merchants.select("merchant_id", "merchant_name", "business_category")
    return per.join(dim, "merchant_id").select(
        "transaction_date", "merchant_id", "merchant_name", "business_category", "transaction_count", "gmv_inr",
        "failed_amount_inr", "failed_count",
        pct(F.col("failed_count"), F.col("transaction_count")).alias("failure_rate_pct"))


def tier_of(gmv: Column, bounds=TIER_BOUNDS) -> Column:
    out = None
    for name, low in bounds:
        out = F.when(gmv >= low, F.lit(name)) if out is None else out.when(gmv >= low, F.lit(name))
    return out.otherwise(F.lit("BRONZE"))


def merchant_tiers(gmv: DataFrame, as_of=AS_OF, days: int = 30, bounds=TIER_BOUNDS) -> DataFrame:
    """Thirty-day GMV, volume, unweighted mean failure rate, last date and value tier per merchant."""
    recent = gmv.where(F.col("transaction_date") >= F.date_sub(F.lit(as_of), days))
    per = recent.groupBy("merchant_id", "merchant_name", "business_category").agg(
        F.sum("gmv_inr").cast("decimal(38,2)").alias("gmv_30d_inr"),
        F.sum("transaction_count").alias("transactions_30d"),
        F.avg("failure_rate_pct").alias("avg_failure_rate_pct"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return per.withColumn("merchant_tier", tier_of(F.col("gmv_30d_inr"), bounds))


def dim_merchants(merchants: DataFrame, tiers: DataFrame) -> DataFrame:
    """Active merchants with their current tier, thirty-day GMV and failure rate (defaults when idle)."""
    t = tiers.select("merchant_id", "merchant_tier", "gmv_30d_inr", "avg_failure_rate_pct")
    return (merchants.where(F.col("is_active")).join(t, "merchant_id", "left")
            .select(*merchants.columns,
                    F.coalesce("merchant_tier", F.lit("BRONZE")).alias("current_tier"),
                    F.coalesce("gmv_30d_inr", F.lit(0).cast("decimal(38,2)")).alias("gmv_30d_inr"),
                    F.coalesce("avg_failure_rate_pct", F.lit(0.0)).alias("failure_rate_30d_pct")))


def daily_revenue_trend(gmv: DataFrame) -> DataFrame:
    """Daily totals with day-on-day change and growth against the previous date present.

    The per-date aggregate has one row per calendar day, so the ordered window over it is small
    whatever the transaction volume.
    """
    daily = gmv.groupBy("transaction_date").agg(
        F.sum("gmv_inr").cast("decimal(38,2)").alias("total_gmv_inr"),
        F.sum("transaction_count").alias("total_transactions"),
        F.count_distinct("merchant_id").alias("active_merchants"),
        F.sum("failed_amount_inr").cast("decimal(38,2)").alias("total_failed_inr"),
        mean_half_up(F.col("failure_rate_pct")).alias("avg_failure_rate_pct"),
    )
    prev = F.lag("total_gmv_inr").over(Window.orderBy("transaction_date"))
    change = (F.col("total_gmv_inr") - prev).cast("decimal(38,2)")
    return daily.withColumn("_prev", prev).withColumn("gmv_day_on_day_change", change).withColumn(
        "gmv_growth_pct",
        F.when(F.col("_prev") != 0, F.round(F.col("gmv_day_on_day_change").cast("double") * 100.0
                                           / F.col("_prev").cast("double"), 2))).drop("_prev")


def dim_customers(customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """Active customers with birth month, age in calendar years and hashed contacts; no raw PII."""
    loaded = F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc))
    return customers.where(F.col("is_active")).select(
        "customer_id", "account_tier", "kyc_status",
        F.trunc("date_of_birth", "month").alias("birth_month"),
        years_crossed(F.col("date_of_birth"), F.lit(as_of)).alias("age_years"),
        "registration_date", "last_login_at", "is_active",
        sha256_hex("customer_email").alias("customer_email_hash"),
        sha256_hex("customer_phone").alias("customer_phone_hash"),
        sha256_hex("pan_number").alias("pan_hash"),
        loaded.cast("timestamp").alias("_loaded_at"))


# --- query entry points ----------------------------------------------------------------------

def _tables(spark, root):
    return (read_table(spark, root, "txn_raw"), read_table(spark, root, "cust_profiles"),
            read_table(spark, root, "merchant_dim"))


# Load time splitting the feed into two incremental runs in the fact job.
SECOND_RUN_FROM = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def build_fact_transactions_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the fact in a fresh folder with two incremental runs plus an idle re-run, and return
    the persisted table."""
    raw, customers, merchants = _tables(spark, root)
    path = os.path.join(new_run_dir(spark, "fct_transactions"), "table")
    load_fact_incrementally(spark, raw, customers, merchants, path, up_to=SECOND_RUN_FROM)
    load_fact_incrementally(spark, raw, customers, merchants, path)
    load_fact_incrementally(spark, raw, customers, merchants, path)
    return sinks.read_or_empty(spark, path, fact_transactions(raw, customers, merchants)).select(*FACT_COLUMNS)


def build_daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    raw, customers, merchants = _tables(spark, root)
    return daily_gmv(fact_transactions(raw, customers, merchants), merchants)


def build_merchant_tiers(spark: SparkSession, root: str) -> DataFrame:
    raw, customers, merchants = _tables(spark, root)
    return merchant_tiers(daily_gmv(fact_transactions(raw, customers, merchants), merchants))


def build_dim_merchants(spark: SparkSession, root: str) -> DataFrame:
    raw, customers, merchants = _tables(spark, root)
    return dim_merchants(merchants, merchant_tiers(daily_gmv(fact_transactions(raw, customers, merchants), merchants)))


def build_daily_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    raw, customers, merchants = _tables(spark, root)
    return daily_revenue_trend(daily_gmv(fact_transactions(raw, customers, merchants), merchants))


def build_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return dim_customers(read_table(spark, root, "cust_profiles"))


def build_payments_models(spark: SparkSession, root: str) -> DataFrame:
    """Build every payments model in dependency order and report each one's size.

    Views stay lazy, tables are written and read back, the fact is loaded incrementally. A model
    whose build fails is reported with a NULL count and its dependants are skipped.
    """
    raw, customers, merchants = _tables(spark, root)
    folder = new_run_dir(spark, "payments_models")
    built: dict[str, DataFrame] = {}
    report: list[tuple[str, str, int | None]] = []

    def step(name, kind, needs, make):
        if any(n not in built for n in needs):
            report.append((name, kind, None))
            return
        try:
            if kind == "incremental":
                df = make()
                df.createOrReplaceTempView(name)
            else:
                df = sinks.materialize(spark, make(), name, kind, os.path.join(folder, name))
            built[name] = df
            report.append((name, kind, df.count()))
        except Exception:
            report.append((name, kind, None))

    def fact():
        path = os.path.join(folder, "fct_transactions")
        load_fact_incrementally(spark, raw, customers, merchants, path)
        return spark.read.parquet(path)

    step("stg_transactions", "view", [], lambda: stage_transactions(parse_feed(raw)))
    step("stg_customers", "view", [], lambda: customers.where(F.col("customer_id").isNotNull()))
    step("stg_merchants", "view", [], lambda: merchants.where(F.col("merchant_id").isNotNull()))
    step("fct_transactions", "incremental", ["stg_customers", "stg_merchants"], fact)
    step("int_daily_gmv", "table", ["fct_transactions", "stg_merchants"],
         lambda: daily_gmv(built["fct_transactions"], built["stg_merchants"]))
    step("int_merchant_performance", "table", ["int_daily_gmv"], lambda: merchant_tiers(built["int_daily_gmv"]))
    step("dim_merchants", "table", ["stg_merchants", "int_merchant_performance"],
         lambda: dim_merchants(built["stg_merchants"], built["int_merchant_performance"]))
    step("dim_customers", "table", ["stg_customers"], lambda: dim_customers(built["stg_customers"]))
    step("fct_daily_revenue", "table", ["int_daily_gmv"], lambda: daily_revenue_trend(built["int_daily_gmv"]))
    return spark.createDataFrame(report, "model_name string, materialization string, row_count bigint")


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

FACT_TRANSACTIONS_SQL_CTE = PARSED_FEED_SQL + """,
staged AS (SELECT *, CAST(transaction_ts AS DATE) AS transaction_date, ingestion_timestamp AS _loaded_at FROM parsed
           WHERE transaction_id IS NOT NULL AND amount > 0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC,
             amount DESC, transaction_ts DESC NULLS LAST, customer_id NULLS FIRST, merchant_id NULLS FIRST,
             currency NULLS FIRST, payment_method NULLS FIRST, status NULLS FIRST, failure_reason NULLS FIRST) AS rn
           FROM staged) WHERE rn = 1),
fact AS (SELECT l.transaction_id, l.transaction_date, l.customer_id, c.account_tier AS customer_tier, l.merchant_id,
           m.merchant_name, m.business_category, m.merchant_city, l.amount, l.currency, l.payment_method,
           l.status AS transaction_status, l.failure_reason,
           CAST(CASE WHEN l.status = 'COMPLETED' THEN l.amount ELSE 0 END AS DECIMAL(18,2)) AS gmv_contribution, l._loaded_at
         FROM latest l LEFT JOIN cust_profiles c ON l.customer_id = c.customer_id
         LEFT JOIN merchant_dim m ON l.merchant_id = m.merchant_id)"""

FACT_TRANSACTIONS_INCREMENTAL_SQL = f"WITH {FACT_TRANSACTIONS_SQL_CTE} SELECT * FROM fact"

DAILY_GMV_CTE = FACT_TRANSACTIONS_SQL_CTE + """,
gmv AS (SELECT f.transaction_date, f.merchant_id, max(m.merchant_name) AS merchant_name,
          max(m.business_category) AS business_category, count(*) AS transaction_count,
          CAST(coalesce(sum(amount) FILTER (WHERE transaction_status = 'COMPLETED'), 0) AS DECIMAL(28,2)) AS gmv_inr,
          CAST(coalesce(sum(amount) FILTER (WHERE transaction_status = 'FAILED'), 0) AS DECIMAL(28,2)) AS failed_amount_inr,
          count(*) FILTER (WHERE transaction_status = 'FAILED') AS failed_count,
          round(100.0 * count(*) FILTER (WHERE transaction_status = 'FAILED') / count(*), 2) AS failure_rate_pct
        FROM fact f JOIN merchant_dim m ON f.merchant_id = m.merchant_id
        WHERE f.transaction_date IS NOT NULL GROUP BY 1, 2)"""

DAILY_GMV_SQL = f"WITH {DAILY_GMV_CTE} SELECT * FROM gmv"

MERCHANT_TIERS_CTE = DAILY_GMV_CTE + """,
tiers AS (SELECT merchant_id, max(merchant_name) AS merchant_name, max(business_category) AS business_category,
            CAST(sum(gmv_inr) AS DECIMAL(38,2)) AS gmv_30d_inr, sum(transaction_count) AS transactions_30d,
            avg(failure_rate_pct) AS avg_failure_rate_pct, max(transaction_date) AS last_transaction_date,
            CASE WHEN sum(gmv_inr) >= 1000000 THEN 'PLATINUM' WHEN sum(gmv_inr) >= 500000 THEN 'GOLD'
                 WHEN sum(gmv_inr) >= 100000 THEN 'SILVER' ELSE 'BRONZE' END AS merchant_tier
          FROM gmv WHERE transaction_date >= DATE '2026-05-31' GROUP BY merchant_id)"""

MERCHANT_TIERS_SQL = f"WITH {MERCHANT_TIERS_CTE} SELECT * FROM tiers"

DIM_MERCHANTS_CTE = MERCHANT_TIERS_CTE + """,
dim_m AS (SELECT m.*, coalesce(t.merchant_tier, 'BRONZE') AS current_tier,
            coalesce(t.gmv_30d_inr, CAST(0 AS DECIMAL(38,2))) AS gmv_30d_inr,
            coalesce(t.avg_failure_rate_pct, 0.0) AS failure_rate_30d_pct
          FROM merchant_dim m LEFT JOIN tiers t ON m.merchant_id = t.merchant_id WHERE m.is_active)"""

DIM_MERCHANTS_SQL = f"WITH {DIM_MERCHANTS_CTE} SELECT * FROM dim_m"

DAILY_REVENUE_TREND_CTE = DAILY_GMV_CTE + """,
d AS (SELECT transaction_date, CAST(sum(gmv_inr) AS DECIMAL(38,2)) AS total_gmv_inr, sum(transaction_count) AS total_transactions,
        count(DISTINCT merchant_id) AS active_merchants, CAST(sum(failed_amount_inr) AS DECIMAL(38,2)) AS total_failed_inr,
        floor((2 * sum(CAST(round(failure_rate_pct * 100) AS BIGINT)) + count(failure_rate_pct))
              / (2 * count(failure_rate_pct))) / 100.0 AS avg_failure_rate_pct FROM gmv GROUP BY 1),
trend AS (SELECT *, total_gmv_inr - lag(total_gmv_inr) OVER (ORDER BY transaction_date) AS gmv_day_on_day_change,
            CASE WHEN lag(total_gmv_inr) OVER (ORDER BY transaction_date) <> 0 THEN
              round(100.0 * CAST(total_gmv_inr - lag(total_gmv_inr) OVER (ORDER BY transaction_date) AS DOUBLE)
                    / CAST(lag(total_gmv_inr) OVER (ORDER BY transaction_date) AS DOUBLE), 2) END AS gmv_growth_pct
          FROM d)"""

DAILY_REVENUE_TREND_SQL = f"WITH {DAILY_REVENUE_TREND_CTE} SELECT * FROM trend"

DIM_CUSTOMERS_SQL = """
SELECT customer_id, account_tier, kyc_status, CAST(date_trunc('month', date_of_birth) AS DATE) AS birth_month,
       CAST(2026 - year(date_of_birth) AS INTEGER) AS age_years, registration_date, last_login_at, is_active,
       sha256(customer_email) AS customer_email_hash, sha256(customer_phone) AS customer_phone_hash,
       sha256(pan_number) AS pan_hash, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS _loaded_at
FROM cust_profiles WHERE is_active"""

PAYMENTS_MODELS_BUILD_SQL = f"""
SELECT 'stg_transactions' AS model_name, 'view' AS materialization, (SELECT count(*) FROM ({STAGE_TRANSACTIONS_SQL})) AS row_count
UNION ALL SELECT 'stg_customers', 'view', (SELECT count(*) FROM cust_profiles WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'stg_merchants', 'view', (SELECT count(*) FROM merchant_dim WHERE merchant_id IS NOT NULL)
UNION ALL SELECT 'fct_transactions', 'incremental', (SELECT count(*) FROM ({FACT_TRANSACTIONS_INCREMENTAL_SQL}))
UNION ALL SELECT 'int_daily_gmv', 'table', (SELECT count(*) FROM ({DAILY_GMV_SQL}))
UNION ALL SELECT 'int_merchant_performance', 'table', (SELECT count(*) FROM ({MERCHANT_TIERS_SQL}))
UNION ALL SELECT 'dim_merchants', 'table', (SELECT count(*) FROM ({DIM_MERCHANTS_SQL}))
UNION ALL SELECT 'dim_customers', 'table', (SELECT count(*) FROM ({DIM_CUSTOMERS_SQL}))
UNION ALL SELECT 'fct_daily_revenue', 'table', (SELECT count(*) FROM ({DAILY_REVENUE_TREND_SQL}))"""
