"""Bronze feed → typed, valid, deduplicated and enriched silver transactions.

The feed lands as text. Parsing is one projection of built-in expressions; deduplication is a
per-id top-1 that Spark pre-aggregates before its shuffle; the merchant enrichment is an
equi-join that Spark broadcasts when the dimension's measured size is under the broadcast
threshold and runs as a sort-merge join otherwise.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import clean_text, parse_amount, parse_feed_timestamp, trim_any
from ..operators.dedup import keep_first
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import FEED_PAYLOAD_COLUMNS, read_table

log = logging.getLogger(__name__)

# Enumerations compared in upper case.
UPPER_CASE_COLUMNS = ("status", "transaction_type", "payment_method", "currency")

SILVER_COLUMNS = (
    "transaction_id", "amount", "status", "transaction_type", "payment_method", "currency",
    "merchant_id", "customer_id", "transaction_ts", "transaction_date", "merchant_name", "category",
    "city", "quality_flag", "ingestion_timestamp",
)


# Columns carried from the parsed feed into deduplication (the silver columns the feed provides).
DEDUP_COLUMNS = ("transaction_id", "amount", "status", "transaction_type", "payment_method", "currency",
                 "merchant_id", "customer_id", "transaction_ts", "transaction_date", "ingestion_timestamp")


def parse_feed(raw: DataFrame) -> DataFrame:
    """Every feed row, typed: trimmed text (blank → NULL), upper-cased enumerations, DECIMAL amount,
    event timestamp and date. ``raw_txn_ts`` and ``raw_amount`` keep the landed text."""
    cols = []
    for name in FEED_PAYLOAD_COLUMNS:
        if name in ("amount", "txn_ts"):
            continue
        value = clean_text(name)
        if name in UPPER_CASE_COLUMNS:
            value = F.upper(value)
        cols.append(value.alias(name))
    ts = parse_feed_timestamp("txn_ts")
    extra = [c for c in raw.columns if c not in FEED_PAYLOAD_COLUMNS]
    return raw.select(
        *cols,
        parse_amount("amount").alias("amount"),
        ts.alias("transaction_ts"),
        F.to_date(ts).alias("transaction_date"),
        F.col("txn_ts").alias("raw_txn_ts"),
        F.col("amount").alias("raw_amount"),
        *extra,
    )


def valid_rows(parsed: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Rows with an id and a non-negative amount (strictly positive without ``allow_zero``)."""
    amount_ok = F.col("amount") >= 0 if allow_zero else F.col("amount") > 0
    return parsed.where(F.col("transaction_id").isNotNull() & F.col("amount").isNotNull() & amount_ok)


def newest_first() -> list[Column]:
    """Order of a transaction's rows: latest load, then larger amount, later event time, larger status."""
    return [F.col(c).desc_nulls_last() for c in ("ingestion_timestamp", "amount", "transaction_ts", "status")]


def latest_per_id(valid: DataFrame) -> DataFrame:
    """The first row of each transaction_id, newest first."""
    return keep_first(valid, ["transaction_id"], newest_first())


def merchant_attributes(merchants: DataFrame) -> DataFrame:
    """Dimension side of the enrichment join; ``_matched`` marks a real dimension row."""
    return merchants.select(
        "merchant_id",
        trim_any("merchant_name").alias("merchant_name"),
        F.col("business_category").alias("category"),
        F.col("merchant_city").alias("city"),
        F.lit(True).alias("_matched"),
    )


def enrich(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left-join merchant attributes; quality_flag is CLEAN on a dimension match, else UNMATCHED."""
    joined = tx.drop("merchant_name").join(merchant_attributes(merchants), "merchant_id", "left")
    return joined.withColumn(
        "quality_flag", F.when(F.col("_matched"), F.lit("CLEAN")).otherwise(F.lit("UNMATCHED"))
    ).drop("_matched")


def silver_transactions(raw: DataFrame, merchants: DataFrame,
                        observations: dict[str, Observation] | None = None) -> DataFrame:
    """The silver table. ``observations`` (optional) receives row counts per stage, filled in by
    whatever action later runs the plan: input, after filter, after dedup, output."""
    parsed = parse_feed(raw)
    if observations is not None:
        parsed = _observe(parsed, observations, "input")
    valid = valid_rows(parsed).select(*DEDUP_COLUMNS)
    if observations is not None:
        valid = _observe(valid, observations, "after_filter")
    deduped = latest_per_id(valid)
    if observations is not None:
        deduped = _observe(deduped, observations, "after_dedup")
    out = enrich(deduped, merchants).select(*SILVER_COLUMNS)
    if observations is not None:
        out = _observe(out, observations, "output")
    return out


def _observe(df: DataFrame, observations: dict[str, Observation], stage: str) -> DataFrame:
    obs = Observation(f"rows_{stage}")
    observations[stage] = obs
    return df.observe(obs, F.count(F.lit(1)).alias("rows"))


def stage_counts(observations: dict[str, Observation]) -> dict[str, int]:
    """Counts recorded by ``silver_transactions(..., observations=...)`` after an action ran."""
    return {stage: _observed_rows(obs) for stage, obs in observations.items()}


def _observed_rows(obs: Observation) -> int:
    try:
        return int(obs.get["rows"])
    except Py4JJavaError:  # Spark left the stage out of the plan, as nothing reached it
        return 0


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions computed from the tables under ``root``."""
    return silver_transactions(read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim"))


def build_silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write silver partitioned by transaction date, log the rows of each stage and return the table."""
    observations: dict[str, Observation] = {}
    rows = silver_transactions(read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim"), observations)
    table = sinks.stored(rows, new_run_dir(spark, "silver_transactions"), "transaction_date")
    log.info("silver rows by stage: %s", stage_counts(observations))
    return table


def build_stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staging projection: every row with an id and a positive amount, copies and retries kept,
    stamped with the load time it arrived with."""
    parsed = parse_feed(read_table(spark, root, "txn_raw"))
    return stage_transactions(parsed)


def stage_transactions(parsed: DataFrame) -> DataFrame:
    return valid_rows(parsed, allow_zero=False).select(
        "transaction_id", "customer_id", "merchant_id", "amount", "currency", "payment_method",
        "transaction_date", F.col("status").alias("transaction_status"), "failure_reason",
        "device_id", "ip_address", F.col("ingestion_timestamp").alias("_loaded_at"),
    )


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

def _t(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


PARSED_FEED_SQL = f"""
parsed AS (
  SELECT
    {_t('transaction_id')} AS transaction_id,
    {_t('merchant_id')} AS merchant_id,
    {_t('merchant_name')} AS merchant_name,
    {_t('customer_id')} AS customer_id,
    upper({_t('currency')}) AS currency,
    upper({_t('status')}) AS status,
    upper({_t('transaction_type')}) AS transaction_type,
    upper({_t('payment_method')}) AS payment_method,
    {_t('failure_reason')} AS failure_reason,
    {_t('device_id')} AS device_id,
    {_t('ip_address')} AS ip_address,
    {_t('source_system')} AS source_system,
    TRY_CAST(replace({_t('amount')}, ',', '') AS DECIMAL(18,2)) AS amount,
    coalesce(try_strptime({_t('txn_ts')}, '%Y-%m-%d %H:%M:%S'),
             try_strptime({_t('txn_ts')}, '%Y/%m/%d %H:%M'),
             try_strptime({_t('txn_ts')}, '%d-%m-%Y %H:%M'),
             try_strptime({_t('txn_ts')}, '%Y-%m-%d')) AS transaction_ts,
    txn_ts AS raw_txn_ts,
    amount AS raw_amount,
    ingestion_timestamp, source_file, pipeline_run_id
  FROM txn_raw
)"""

SILVER_SQL = PARSED_FEED_SQL + """,
valid AS (
  SELECT *, CAST(transaction_ts AS DATE) AS transaction_date FROM parsed
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND amount >= 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC NULLS LAST,
     amount DESC NULLS LAST, transaction_ts DESC NULLS LAST, status DESC NULLS LAST,
     transaction_type NULLS FIRST, payment_method NULLS FIRST, currency NULLS FIRST, merchant_id NULLS FIRST,
     customer_id NULLS FIRST) AS rn
  FROM valid
),
silver AS (
  SELECT r.transaction_id, r.amount, r.status, r.transaction_type, r.payment_method, r.currency,
         r.merchant_id, r.customer_id, r.transaction_ts, r.transaction_date,
         regexp_replace(m.merchant_name, '^\\s+|\\s+$', '', 'g') AS merchant_name,
         m.business_category AS category, m.merchant_city AS city,
         CASE WHEN m.merchant_id IS NOT NULL THEN 'CLEAN' ELSE 'UNMATCHED' END AS quality_flag,
         r.ingestion_timestamp
  FROM ranked r LEFT JOIN merchant_dim m ON r.merchant_id = m.merchant_id
  WHERE r.rn = 1
)"""

SILVER_TRANSACTIONS_SQL = f"WITH {SILVER_SQL} SELECT * FROM silver"

STAGE_TRANSACTIONS_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT transaction_id, customer_id, merchant_id, amount, currency, payment_method,
       CAST(transaction_ts AS DATE) AS transaction_date, status AS transaction_status, failure_reason,
       device_id, ip_address, ingestion_timestamp AS _loaded_at
FROM parsed WHERE transaction_id IS NOT NULL AND amount > 0"""
