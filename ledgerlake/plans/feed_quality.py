"""Jobs that inspect, repair and grade the raw transaction feed before (or instead of) silver.

Each is a short chain of projections and aggregations over ``txn_raw`` (profiles in long form,
one-pass counters, per-id top-1 for dedup); none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import clean_text, is_blank, parse_amount, parse_feed_timestamp, pct, trim_any
from ..operators import profile
from ..operators.dedup import keep_first
from ..operators.expectations import Rule, run_suite
from ..operators.remediation import (LEDGER_FIXES, canonical_rules, canonicalize, ledger_measures,
                                     remediate_ledger)
from ..session import new_run_dir
from ..sources.tables import read_table
from .silver import PARSED_FEED_SQL, SILVER_SQL, load_silver, parse_feed

AS_OF = dt.date(2026, 6, 30)

# Timestamp text shapes, digits checked by position, tested in this order.
TIMESTAMP_SHAPES = (
    ("ISO_DATETIME", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("SLASHED", r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$"),
    ("DAY_FIRST", r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$"),
    ("DATE_ONLY", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
)


def brand_key(name: str | Column) -> Column:
    """Spelling-insensitive brand: upper-cased, trimmed, without a trailing ' PVT LTD'."""
    return F.regexp_replace(F.upper(trim_any(name)), " PVT LTD$", "")


def timestamp_shape(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    label = F.when(col.isNull(), F.lit("NULL"))
    for name, pattern in TIMESTAMP_SHAPES:
        label = label.when(col.rlike(pattern), F.lit(name))
    return label.otherwise(F.lit("OTHER"))


def is_iso_datetime(c: str | Column) -> Column:
    """Exactly yyyy-MM-dd HH:mm:ss with a real date and time."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.rlike(TIMESTAMP_SHAPES[0][1])
            & F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())


def _attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df`` (broadcast, one row)."""
    return df.join(F.broadcast(one_row), how="inner")


# --- profiles and summaries --------------------------------------------------------------------

def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a canonical JSON encoding of the whole row (NULLs distinguishable from text)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def table_summary(raw: DataFrame) -> DataFrame:
    """One row: size, completeness, parsed-amount range, negatives, duplicate rows and ids.

    One aggregation. Distinct rows are counted over a 256-bit digest of each row, so the shuffle
    behind that count carries 32 bytes per row instead of the whole row.
    """
    cols = raw.columns
    non_null = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    amount = parse_amount("amount")
    tid = clean_text("transaction_id")
    out = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(row_digest(raw)).alias("_distinct_rows"),
        F.sum(non_null).alias("_cells"),
        F.min(amount).cast("double").alias("amount_min"),
        F.max(amount).cast("double").alias("amount_max"),
        F.avg(amount).cast("double").alias("amount_mean"),
        F.count_if(F.coalesce(amount < 0, F.lit(False))).alias("negative_count"),
        F.count(tid).alias("_ids"),
        F.count_distinct(tid).alias("_distinct_ids"),
    )
    return out.select(
        F.col("row_count").cast("long"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.coalesce(pct(F.col("_cells"), F.col("row_count") * len(cols)), F.lit(0.0)).alias("non_null_cell_pct"),
        "amount_min", "amount_max", "amount_mean",
        F.col("negative_count").cast("long"),
        (F.col("row_count") - F.col("_distinct_rows")).cast("long").alias("duplicate_rows"),
        (F.col("_ids") - F.col("_distinct_ids")).cast("long").alias("duplicate_ids"),
    )


def anomaly_metrics(raw: DataFrame) -> DataFrame:
    """One row of ledger anomaly counts; the total leaves out negative amounts."""
    tid = clean_text("transaction_id")
    counts = raw.agg(
        (F.count(tid) - F.count_distinct(tid)).alias("duplicate_ids"),
        F.count_if(is_blank("transaction_id")).alias("null_ids"),
        F.count_if(is_blank("merchant_id")).alias("null_merchants"),
        F.count_if(is_blank("customer_id")).alias("null_customers"),
        F.count_if(F.coalesce(parse_amount("amount") < 0, F.lit(False))).alias("negative_amounts"),
        F.count_if(F.col("txn_ts").isNotNull() & ~is_iso_datetime("txn_ts")).alias("bad_timestamps"),
    )
    names = (raw.where(F.col("merchant_name").isNotNull())
             .groupBy(brand_key("merchant_name").alias("_brand"))
             .agg(F.count_distinct("merchant_name").alias("_spellings"))
             .agg(F.count_if(F.col("_spellings") > 1).alias("inconsistent_names")))
    both = _attach_one_row(counts, names)
    parts = ["duplicate_ids", "null_ids", "null_merchants", "null_customers", "bad_timestamps",
             "inconsistent_names"]
    return both.select(
        *[F.col(c).cast("long") for c in ["duplicate_ids", "null_ids", "null_merchants", "null_customers",
                                          "negative_amounts", "bad_timestamps", "inconsistent_names"]],
        sum((F.col(c) for c in parts), F.lit(0)).cast("long").alias("total_anomalies"),
    )


def format_census(raw: DataFrame) -> DataFrame:
    """Counts of each timestamp text shape, and the raw spellings of brands spelt more than one way."""
    shapes = (raw.groupBy(timestamp_shape("txn_ts").alias("label"))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("timestamp_format").alias("kind"), "label", "row_count",
                      F.lit(None).cast("array<string>").alias("variants")))
    spellings = (raw.where(F.col("merchant_name").isNotNull())
                 .groupBy(brand_key("merchant_name").alias("label"), "merchant_name")
                 .agg(F.count(F.lit(1)).alias("n")))
    brands = (spellings.groupBy("label")
              .agg(F.sum("n").alias("row_count"), F.array_sort(F.collect_list("merchant_name")).alias("variants"))
              .where(F.size("variants") >= 2)
              .select(F.lit("name_variants").alias("kind"), "label", F.col("row_count").cast("long"), "variants"))
    return shapes.unionByName(brands)


# --- repairs and normalisation ---------------------------------------------------------------

def normalize_transactions(raw: DataFrame) -> DataFrame:
    """Lower-cased ids and enumerations, typed amount and date, test merchants (TEST_ prefix) removed."""
    test = F.coalesce(F.upper(trim_any("merchant_name")).startswith("TEST_"), F.lit(False))

    def low(c: str) -> Column:
        return F.lower(trim_any(c)).alias(c)

    return raw.where(~test).select(
        low("transaction_id"), low("merchant_id"), low("customer_id"), parse_amount("amount").alias("amount"),
        low("status"), low("payment_method"), F.to_date(_feed_ts()).alias("transaction_date"))


def _feed_ts() -> Column:
    return parse_feed_timestamp("txn_ts")


def repair_formats(raw: DataFrame) -> DataFrame:
    """Repaired amount (commas dropped), ISO event time and upper-case status beside the raw text."""
    amount = parse_amount("amount")
    ts_text = F.date_format(_feed_ts(), "yyyy-MM-dd HH:mm:ss")
    ts_repaired = F.coalesce(ts_text, F.col("txn_ts"))
    status = F.upper(trim_any("status"))
    repaired = (F.coalesce(amount.isNotNull() & (amount.cast("string") != F.col("amount")), F.lit(False))
                | ~ts_repaired.eqNullSafe(F.col("txn_ts")) | ~status.eqNullSafe(F.col("status")))
    return raw.select("transaction_id", "ingestion_timestamp", "amount", amount.alias("amount_repaired"),
                      "txn_ts", ts_repaired.alias("txn_ts_repaired"), "status", status.alias("status_repaired"),
                      repaired.alias("repaired"))


def first_arrivals(raw: DataFrame) -> DataFrame:
    """First valid arrival per id by load time; ties to smaller amount, earlier event, smaller text."""
    parsed = parse_feed(raw)
    valid = parsed.where(F.col("transaction_id").isNotNull() & F.col("amount").isNotNull()
                         & (F.col("amount") >= 0))
    first = keep_first(valid, ["transaction_id"], [
        F.col("ingestion_timestamp").asc_nulls_last(), F.col("amount").asc(),
        F.col("transaction_ts").asc_nulls_last(), F.col("raw_txn_ts").asc_nulls_last()])
    return first.select("transaction_id", "amount", "status", "transaction_ts", "ingestion_timestamp")


# Currencies the payment domain accepts and categories exempt from the large-amount flag.
KNOWN_CURRENCIES = ("INR", "USD", "EUR")
EXEMPT_CATEGORIES = ("JEWELLERY", "TRAVEL")


def triage_verdicts(raw: DataFrame, merchants: DataFrame, as_of=AS_OF, limit: float = 500000,
                    exempt=EXEMPT_CATEGORIES, currencies=KNOWN_CURRENCIES) -> DataFrame:
    """Raw rows with their verdict, the fired rules and the parsed id (``_tid``), amount
    (``_amount``) and event time (``_ts``) the rules looked at."""
    amount = parse_amount("amount")
    currency = F.upper(trim_any("currency"))
    ts = _feed_ts()
    dim = merchants.select(F.col("merchant_id").alias("_mid"), F.col("business_category").alias("_cat"))
    rows = raw.withColumn("_mid", trim_any("merchant_id")).join(dim, "_mid", "left").drop("_mid")
    quarantine_rules = [
        ("NULL_ID", is_blank("transaction_id")),
        ("NEGATIVE_AMOUNT", F.coalesce(amount < 0, F.lit(False))),
        ("UNKNOWN_CURRENCY", ~F.coalesce(currency.isin(list(currencies)), F.lit(False))),
        ("FUTURE_DATE", F.coalesce(F.to_date(ts) > F.lit(as_of), F.lit(False))),
    ]
    large = F.coalesce((amount > F.lit(limit))
                       & (F.col("_cat").isNull() | ~F.col("_cat").isin(list(exempt))), F.lit(False))
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_rules],
                                    F.when(large, F.lit("LARGE_AMOUNT"))))
    any_q = F.lit(False)
    for _, cond in quarantine_rules:
        any_q = any_q | cond
    verdict = F.when(any_q, "QUARANTINE").when(large, "FLAG").otherwise("PASS")
    return rows.select(*raw.columns, verdict.alias("verdict"),
                       F.when(F.size(fired) > 0, F.array_join(fired, ", ")).alias("reasons"),
                       clean_text("transaction_id").alias("_tid"), amount.alias("_amount"), ts.alias("_ts"))


def triage(raw: DataFrame, merchants: DataFrame, **params) -> DataFrame:
    """PASS / FLAG / QUARANTINE per raw row with the rules that fired, in rule order."""
    return triage_verdicts(raw, merchants, **params).select(
        "transaction_id", "amount", "currency", "txn_ts", "merchant_id", "ingestion_timestamp", "verdict", "reasons")


# --- query entry points ----------------------------------------------------------------------

def _raw(spark, root):
    return read_table(spark, root, "txn_raw")


def build_table_summary(spark: SparkSession, root: str) -> DataFrame:
    return table_summary(_raw(spark, root))


def build_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_rates(_raw(spark, root))


def build_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_columns(_raw(spark, root))


def build_top_values_per_column(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_values(_raw(spark, root), k=5)


def build_approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_counts(_raw(spark, root))


def build_status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(_raw(spark, root), "status")


def approx_median_fill(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of parsable amounts (rank error about 1/accuracy), rows it would fill."""
    amount = parse_amount("amount")
    return raw.agg(
        F.count(amount).alias("n_values"),
        F.count_if(amount.isNull()).alias("filled_rows"),
        F.percentile_approx(amount.cast("double"), 0.5, accuracy).alias("median_amount"),
    )


def build_approx_median_amount(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_fill(_raw(spark, root))


def build_anomaly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_metrics(_raw(spark, root))


def build_format_census(spark: SparkSession, root: str) -> DataFrame:
    return format_census(_raw(spark, root))


def canonical_merchant_names(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    """Canonical brand per raw merchant spelling, with how many feed rows use the spelling."""
    spellings = (raw.where(F.col("merchant_name").isNotNull()).groupBy(F.col("merchant_name").alias("raw_name"))
                 .agg(F.count(F.lit(1)).alias("row_count")))
    mapped = canonicalize(spellings, "raw_name", canonical_rules(merchants))
    return mapped.select("raw_name", "canonical_name", "matched", "row_count")


def build_canonicalize_merchant_names(spark: SparkSession, root: str) -> DataFrame:
    return canonical_merchant_names(_raw(spark, root), read_table(spark, root, "merchant_dim"))


def build_normalize_transactions(spark: SparkSession, root: str) -> DataFrame:
    return normalize_transactions(_raw(spark, root))


def build_repair_feed_formats(spark: SparkSession, root: str) -> DataFrame:
    return repair_formats(_raw(spark, root))


def build_first_arrival_transactions(spark: SparkSession, root: str) -> DataFrame:
    return first_arrivals(_raw(spark, root))


def build_triage_transactions(spark: SparkSession, root: str) -> DataFrame:
    return triage(_raw(spark, root), read_table(spark, root, "merchant_dim"))


def raw_ledger_metrics(raw: DataFrame) -> DataFrame:
    return raw.agg(*ledger_measures(parse_amount("amount"), F.upper(trim_any("transaction_type"))))


def build_ledger_metrics(spark: SparkSession, root: str) -> DataFrame:
    return raw_ledger_metrics(_raw(spark, root))


#: Every ledger fix applied.
ALL_APPROVED = {fix: "APPLY" for fix, _ in LEDGER_FIXES}


def save_decisions(spark: SparkSession, decisions: dict, path: str, decided_at=None) -> DataFrame:
    """Append one row per fix with its decision (APPLY, REJECT or INVESTIGATE) to the decision log."""
    decided_at = decided_at or dt.datetime.now(dt.timezone.utc)
    unknown = set(decisions.values()) - {"APPLY", "REJECT", "INVESTIGATE"}
    if unknown:
        raise ValueError(f"unknown decisions {sorted(unknown)}")
    rows = [(fix, description, decisions.get(fix, "INVESTIGATE"), decided_at) for fix, description in LEDGER_FIXES]
    log = spark.createDataFrame(rows, "fix string, description string, decision string, decided_at timestamp")
    log.write.mode("append").parquet(path)
    return log


def build_ledger_remediation(spark: SparkSession, root: str) -> DataFrame:
    """Record an APPLY decision for every fix, apply the approved fixes, write the remediated ledger
    and return it."""
    folder = new_run_dir(spark, "ledger_remediation")
    decisions = ALL_APPROVED
    save_decisions(spark, decisions, os.path.join(folder, "decisions"))
    fixed = remediate_ledger(_raw(spark, root), read_table(spark, root, "merchant_dim"), decisions, "reclassify")
    fixed.write.mode("overwrite").parquet(os.path.join(folder, "remediated"))
    return spark.read.parquet(os.path.join(folder, "remediated"))


def remediation_impact(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    """Ledger metrics for the raw feed and for both refund modes of the remediation, side by side.

    The three variants are tagged and unioned, then measured in one grouped aggregation.
    """
    base = raw.select(F.lit("RAW").alias("variant"), parse_amount("amount").alias("a"),
                      F.upper(trim_any("transaction_type")).alias("t"))
    recl = remediate_ledger(raw, merchants, ALL_APPROVED, refund_mode="reclassify").select(
        F.lit("RECLASSIFY").alias("variant"), F.col("transaction_amount").alias("a"), F.col("transaction_type").alias("t"))
    absd = remediate_ledger(raw, merchants, ALL_APPROVED, refund_mode="abs").select(
        F.lit("ABS").alias("variant"), F.col("transaction_amount").alias("a"), F.col("transaction_type").alias("t"))
    return base.unionByName(recl).unionByName(absd).groupBy("variant").agg(
        *ledger_measures(F.col("a"), F.col("t")))


def build_remediation_impact(spark: SparkSession, root: str) -> DataFrame:
    return remediation_impact(_raw(spark, root), read_table(spark, root, "merchant_dim"))


# Expectation suite for silver transactions.
SILVER_SUITE = (
    Rule("R1", "not_null", "customer_id", "CRITICAL"),
    Rule("R2", "unique", "transaction_id", "CRITICAL"),
    Rule("R3", "between", "amount", "WARNING", {"min": 0, "max": 1000000}),
    Rule("R4", "in_set", "status", "WARNING", {"values": ["COMPLETED", "FAILED", "PENDING"]}),
    Rule("R5", "regex", "merchant_id", "WARNING", {"pattern": "M[0-9]{9}"}),
    Rule("R6", "aggregate", None, "WARNING", {"metric": "row_count", "min": 1, "max": 1e12}),
    Rule("R7", "aggregate", "amount", "WARNING", {"metric": "mean", "min": 100, "max": 5000}),
    Rule("R8", "aggregate", "amount", "WARNING", {"metric": "min", "min": 0}),
    Rule("R9", "not_null", "gateway_ref", "WARNING"),
)


def build_rule_suite_results(spark: SparkSession, root: str) -> DataFrame:
    return run_suite(load_silver(spark, root), SILVER_SUITE)


# Payment-domain rules a valid-looking silver row can still break.
def domain_violations(silver: DataFrame, as_of=AS_OF, upi_limit: float = 100000) -> DataFrame:
    """One row per silver transaction and broken domain rule."""
    rules = [
        ("UPI_LIMIT", (F.col("payment_method") == "UPI") & (F.col("amount") > upi_limit)),
        ("FUTURE_DATE", F.col("transaction_date") > F.lit(as_of)),
        ("UNKNOWN_STATUS", ~F.coalesce(F.col("status").isin("COMPLETED", "FAILED", "PENDING"), F.lit(False))),
        ("UNKNOWN_MERCHANT", F.col("quality_flag") == "UNMATCHED"),
        ("ZERO_COMPLETED", (F.col("status") == "COMPLETED") & (F.col("amount") == 0)),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return silver.select("transaction_id", F.explode(broken).alias("violation"), "amount", "status",
                         "payment_method", "transaction_date", "merchant_id")


def build_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return domain_violations(load_silver(spark, root))


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_AMOUNT = f"TRY_CAST(replace(nullif({_trim('amount')}, ''), ',', '') AS DECIMAL(18,2))"
_TS = ("coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y/%m/%d %H:%M'), "
       "try_strptime({t}, '%d-%m-%Y %H:%M'), try_strptime({t}, '%Y-%m-%d'))").format(
    t=f"nullif({_trim('txn_ts')}, '')")
_BLANK = "coalesce({c} IS NULL OR " + _trim("{c}") + " = '', true)"
_BRAND = f"regexp_replace(upper({_trim('merchant_name')}), ' PVT LTD$', '')"
_ISO = ("(regexp_full_match(txn_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "AND try_strptime(txn_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

TABLE_SUMMARY_SQL = f"""
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM txn_raw)),
ids AS (SELECT nullif({_trim('transaction_id')}, '') AS tid FROM txn_raw)
SELECT count(*) AS row_count, CAST(17 AS INTEGER) AS column_count,
  round(100.0 * (
    count(transaction_id) + count(merchant_id) + count(merchant_name) + count(customer_id) + count(amount)
    + count(currency) + count(txn_ts) + count(status) + count(transaction_type) + count(payment_method)
    + count(failure_reason) + count(device_id) + count(ip_address) + count(source_system)
    + count(ingestion_timestamp) + count(source_file) + count(pipeline_run_id)) / (count(*) * 17), 2) AS non_null_cell_pct,
  CAST(min({_AMOUNT}) AS DOUBLE) AS amount_min, CAST(max({_AMOUNT}) AS DOUBLE) AS amount_max,
  CAST(avg({_AMOUNT}) AS DOUBLE) AS amount_mean,
  count(*) FILTER (WHERE {_AMOUNT} < 0) AS negative_count,
  count(*) - (SELECT n FROM d) AS duplicate_rows,
  (SELECT count(tid) - count(DISTINCT tid) FROM ids) AS duplicate_ids
FROM txn_raw"""

NULL_RATES_SQL = """
UNPIVOT (SELECT
  count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id, count(*) FILTER (WHERE merchant_id IS NULL) AS merchant_id,
  count(*) FILTER (WHERE merchant_name IS NULL) AS merchant_name, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE amount IS NULL) AS amount, count(*) FILTER (WHERE currency IS NULL) AS currency,
  count(*) FILTER (WHERE txn_ts IS NULL) AS txn_ts, count(*) FILTER (WHERE status IS NULL) AS status,
  count(*) FILTER (WHERE transaction_type IS NULL) AS transaction_type,
  count(*) FILTER (WHERE payment_method IS NULL) AS payment_method,
  count(*) FILTER (WHERE failure_reason IS NULL) AS failure_reason, count(*) FILTER (WHERE device_id IS NULL) AS device_id,
  count(*) FILTER (WHERE ip_address IS NULL) AS ip_address, count(*) FILTER (WHERE source_system IS NULL) AS source_system,
  count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS ingestion_timestamp,
  count(*) FILTER (WHERE source_file IS NULL) AS source_file,
  count(*) FILTER (WHERE pipeline_run_id IS NULL) AS pipeline_run_id
  FROM txn_raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count"""
NULL_RATES_SQL = f"""WITH u AS ({NULL_RATES_SQL}), r AS (SELECT count(*) AS n FROM txn_raw)
SELECT column_name, null_count, CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * null_count / n, 2) END AS null_pct FROM u, r"""

_TEXT_FEED = """SELECT transaction_id, merchant_id, merchant_name, customer_id, amount, currency, txn_ts, status,
  transaction_type, payment_method, failure_reason, device_id, ip_address, source_system,
  strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S') AS ingestion_timestamp, source_file, pipeline_run_id FROM txn_raw"""

PROFILE_COLUMNS_SQL = f"""
WITH t AS ({_TEXT_FEED}),
l AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
v AS (SELECT column_name, value,
        regexp_full_match({_trim('value')}, '[+-]?[0-9]+(\\.[0-9]+)?') AS parses,
        CASE WHEN regexp_full_match({_trim('value')}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({_trim('value')} AS DOUBLE) END AS num
      FROM l),
p AS (SELECT column_name, count(*) AS row_count,
        count(*) FILTER (WHERE value IS NULL OR {_trim('value')} = '') AS null_or_empty_count,
        count(DISTINCT value) AS distinct_count, count(*) FILTER (WHERE parses) AS parsed,
        min(num) AS mn, max(num) AS mx, avg(num) AS mean, count(*) FILTER (WHERE num < 0) AS neg
      FROM v GROUP BY column_name)
SELECT column_name, row_count, null_or_empty_count, round(100.0 * null_or_empty_count / row_count, 2) AS null_pct,
       distinct_count, round(100.0 * distinct_count / row_count, 2) AS distinct_pct,
       parsed > row_count / 2 AS is_numeric,
       CASE WHEN parsed > row_count / 2 THEN mn END AS min_value,
       CASE WHEN parsed > row_count / 2 THEN mx END AS max_value,
       CASE WHEN parsed > row_count / 2 THEN mean END AS mean_value,
       CASE WHEN parsed > row_count / 2 THEN neg END AS negative_count
FROM p"""

TOP_VALUES_PER_COLUMN_SQL = """
WITH l AS (UNPIVOT (SELECT transaction_id, merchant_id, merchant_name, customer_id, amount, currency, txn_ts, status,
  transaction_type, payment_method, failure_reason, device_id, ip_address, source_system, source_file, pipeline_run_id
  FROM txn_raw) ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS value_count FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, rank, value, value_count FROM (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value ASC) AS INTEGER) AS rank,
         value, value_count FROM c) WHERE rank <= 5"""

STATUS_VALUE_COUNTS_SQL = "SELECT coalesce(status, 'UNKNOWN') AS value, count(*) AS row_count FROM txn_raw GROUP BY 1"

ANOMALY_METRICS_SQL = f"""
WITH a AS (SELECT
  count(nullif({_trim('transaction_id')}, '')) - count(DISTINCT nullif({_trim('transaction_id')}, '')) AS duplicate_ids,
  count(*) FILTER (WHERE {_BLANK.format(c='transaction_id')}) AS null_ids,
  count(*) FILTER (WHERE {_BLANK.format(c='merchant_id')}) AS null_merchants,
  count(*) FILTER (WHERE {_BLANK.format(c='customer_id')}) AS null_customers,
  count(*) FILTER (WHERE {_AMOUNT} < 0) AS negative_amounts,
  count(*) FILTER (WHERE txn_ts IS NOT NULL AND NOT {_ISO}) AS bad_timestamps
  FROM txn_raw),
n AS (SELECT count(*) AS inconsistent_names FROM (
  SELECT {_BRAND} AS b FROM txn_raw WHERE merchant_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT merchant_name) > 1))
SELECT duplicate_ids, null_ids, null_merchants, null_customers, negative_amounts, bad_timestamps, inconsistent_names,
  duplicate_ids + null_ids + null_merchants + null_customers + bad_timestamps + inconsistent_names AS total_anomalies
FROM a, n"""

FORMAT_CENSUS_SQL = f"""
SELECT 'timestamp_format' AS kind,
  CASE WHEN txn_ts IS NULL THEN 'NULL'
       WHEN regexp_full_match(txn_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'ISO_DATETIME'
       WHEN regexp_full_match(txn_ts, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') THEN 'SLASHED'
       WHEN regexp_full_match(txn_ts, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN 'DAY_FIRST'
       WHEN regexp_full_match(txn_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'DATE_ONLY'
       ELSE 'OTHER' END AS label,
  count(*) AS row_count, CAST(NULL AS VARCHAR[]) AS variants
FROM txn_raw GROUP BY 2
UNION ALL
SELECT 'name_variants', {_BRAND}, count(*), list_sort(list(DISTINCT merchant_name))
FROM txn_raw WHERE merchant_name IS NOT NULL GROUP BY 2 HAVING count(DISTINCT merchant_name) >= 2"""

_RULES_SQL = f"""rules AS (SELECT DISTINCT nullif({_trim('merchant_name')}, '') AS canon FROM merchant_dim
                 WHERE nullif({_trim('merchant_name')}, '') IS NOT NULL)"""

CANONICALIZE_MERCHANT_NAMES_SQL = f"""
WITH {_RULES_SQL},
s AS (SELECT merchant_name AS raw_name, count(*) AS row_count FROM txn_raw WHERE merchant_name IS NOT NULL GROUP BY 1),
m AS (SELECT raw_name, canon, row_number() OVER (PARTITION BY raw_name ORDER BY length(canon) DESC, canon) AS rn
      FROM s JOIN rules ON starts_with(upper({_trim('raw_name')}), upper(canon)))
SELECT s.raw_name, coalesce(m.canon, {_trim('s.raw_name')}) AS canonical_name, m.canon IS NOT NULL AS matched, s.row_count
FROM s LEFT JOIN m ON s.raw_name = m.raw_name AND m.rn = 1"""

NORMALIZE_TRANSACTIONS_SQL = f"""
SELECT lower({_trim('transaction_id')}) AS transaction_id, lower({_trim('merchant_id')}) AS merchant_id,
       lower({_trim('customer_id')}) AS customer_id, {_AMOUNT} AS amount, lower({_trim('status')}) AS status,
       lower({_trim('payment_method')}) AS payment_method, CAST({_TS} AS DATE) AS transaction_date
FROM txn_raw WHERE NOT coalesce(starts_with(upper({_trim('merchant_name')}), 'TEST_'), false)"""

REPAIR_FEED_FORMATS_SQL = f"""
WITH r AS (SELECT *, {_AMOUNT} AS amount_repaired,
             coalesce(strftime({_TS}, '%Y-%m-%d %H:%M:%S'), txn_ts) AS txn_ts_repaired,
             upper({_trim('status')}) AS status_repaired FROM txn_raw)
SELECT transaction_id, ingestion_timestamp, amount, amount_repaired, txn_ts, txn_ts_repaired, status, status_repaired,
  coalesce(amount_repaired IS NOT NULL AND CAST(amount_repaired AS VARCHAR) <> amount, false)
  OR txn_ts_repaired IS DISTINCT FROM txn_ts OR status_repaired IS DISTINCT FROM status AS repaired
FROM r"""

FIRST_ARRIVAL_TRANSACTIONS_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT transaction_id, amount, status, transaction_ts, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp ASC NULLS LAST, amount ASC,
     transaction_ts ASC NULLS LAST, raw_txn_ts ASC NULLS LAST, merchant_id NULLS FIRST, merchant_name NULLS FIRST,
     customer_id NULLS FIRST, currency NULLS FIRST, status NULLS FIRST, transaction_type NULLS FIRST,
     payment_method NULLS FIRST, failure_reason NULLS FIRST, device_id NULLS FIRST, ip_address NULLS FIRST,
     source_system NULLS FIRST) AS rn
  FROM parsed WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND amount >= 0) WHERE rn = 1"""

TRIAGE_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT r.*, {_AMOUNT} AS a, upper({_trim('currency')}) AS cur, CAST({_TS} AS DATE) AS d, m.business_category AS cat
  FROM txn_raw r LEFT JOIN merchant_dim m ON m.merchant_id = {_trim('r.merchant_id')}),
f AS (SELECT *,
  {_BLANK.format(c='transaction_id')} AS q1, coalesce(a < 0, false) AS q2,
  NOT coalesce(cur IN ('INR', 'USD', 'EUR'), false) AS q3, coalesce(d > DATE '2026-06-30', false) AS q4,
  coalesce(a > 500000 AND (cat IS NULL OR cat NOT IN ('JEWELLERY', 'TRAVEL')), false) AS fl FROM t)
SELECT transaction_id, amount, currency, txn_ts, merchant_id, ingestion_timestamp,
  CASE WHEN q1 OR q2 OR q3 OR q4 THEN 'QUARANTINE' WHEN fl THEN 'FLAG' ELSE 'PASS' END AS verdict,
  nullif(concat_ws(', ', CASE WHEN q1 THEN 'NULL_ID' END, CASE WHEN q2 THEN 'NEGATIVE_AMOUNT' END,
    CASE WHEN q3 THEN 'UNKNOWN_CURRENCY' END, CASE WHEN q4 THEN 'FUTURE_DATE' END, CASE WHEN fl THEN 'LARGE_AMOUNT' END), '') AS reasons
FROM f"""

_LEDGER = """CAST(coalesce(sum(a) FILTER (WHERE a > 0 AND (t IN ('PURCHASE', 'SUCCESS') OR t IS NULL)), 0) AS DECIMAL(38,2)) AS gross,
  CAST(coalesce(sum(a) FILTER (WHERE a < 0 OR t = 'REFUND'), 0) AS DECIMAL(38,2)) AS refunds,
  CAST(coalesce(sum(a), 0) AS DECIMAL(38,2)) AS net,
  count(*) FILTER (WHERE t = 'PURCHASE') AS purchase_count, count(*) FILTER (WHERE t = 'CHARGEBACK') AS chargeback_count,
  count(*) FILTER (WHERE abs(a) > 100000) AS high_value_count"""

LEDGER_METRICS_SQL = f"""SELECT {_LEDGER} FROM (SELECT {_AMOUNT} AS a, upper({_trim('transaction_type')}) AS t FROM txn_raw)"""


def _remediation_sql(mode: str) -> str:
    amount = "CASE WHEN a < 0 THEN abs(a) ELSE a END" if mode == "abs" else "a"
    ttype = ("t" if mode == "abs" else
             "CASE WHEN a < 0 AND t IS NOT NULL AND t NOT IN ('REFUND', 'CHARGEBACK') THEN 'REFUND' ELSE t END")
    return f"""{_RULES_SQL},
s1 AS (SELECT {_trim('transaction_id')} AS transaction_id, customer_id, merchant_name, {_AMOUNT} AS a, txn_ts,
         ingestion_timestamp, upper({_trim('transaction_type')}) AS t, payment_method, source_system
       FROM txn_raw WHERE NOT {_BLANK.format(c='transaction_id')}),
s2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
         ingestion_timestamp DESC NULLS LAST, a DESC NULLS LAST, txn_ts DESC NULLS LAST, customer_id NULLS FIRST,
         merchant_name NULLS FIRST, t NULLS FIRST, payment_method NULLS FIRST, source_system NULLS FIRST) AS rn FROM s1)
       WHERE rn = 1),
s3 AS (SELECT transaction_id,
         CASE WHEN {_BLANK.format(c='customer_id')} THEN 'GUEST' ELSE {_trim('customer_id')} END AS customer_id,
         CASE WHEN {_BLANK.format(c='merchant_name')} THEN 'UNKNOWN' ELSE merchant_name END AS merchant_name,
         a, {_TS} AS ts, t, payment_method, source_system FROM s2),
s4 AS (SELECT * FROM s3 WHERE NOT coalesce(ts >= TIMESTAMP '2099-01-01 00:00:00', false)),
best AS (SELECT name, canon FROM (
         SELECT n.name, r.canon, row_number() OVER (PARTITION BY n.name ORDER BY length(r.canon) DESC, r.canon) AS rn
         FROM (SELECT DISTINCT merchant_name AS name FROM s4) n
         JOIN rules r ON starts_with(upper({_trim('n.name')}), upper(r.canon))) WHERE rn = 1),
s5 AS (SELECT s4.* EXCLUDE (merchant_name), coalesce(best.canon, {_trim('s4.merchant_name')}) AS merchant_name
       FROM s4 LEFT JOIN best ON s4.merchant_name = best.name),
s6 AS (SELECT transaction_id, customer_id, merchant_name, {amount} AS transaction_amount, ts AS transaction_timestamp,
         {ttype} AS transaction_type, payment_method, source_system, 'CLEANED' AS remediation_status FROM s5)
"""


LEDGER_REMEDIATION_SQL = f"""WITH {_remediation_sql('reclassify')}
SELECT * FROM s6 WHERE NOT coalesce(abs(transaction_amount) > 100000, false)"""

REMEDIATION_IMPACT_SQL = f"""
SELECT 'RAW' AS variant, {_LEDGER} FROM (SELECT {_AMOUNT} AS a, upper({_trim('transaction_type')}) AS t FROM txn_raw)
UNION ALL
SELECT 'RECLASSIFY', {_LEDGER} FROM (WITH {_remediation_sql('reclassify')}
  SELECT transaction_amount AS a, transaction_type AS t FROM s6 WHERE NOT coalesce(abs(transaction_amount) > 100000, false))
UNION ALL
SELECT 'ABS', {_LEDGER} FROM (WITH {_remediation_sql('abs')}
  SELECT transaction_amount AS a, transaction_type AS t FROM s6 WHERE NOT coalesce(abs(transaction_amount) > 100000, false))"""

RULE_SUITE_RESULTS_SQL = f"""WITH {SILVER_SQL}
SELECT 'R1' AS rule_id, 'not_null' AS rule_type, 'customer_id' AS column_name, 'CRITICAL' AS severity,
       count(*) FILTER (WHERE customer_id IS NULL) AS failed_count,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed, CAST(NULL AS DOUBLE) AS metric_value FROM silver
UNION ALL
SELECT 'R2', 'unique', 'transaction_id', 'CRITICAL', coalesce(sum(n) FILTER (WHERE n > 1), 0),
       coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0, NULL
  FROM (SELECT transaction_id, count(*) AS n FROM silver GROUP BY 1)
UNION ALL
SELECT 'R3', 'between', 'amount', 'WARNING', count(*) FILTER (WHERE NOT coalesce(amount BETWEEN 0 AND 1000000, false)),
       count(*) FILTER (WHERE NOT coalesce(amount BETWEEN 0 AND 1000000, false)) = 0, NULL FROM silver
UNION ALL
SELECT 'R4', 'in_set', 'status', 'WARNING',
       count(*) FILTER (WHERE NOT coalesce(status IN ('COMPLETED', 'FAILED', 'PENDING'), false)),
       count(*) FILTER (WHERE NOT coalesce(status IN ('COMPLETED', 'FAILED', 'PENDING'), false)) = 0, NULL FROM silver
UNION ALL
SELECT 'R5', 'regex', 'merchant_id', 'WARNING',
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(merchant_id, '^M[0-9]{{9}}'), false)),
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(merchant_id, '^M[0-9]{{9}}'), false)) = 0, NULL FROM silver
UNION ALL
SELECT 'R6', 'aggregate', NULL, 'WARNING', CASE WHEN count(*) BETWEEN 1 AND 1e12 THEN 0 ELSE 1 END,
       count(*) BETWEEN 1 AND 1e12, CAST(count(*) AS DOUBLE) FROM silver
UNION ALL
SELECT 'R7', 'aggregate', 'amount', 'WARNING', CASE WHEN coalesce(avg(amount) BETWEEN 100 AND 5000, false) THEN 0 ELSE 1 END,
       coalesce(avg(amount) BETWEEN 100 AND 5000, false), CAST(avg(CAST(amount AS DOUBLE)) AS DOUBLE) FROM silver
UNION ALL
SELECT 'R8', 'aggregate', 'amount', 'WARNING', CASE WHEN coalesce(min(amount) >= 0, false) THEN 0 ELSE 1 END,
       coalesce(min(amount) >= 0, false), CAST(min(amount) AS DOUBLE) FROM silver
UNION ALL
SELECT 'R9', 'not_null', 'gateway_ref', 'WARNING', NULL, false, NULL"""

DOMAIN_VIOLATIONS_SQL = f"""WITH {SILVER_SQL},
v AS (
  SELECT transaction_id, 'UPI_LIMIT' AS violation, * EXCLUDE (transaction_id) FROM silver WHERE payment_method = 'UPI' AND amount > 100000
  UNION ALL SELECT transaction_id, 'FUTURE_DATE', * EXCLUDE (transaction_id) FROM silver WHERE transaction_date > DATE '2026-06-30'
  UNION ALL SELECT transaction_id, 'UNKNOWN_STATUS', * EXCLUDE (transaction_id) FROM silver
            WHERE NOT coalesce(status IN ('COMPLETED', 'FAILED', 'PENDING'), false)
  UNION ALL SELECT transaction_id, 'UNKNOWN_MERCHANT', * EXCLUDE (transaction_id) FROM silver WHERE quality_flag = 'UNMATCHED'
  UNION ALL SELECT transaction_id, 'ZERO_COMPLETED', * EXCLUDE (transaction_id) FROM silver WHERE status = 'COMPLETED' AND amount = 0)
SELECT transaction_id, violation, amount, status, payment_method, transaction_date, merchant_id FROM v"""
