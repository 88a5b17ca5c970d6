"""Monitoring jobs over silver transactions and the feed: drift, scorecards, service-level alerts,
settlement reconciliation and repeatable samples."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.drift import drift_report, psi, side_profile, value_set_drift
from ..operators.topk import hash_sample
from ..sources import sinks
from ..sources.tables import read_partition, read_table
from ..session import new_run_dir, table_dir
from .silver import SILVER_COLUMNS, SILVER_SQL, load_silver, parse_feed

BASELINE_MONTH = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
CURRENT_MONTH = (dt.date(2026, 6, 1), dt.date(2026, 6, 30))

VALUE_SET_COLUMNS = ("status", "transaction_type", "payment_method", "currency", "category", "city", "quality_flag")
DRIFT_NUMERIC = ("amount",)
DRIFT_CATEGORICAL = ("status", "payment_method", "currency", "category", "quality_flag")
COMPARE_COLUMNS = ("amount", "status", "payment_method", "currency", "category")


def month(silver: DataFrame, bounds) -> DataFrame:
    return silver.where(F.col("transaction_date").between(F.lit(bounds[0]), F.lit(bounds[1])))


def build_value_set_drift(spark: SparkSession, root: str) -> DataFrame:
    silver = load_silver(spark, root)
    return value_set_drift(month(silver, BASELINE_MONTH), month(silver, CURRENT_MONTH), VALUE_SET_COLUMNS)


def build_distribution_drift_monitor(spark: SparkSession, root: str, run_date=CURRENT_MONTH[1]) -> DataFrame:
    """PSI drift report of June against January, saved under the run date in the shared folder."""
    silver = load_silver(spark, root)
    report = drift_report(month(silver, BASELINE_MONTH), month(silver, CURRENT_MONTH), DRIFT_NUMERIC,
                          DRIFT_CATEGORICAL)
    folder = new_run_dir(spark, "drift_reports")
    report.withColumn("run_date", F.lit(run_date)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(folder)
    return spark.read.parquet(folder).where(F.col("run_date") == F.lit(run_date)).drop("run_date")


def compare_datasets(left: DataFrame, right: DataFrame, columns=COMPARE_COLUMNS, numeric=DRIFT_NUMERIC) -> DataFrame:
    """Side-by-side NULL rate, cardinality, mean (numeric columns) and PSI per column."""
    prof = side_profile(left, right, columns, numeric)

    def side(name):
        p = prof.where(F.col("side") == name)
        return p.select("column_name",
                        F.coalesce(F.try_divide(F.col("nulls") * 100.0, F.col("rows").cast("double")), F.lit(0.0))
                        .alias(f"{name}_null_pct"),
                        F.col("distinct").cast("long").alias(f"{name}_distinct"),
                        F.col("mean").alias(f"{name}_mean"))

    categorical = [c for c in columns if c not in numeric]
    scores = psi(left, right, [c for c in columns if c in numeric], categorical)
    names = left.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    l, r = side("baseline"), side("current")
    out = names.join(l, "column_name", "left").join(r, "column_name", "left").join(scores, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("baseline_null_pct", F.lit(0.0)).alias("left_null_pct"),
        F.coalesce("current_null_pct", F.lit(0.0)).alias("right_null_pct"),
        F.coalesce("baseline_distinct", F.lit(0)).cast("long").alias("left_distinct"),
        F.coalesce("current_distinct", F.lit(0)).cast("long").alias("right_distinct"),
        F.col("baseline_mean").alias("left_mean"), F.col("current_mean").alias("right_mean"), "psi")


def build_compare_datasets(spark: SparkSession, root: str) -> DataFrame:
    silver = load_silver(spark, root)
    return compare_datasets(month(silver, BASELINE_MONTH), month(silver, CURRENT_MONTH))


def _null_counts(columns) -> list[Column]:
    return [F.count(F.lit(1)).alias("row_count"), F.count_distinct("transaction_id").alias("_ids"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]]


def _scored(counts: DataFrame, columns, expected_columns) -> DataFrame:
    """Scorecards from rows with a run_date and the columns of ``_null_counts``."""
    rate = {c: F.coalesce(F.try_divide(F.col(f"_n{i}") * 100.0, F.col("row_count").cast("double")), F.lit(0.0))
            for i, c in enumerate(columns)}
    dup = F.coalesce(F.try_divide((F.col("row_count") - F.col("_ids")).cast("double"),
                                  F.col("row_count").cast("double")), F.lit(0.0))
    match = 1 if all(c in columns for c in expected_columns) else 0
    completeness = F.lit(1.0) - (sum(rate.values(), F.lit(0.0)) / F.lit(float(len(columns)))) / 100.0
    uniqueness = F.lit(1.0) - dup
    return counts.select(
        "run_date", "row_count",
        F.create_map(*[x for c in columns for x in (F.lit(c), rate[c])]).alias("null_rates"),
        dup.alias("duplicate_rate"), F.lit(match).cast("int").alias("schema_match"),
        completeness.alias("completeness"), uniqueness.alias("uniqueness"),
        (F.lit(100.0) * (completeness + uniqueness + F.lit(float(match))) / 3.0).alias("overall_quality_score"))


def quality_scorecard(rows: DataFrame, expected_columns, run_date) -> DataFrame:
    """One scorecard row: NULL rate per column, duplicate rate, schema match and overall score."""
    counts = rows.agg(*_null_counts(rows.columns)).withColumn("run_date", F.lit(run_date))
    return _scored(counts, rows.columns, expected_columns)


def daily_scorecards(rows: DataFrame, expected_columns) -> DataFrame:
    """The scorecard of every transaction date, in one pass."""
    dated = rows.where(F.col("transaction_date").isNotNull())
    counts = dated.groupBy(F.col("transaction_date").alias("run_date")).agg(*_null_counts(rows.columns))
    return _scored(counts, rows.columns, expected_columns)


def record_scorecards(cards: DataFrame, path: str) -> DataFrame:
    """Add scorecards to the table at ``path``, replacing those of the same dates, and return the whole table."""
    return sinks.stored(cards, path, "run_date")


def scorecard_history(table: DataFrame) -> DataFrame:
    """Scorecards with the score of the date before and the change since; one row per date is put in order."""
    before = F.lag("overall_quality_score").over(Window.orderBy("run_date"))
    return table.withColumn("previous_score", before).select(
        "run_date", "row_count", "duplicate_rate", "schema_match", "completeness", "uniqueness", "overall_quality_score",
        "previous_score", F.round(F.col("overall_quality_score") - F.col("previous_score"), 6).alias("score_change"))


SCORECARD_DATE = dt.date(2026, 6, 30)


def build_quality_scorecard(spark: SparkSession, root: str, run_date=SCORECARD_DATE) -> DataFrame:
    """Score silver rows of the run date and add the row to the scorecard table that all runs over ``root`` share."""
    silver = load_silver(spark, root)
    card = quality_scorecard(silver.where(F.col("transaction_date") == F.lit(run_date)), SILVER_COLUMNS, run_date)
    table = table_dir(spark, root, "quality_scorecards")
    record_scorecards(card, table)
    return read_partition(spark, table, "run_date", run_date).select(*card.columns)


def build_quality_scorecard_history(spark: SparkSession, root: str) -> DataFrame:
    """Score every date of silver, one month per run into the same table, and return the table with changes in score."""
    folder = new_run_dir(spark, "scorecard_history")
    silver = sinks.stored(load_silver(spark, root), os.path.join(folder, "silver"), "transaction_date")
    table = os.path.join(folder, "scorecards")
    first_day = F.trunc("transaction_date", "month")
    months = [row[0] for row in silver.where(F.col("transaction_date").isNotNull()).select(first_day).distinct().collect()]
    cards = daily_scorecards(silver, SILVER_COLUMNS)
    history = record_scorecards(cards.limit(0), table)
    for start in sorted(months):
        history = record_scorecards(cards.where(F.col("run_date").between(F.lit(start), F.last_day(F.lit(start)))), table)
    return scorecard_history(history)


SAMPLE_SEED = "drift-2026"


def build_sample_transactions(spark: SparkSession, root: str) -> DataFrame:
    silver = load_silver(spark, root)
    return hash_sample(silver, "transaction_id", 1000, SAMPLE_SEED).select(
        "transaction_id", "sample_hash", "amount", "status", "transaction_date")


# --- settlements -----------------------------------------------------------------------------

def reconcile(ledger: DataFrame, settlements: DataFrame, tolerance: float = 1.00) -> DataFrame:
    """Each completed purchase against its settlements: matched within tolerance, disputed or missing.

    Settlements are aggregated per transaction first (sum, and the gateway of the earliest
    settlement), so the ledger join sees at most one row per id.
    """
    per_txn = settlements.groupBy("transaction_id").agg(
        F.sum("settled_amount").cast("decimal(28,2)").alias("settled_amount"),
        F.min_by("gateway", F.struct("settled_at", "settlement_id")).alias("gateway"))
    rows = ledger.select("transaction_id", F.col("amount").alias("ledger_amount")).join(per_txn, "transaction_id", "left")
    diff = (F.col("settled_amount") - F.col("ledger_amount")).cast("decimal(28,2)")
    status = (F.when(F.col("settled_amount").isNull(), "missing")
              .when(F.abs(diff) <= F.lit(tolerance), "matched").otherwise("disputed"))
    return rows.select("transaction_id", "gateway", "ledger_amount", "settled_amount", diff.alias("difference"),
                       status.alias("recon_status"))


def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Per gateway: rows by status and net variance (sum of differences)."""
    return recon.groupBy("gateway").agg(
        *[F.count_if(F.col("recon_status") == s).alias(f"{s}_count") for s in ("matched", "disputed", "missing")],
        F.coalesce(F.sum("difference"), F.lit(0)).cast("decimal(38,2)").alias("net_variance"))


def unmatched_settlements(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Settlements naming no ledger row."""
    return settlements.join(ledger.select("transaction_id"), "transaction_id", "left_anti").select(*settlements.columns)


def completed_purchases(silver: DataFrame) -> DataFrame:
    return silver.where((F.col("status") == "COMPLETED") & (F.col("transaction_type") == "PURCHASE"))


def build_settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(completed_purchases(load_silver(spark, root)), read_table(spark, root, "settlements"))


# Processing fee rate per payment method.
FEE_RATES = (("CREDIT_CARD", 0.02), ("DEBIT_CARD", 0.015), ("UPI", 0.0))


def fee_analysis(silver: DataFrame, rates=FEE_RATES) -> DataFrame:
    """Daily completed volume per method with fees from the rate lookup and revenue after fees.

    The rate lookup has one row per method (a fixed, tiny table), so it is broadcast.
    """
    lookup = silver.sparkSession.createDataFrame(list(rates), "payment_method string, fee_rate double")
    per = (silver.where((F.col("status") == "COMPLETED") & F.col("transaction_date").isNotNull())
           .groupBy("transaction_date", "payment_method")
           .agg(F.count(F.lit(1)).alias("txn_volume"), F.sum("amount").alias("_gross")))
    return per.join(F.broadcast(lookup), "payment_method").select(
        "transaction_date", "payment_method", "txn_volume", F.col("_gross").cast("double").alias("gross_amount"),
        "fee_rate", (F.col("_gross").cast("double") * F.col("fee_rate")).alias("fee_amount"),
        (F.col("_gross").cast("double") - F.col("_gross").cast("double") * F.col("fee_rate")).alias("effective_revenue"))


def build_fee_analysis(spark: SparkSession, root: str) -> DataFrame:
    return fee_analysis(load_silver(spark, root))


# --- service-level alerts --------------------------------------------------------------------

ALERT_AS_OF = dt.datetime(2026, 7, 6, 6, 0, tzinfo=dt.timezone.utc)


def slo_alerts(raw: DataFrame, silver: DataFrame, as_of=ALERT_AS_OF, min_rows: int = 1000, max_rows: int = 100000,
               merchant_window=(dt.date(2026, 6, 24), dt.date(2026, 6, 30)), min_merchant_rows: int = 10,
               merchant_failure_pct: float = 30.0) -> DataFrame:
    """CRITICAL / WARNING / INFO alerts on freshness, load quality, volume, merchant failures and new
    payment methods. Each rule is an aggregate; the fired ones are unioned."""
    load_day = F.to_date("ingestion_timestamp")
    latest_day = raw.agg(F.max(load_day).alias("_day"), F.max("ingestion_timestamp").alias("_max_ts"))
    tagged = raw.join(F.broadcast(latest_day), how="inner").withColumn("_latest", load_day == F.col("_day"))
    parsed = parse_feed(tagged.select(*raw.columns, "_latest", "_max_ts"))
    valid_flag = (F.col("transaction_id").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") >= 0))
    load = parsed.agg(
        F.max("_max_ts").alias("max_ts"),
        F.count_if(F.col("_latest")).alias("rows"),
        F.count_if(F.col("_latest") & valid_flag).alias("valid"))
    hours = (F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds(F.col("max_ts"))) / 3600.0
    share = F.try_divide(F.col("valid") * 100.0, F.col("rows").cast("double"))
    rows = F.col("rows").cast("double")
    near = (rows <= F.lit(min_rows * 1.1)) | (rows >= F.lit(max_rows * 0.9))
    out_of_bounds = (rows < min_rows) | (rows > max_rows)
    def alert(rule, severity, value):
        return F.struct(F.lit(rule).alias("rule"), severity.alias("severity"), F.lit("txn_raw").alias("subject"),
                        value.cast("double").alias("metric_value"))

    load_alerts = load.select(F.explode(F.array(
        alert("FRESHNESS", F.when(hours > 24, "CRITICAL"), hours),
        alert("QUALITY", F.when(share < 99.9, "CRITICAL").when(share < 99.95, "WARNING"), share),
        alert("VOLUME", F.when(out_of_bounds, "CRITICAL").when(near, "INFO"), rows),
    )).alias("a")).select("a.*").where(F.col("severity").isNotNull())
    merchants = (silver.where(F.col("transaction_date").between(F.lit(merchant_window[0]), F.lit(merchant_window[1]))
                              & F.col("merchant_id").isNotNull())
                 .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_if(F.col("status") == "FAILED").alias("f"))
                 .withColumn("rate", F.col("f") * 100.0 / F.col("n"))
                 .where((F.col("n") >= min_merchant_rows) & (F.col("rate") > merchant_failure_pct))
                 .select(F.lit("MERCHANT_FAILURE").alias("rule"), F.lit("WARNING").alias("severity"),
                         F.col("merchant_id").alias("subject"), F.col("rate").alias("metric_value")))
    valid_methods = parsed.where(valid_flag & F.col("payment_method").isNotNull())
    latest_methods = valid_methods.where("_latest").select("payment_method").distinct()
    earlier_methods = parsed.where(~F.col("_latest") & F.col("payment_method").isNotNull()).select("payment_method").distinct()
    new_methods = (latest_methods.join(earlier_methods, "payment_method", "left_anti")
                   .select(F.lit("NEW_METHOD").alias("rule"), F.lit("INFO").alias("severity"),
                           F.col("payment_method").alias("subject"), F.lit(None).cast("double").alias("metric_value")))
    return load_alerts.unionByName(merchants).unionByName(new_methods)


def build_slo_alerts(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "txn_raw")
    return slo_alerts(raw, load_silver(spark, root))


# --- settled amounts against the agreed thresholds -------------------------------------------

def merchant_sla_breaches(silver: DataFrame, settlements: DataFrame, merchants: DataFrame,
                          as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Merchant-days with completed purchases whose settled amount is below the merchant's threshold.

    Every settled payout of a day's purchases counts on that day, whenever it was paid.
    """
    purchases = (silver.where((F.col("status") == "COMPLETED") & (F.col("transaction_type") == "PURCHASE")
                              & (F.col("transaction_date") <= F.lit(as_of)))
                 .select("transaction_id", "merchant_id", "transaction_date"))
    settled = (settlements.where(F.col("settlement_status") == "SETTLED")
               .groupBy("transaction_id").agg(F.sum("settled_amount").alias("settled")))
    days = (purchases.join(settled, "transaction_id", "left").groupBy("merchant_id", "transaction_date")
            .agg(F.count("*").alias("purchase_count"),
                 F.coalesce(F.sum("settled"), F.lit(0)).cast("decimal(28,2)").alias("settled_amount")))
    return (days.join(merchants.select("merchant_id", "sla_threshold_inr"), "merchant_id")
            .where(F.col("settled_amount") < F.col("sla_threshold_inr"))
            .withColumn("shortfall", (F.col("sla_threshold_inr") - F.col("settled_amount")).cast("decimal(28,2)")))


def build_merchant_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Breaches over all merchants and days."""
    return merchant_sla_breaches(load_silver(spark, root), read_table(spark, root, "settlements"),
                                 read_table(spark, root, "merchant_dim"))


MERCHANT_SLA_BREACHES_SQL = f"""
WITH {SILVER_SQL},
p AS (SELECT s.merchant_id, s.transaction_date, s.transaction_id, m.sla_threshold_inr AS due
      FROM silver s JOIN merchant_dim m ON m.merchant_id = s.merchant_id
      WHERE s.status = 'COMPLETED' AND s.transaction_type = 'PURCHASE' AND s.transaction_date <= DATE '2026-06-30'),
d AS (SELECT p.merchant_id, p.transaction_date, count(DISTINCT p.transaction_id) AS n, any_value(p.due) AS due,
        coalesce(sum(t.settled_amount), 0) AS paid
      FROM p LEFT JOIN settlements t ON t.transaction_id = p.transaction_id AND t.settlement_status = 'SETTLED' GROUP BY ALL)
SELECT merchant_id, transaction_date, n AS purchase_count, paid AS settled_amount, due AS sla_threshold_inr,
  due - paid AS shortfall FROM d WHERE paid < due"""


# --- inserts of new keys ---------------------------------------------------------------------

INSERT_BATCH_FROM = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def build_insert_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Persist silver of the loads before the cut-off, then append only the ids that silver of the
    later loads adds; existing rows always win."""
    from .silver import silver_transactions
    raw = read_table(spark, root, "txn_raw")
    merchants = read_table(spark, root, "merchant_dim")
    cols = ["transaction_id", "amount", "status", "merchant_id", "transaction_date", "ingestion_timestamp"]
    target = silver_transactions(raw.where(F.col("ingestion_timestamp") < F.lit(INSERT_BATCH_FROM)), merchants)
    batch = silver_transactions(raw.where(F.col("ingestion_timestamp") >= F.lit(INSERT_BATCH_FROM)), merchants)
    path = os.path.join(new_run_dir(spark, "silver_target"), "table")
    target.select(*cols).write.mode("overwrite").parquet(path)
    sinks.insert_if_absent(spark, batch.select(*cols), path, "transaction_id")
    return spark.read.parquet(path).select(*cols)


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

VALUE_SET_DRIFT_SQL = f"""WITH {SILVER_SQL},
b AS (SELECT * FROM silver WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'),
c AS (SELECT * FROM silver WHERE transaction_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'),
lb AS (SELECT DISTINCT column_name, value FROM (SELECT status, transaction_type, payment_method, currency, category, city,
         quality_flag FROM b) UNPIVOT (value FOR column_name IN (status, transaction_type, payment_method, currency,
         category, city, quality_flag))),
lc AS (SELECT DISTINCT column_name, value FROM (SELECT status, transaction_type, payment_method, currency, category, city,
         quality_flag FROM c) UNPIVOT (value FOR column_name IN (status, transaction_type, payment_method, currency,
         category, city, quality_flag))),
names AS (SELECT unnest(['status', 'transaction_type', 'payment_method', 'currency', 'category', 'city', 'quality_flag']) AS column_name),
r AS (SELECT n.column_name,
        coalesce((SELECT list_sort(list(value)) FROM lc WHERE lc.column_name = n.column_name
                  AND NOT EXISTS (SELECT 1 FROM lb WHERE lb.column_name = lc.column_name AND lb.value = lc.value)), []) AS added_values,
        coalesce((SELECT list_sort(list(value)) FROM lb WHERE lb.column_name = n.column_name
                  AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.column_name = lb.column_name AND lc.value = lb.value)), []) AS lost_values
      FROM names n)
SELECT column_name, added_values, lost_values, len(added_values) > 0 OR len(lost_values) > 0 AS drifted,
       sum(CASE WHEN len(added_values) > 0 OR len(lost_values) > 0 THEN 1 ELSE 0 END) OVER () / 7.0 AS drifted_share
FROM r"""

_PSI_CTE = f"""{SILVER_SQL},
b AS (SELECT * FROM silver WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'),
c AS (SELECT * FROM silver WHERE transaction_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'),
rng AS (SELECT min(CAST(amount AS DOUBLE)) AS lo, max(CAST(amount AS DOUBLE)) AS hi FROM b),
sides AS (SELECT 'b' AS side, * FROM b UNION ALL SELECT 'c', * FROM c),
bins AS (
  SELECT side, 'amount' AS column_name,
    CAST(CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor(10 * (CAST(amount AS DOUBLE) - lo) / (hi - lo)), 0), 9) END AS VARCHAR) AS bin
    FROM sides, rng WHERE amount IS NOT NULL
  UNION ALL SELECT side, 'status', coalesce(status, '<null>') FROM sides
  UNION ALL SELECT side, 'payment_method', coalesce(payment_method, '<null>') FROM sides
  UNION ALL SELECT side, 'currency', coalesce(currency, '<null>') FROM sides
  UNION ALL SELECT side, 'category', coalesce(category, '<null>') FROM sides
  UNION ALL SELECT side, 'quality_flag', coalesce(quality_flag, '<null>') FROM sides),
cnt AS (SELECT column_name, side, bin, count(*) AS n FROM bins GROUP BY 1, 2, 3),
sh AS (SELECT column_name, side, bin, n / sum(n) OVER (PARTITION BY column_name, side) AS share FROM cnt),
pb AS (SELECT column_name, bin,
         greatest(coalesce(sum(share) FILTER (WHERE side = 'b'), 0), 1e-6) AS bs,
         greatest(coalesce(sum(share) FILTER (WHERE side = 'c'), 0), 1e-6) AS cs FROM sh GROUP BY 1, 2),
psi AS (SELECT column_name, sum((cs - bs) * ln(cs / bs)) AS psi FROM pb GROUP BY 1)"""

DISTRIBUTION_DRIFT_MONITOR_SQL = f"""WITH {_PSI_CTE},
names AS (SELECT unnest(['amount', 'status', 'payment_method', 'currency', 'category', 'quality_flag']) AS column_name),
s AS (SELECT n.column_name, coalesce(p.psi, 0.0) AS psi FROM names n LEFT JOIN psi p ON n.column_name = p.column_name)
SELECT column_name, psi, psi >= 0.2 AS drifted, sum(CASE WHEN psi >= 0.2 THEN 1 ELSE 0 END) OVER () / 6.0 AS drifted_share,
       sum(CASE WHEN psi >= 0.2 THEN 1 ELSE 0 END) OVER () / 6.0 >= 0.5 AS dataset_drift FROM s"""

COMPARE_DATASETS_SQL = f"""WITH {_PSI_CTE},
prof AS (
  SELECT side, 'amount' AS column_name, count(*) AS rows, count(*) - count(amount) AS nulls, count(DISTINCT amount) AS d,
         avg(CAST(amount AS DOUBLE)) AS mean FROM sides GROUP BY side
  UNION ALL SELECT side, 'status', count(*), count(*) - count(status), count(DISTINCT status), NULL FROM sides GROUP BY side
  UNION ALL SELECT side, 'payment_method', count(*), count(*) - count(payment_method), count(DISTINCT payment_method), NULL
            FROM sides GROUP BY side
  UNION ALL SELECT side, 'currency', count(*), count(*) - count(currency), count(DISTINCT currency), NULL FROM sides GROUP BY side
  UNION ALL SELECT side, 'category', count(*), count(*) - count(category), count(DISTINCT category), NULL FROM sides GROUP BY side),
names AS (SELECT unnest(['amount', 'status', 'payment_method', 'currency', 'category']) AS column_name)
SELECT n.column_name,
  coalesce(100.0 * l.nulls / l.rows, 0.0) AS left_null_pct, coalesce(100.0 * r.nulls / r.rows, 0.0) AS right_null_pct,
  coalesce(l.d, 0) AS left_distinct, coalesce(r.d, 0) AS right_distinct, l.mean AS left_mean, r.mean AS right_mean,
  coalesce(p.psi, 0.0) AS psi
FROM names n LEFT JOIN prof l ON l.column_name = n.column_name AND l.side = 'b'
LEFT JOIN prof r ON r.column_name = n.column_name AND r.side = 'c' LEFT JOIN psi p ON p.column_name = n.column_name"""

SAMPLE_TRANSACTIONS_SQL = f"""WITH {SILVER_SQL}
SELECT transaction_id, md5('drift-2026' || transaction_id) AS sample_hash, amount, status, transaction_date
FROM silver ORDER BY sample_hash, transaction_id LIMIT 1000"""

SETTLEMENT_RECONCILIATION_SQL = f"""WITH {SILVER_SQL},
s AS (SELECT transaction_id, sum(settled_amount) AS settled_amount,
        arg_min(gateway, (settled_at, settlement_id)) AS gateway FROM settlements GROUP BY 1)
SELECT l.transaction_id, s.gateway, l.amount AS ledger_amount, CAST(s.settled_amount AS DECIMAL(28,2)) AS settled_amount,
  CAST(s.settled_amount - l.amount AS DECIMAL(28,2)) AS difference,
  CASE WHEN s.settled_amount IS NULL THEN 'missing' WHEN abs(s.settled_amount - l.amount) <= 1.00 THEN 'matched'
       ELSE 'disputed' END AS recon_status
FROM silver l LEFT JOIN s ON l.transaction_id = s.transaction_id
WHERE l.status = 'COMPLETED' AND l.transaction_type = 'PURCHASE'"""

FEE_ANALYSIS_SQL = f"""WITH {SILVER_SQL},
rates AS (SELECT * FROM (VALUES ('CREDIT_CARD', 0.02), ('DEBIT_CARD', 0.015), ('UPI', 0.0)) t(payment_method, fee_rate)),
g AS (SELECT transaction_date, payment_method, count(*) AS txn_volume, CAST(sum(amount) AS DOUBLE) AS gross_amount
      FROM silver WHERE status = 'COMPLETED' AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT g.transaction_date, g.payment_method, txn_volume, gross_amount, CAST(fee_rate AS DOUBLE) AS fee_rate,
  gross_amount * CAST(fee_rate AS DOUBLE) AS fee_amount, gross_amount - gross_amount * CAST(fee_rate AS DOUBLE) AS effective_revenue
FROM g JOIN rates r ON g.payment_method = r.payment_method"""

QUALITY_SCORECARD_SQL = f"""WITH {SILVER_SQL},
d AS (SELECT * FROM silver WHERE transaction_date = DATE '2026-06-30'),
a AS (SELECT count(*) AS n, count(DISTINCT transaction_id) AS ids,
  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in SILVER_COLUMNS)} FROM d),
r AS (SELECT n, ids, {", ".join(f"CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * n_{c} / n END AS r_{c}" for c in SILVER_COLUMNS)},
        CASE WHEN n = 0 THEN 0.0 ELSE (n - ids) / n END AS dup FROM a)
SELECT DATE '2026-06-30' AS run_date, n AS row_count,
  MAP {{{", ".join(f"'{c}': r_{c}" for c in SILVER_COLUMNS)}}} AS null_rates,
  dup AS duplicate_rate, 1 AS schema_match,
  1 - ({" + ".join(f"r_{c}" for c in SILVER_COLUMNS)}) / {len(SILVER_COLUMNS)} / 100 AS completeness,
  1 - dup AS uniqueness,
  100 * ((1 - ({" + ".join(f"r_{c}" for c in SILVER_COLUMNS)}) / {len(SILVER_COLUMNS)} / 100) + (1 - dup) + 1) / 3 AS overall_quality_score
FROM r"""

SLO_ALERTS_SQL = f"""WITH {SILVER_SQL},
ld AS (SELECT max(CAST(ingestion_timestamp AS DATE)) AS day, max(ingestion_timestamp) AS mx FROM txn_raw),
p AS (SELECT parsed.*, CAST(parsed.ingestion_timestamp AS DATE) = ld.day AS latest,
        transaction_id IS NOT NULL AND amount IS NOT NULL AND amount >= 0 AS valid FROM parsed, ld),
lo AS (SELECT count(*) FILTER (WHERE latest) AS rows, count(*) FILTER (WHERE latest AND valid) AS v FROM p),
fr AS (SELECT (epoch(TIMESTAMPTZ '2026-07-06 06:00:00+00') - epoch(mx)) / 3600.0 AS h FROM ld),
alerts AS (
  SELECT 'FRESHNESS' AS rule, CASE WHEN h > 24 THEN 'CRITICAL' END AS severity, 'txn_raw' AS subject, h AS metric_value FROM fr
  UNION ALL SELECT 'QUALITY', CASE WHEN 100.0 * v / rows < 99.9 THEN 'CRITICAL' WHEN 100.0 * v / rows < 99.95 THEN 'WARNING' END,
    'txn_raw', 100.0 * v / rows FROM lo
  UNION ALL SELECT 'VOLUME', CASE WHEN rows < 1000 OR rows > 100000 THEN 'CRITICAL'
    WHEN rows <= 1100 OR rows >= 90000 THEN 'INFO' END, 'txn_raw', CAST(rows AS DOUBLE) FROM lo
  UNION ALL SELECT 'MERCHANT_FAILURE', 'WARNING', merchant_id, 100.0 * count(*) FILTER (WHERE status = 'FAILED') / count(*)
    FROM silver WHERE transaction_date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30' AND merchant_id IS NOT NULL
    GROUP BY merchant_id HAVING count(*) >= 10 AND 100.0 * count(*) FILTER (WHERE status = 'FAILED') / count(*) > 30
  UNION ALL SELECT DISTINCT 'NEW_METHOD', 'INFO', payment_method, CAST(NULL AS DOUBLE) FROM p
    WHERE latest AND valid AND payment_method IS NOT NULL
      AND payment_method NOT IN (SELECT payment_method FROM p WHERE NOT latest AND payment_method IS NOT NULL))
SELECT * FROM alerts WHERE severity IS NOT NULL"""

INSERT_NEW_KEYS_SQL = """
WITH t AS ({t}), b AS ({b})
SELECT * FROM t UNION ALL SELECT * FROM b WHERE transaction_id NOT IN (SELECT transaction_id FROM t)"""
_SILVER_COLS = "transaction_id, amount, status, merchant_id, transaction_date, ingestion_timestamp"
INSERT_NEW_KEYS_SQL = INSERT_NEW_KEYS_SQL.format(
    t=f"WITH {SILVER_SQL.replace('FROM txn_raw', 'FROM txn_raw WHERE ingestion_timestamp < TIMESTAMPTZ ' + chr(39) + '2026-04-01 00:00:00+00' + chr(39))} SELECT {_SILVER_COLS} FROM silver",
    b=f"WITH {SILVER_SQL.replace('FROM txn_raw', 'FROM txn_raw WHERE ingestion_timestamp >= TIMESTAMPTZ ' + chr(39) + '2026-04-01 00:00:00+00' + chr(39))} SELECT {_SILVER_COLS} FROM silver")


def build_settlement_gateway_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway: matched, disputed and missing purchases and the net variance."""
    recon = reconcile(completed_purchases(load_silver(spark, root)), read_table(spark, root, "settlements"))
    return reconciliation_summary(recon)


def build_unmatched_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settlements whose transaction is not a completed purchase in silver."""
    return unmatched_settlements(completed_purchases(load_silver(spark, root)), read_table(spark, root, "settlements"))


SETTLEMENT_GATEWAY_SUMMARY_SQL = f"""WITH r AS ({SETTLEMENT_RECONCILIATION_SQL})
SELECT gateway, count(*) FILTER (WHERE recon_status = 'matched') AS matched_count,
  count(*) FILTER (WHERE recon_status = 'disputed') AS disputed_count,
  count(*) FILTER (WHERE recon_status = 'missing') AS missing_count,
  CAST(coalesce(sum(difference), 0) AS DECIMAL(38,2)) AS net_variance
FROM r GROUP BY gateway"""

UNMATCHED_SETTLEMENTS_SQL = f"""WITH {SILVER_SQL}
SELECT * FROM settlements s WHERE NOT EXISTS (SELECT 1 FROM silver l WHERE l.transaction_id = s.transaction_id
  AND l.status = 'COMPLETED' AND l.transaction_type = 'PURCHASE')"""


QUALITY_SCORECARD_HISTORY_SQL = f"""WITH {SILVER_SQL},
a AS (SELECT transaction_date AS run_date, count(*) AS n, count(DISTINCT transaction_id) AS ids,
  ({" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in SILVER_COLUMNS)}) / {len(SILVER_COLUMNS)} / count(*) AS missing
  FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL),
s AS (SELECT run_date, n AS row_count, (n - ids) / n AS duplicate_rate, 1 AS schema_match, 1 - missing AS completeness,
  1 - (n - ids) / n AS uniqueness, 100 * ((1 - missing) + (1 - (n - ids) / n) + 1) / 3 AS overall_quality_score FROM a)
SELECT *, lag(overall_quality_score) OVER (ORDER BY run_date) AS previous_score,
  round(overall_quality_score - lag(overall_quality_score) OVER (ORDER BY run_date), 6) AS score_change FROM s"""
