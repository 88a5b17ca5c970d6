"""Payment reports over silver transactions: rollups, rankings, customer and merchant screens.

Every report is a declarative plan (filter → aggregate → optional join or window) so Catalyst
pushes filters into the scan, prunes columns and aggregates partially before each shuffle.
Rankings use ``orderBy().limit()`` (a top-k per task, then one small merge), never a global sort.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import pct, trim_any
from ..operators.topk import top_k_ranked
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from .gold import completed_revenue, count_where, merchant_performance
from .silver import SILVER_SQL, load_silver

AS_OF = dt.date(2026, 6, 30)


def _d(value) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


# --- rollups ---------------------------------------------------------------------------------

def daily_merchant_metrics(silver: DataFrame, method: str | None = None) -> DataFrame:
    """Count, total, failed count and mean amount per date and merchant, optionally one method."""
    rows = silver if method is None else silver.where(F.col("payment_method") == method)
    return rows.groupBy("transaction_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        count_where(F.col("status") == "FAILED").alias("failed_count"),
        F.avg("amount").cast("double").alias("avg_amount"),
    )


def compliance_summary(silver: DataFrame, limit: float = 50000) -> DataFrame:
    """Daily totals per payment method over all statuses, with rows above the review limit."""
    flagged = silver if "requires_review" in silver.columns else with_review_flag(silver, limit)
    return flagged.groupBy("transaction_date", "payment_method").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        count_where(F.col("requires_review")).alias("review_count"),
        F.coalesce(F.sum(F.when(F.col("requires_review"), F.col("amount"))), F.lit(0))
         .cast("decimal(28,2)").alias("review_amount"),
    )


def with_review_flag(silver: DataFrame, limit: float = 50000) -> DataFrame:
    """Row-level ``requires_review``: amount strictly above the limit."""
    return silver.withColumn("requires_review", F.coalesce(F.col("amount") > F.lit(limit), F.lit(False)))


def failure_rate_by(silver: DataFrame, dim: str = "payment_method") -> DataFrame:
    """Total rows, FAILED rows and failure rate per value of one dimension."""
    return silver.groupBy(dim).agg(
        F.count(F.lit(1)).alias("total_txns"),
        count_where(F.col("status") == "FAILED").alias("failed_txns"),
    ).withColumn("failure_rate_pct", pct(F.col("failed_txns"), F.col("total_txns")))


# Named measures a caller can group by any dimensions.
MEASURES = {
    "revenue": lambda: completed_revenue().cast("double"),
    "completed_count": lambda: count_where(F.col("status") == "COMPLETED"),
    "failed_count": lambda: count_where(F.col("status") == "FAILED"),
    "total_count": lambda: F.count(F.lit(1)),
    "failure_rate": lambda: pct(count_where(F.col("status") == "FAILED"), F.count(F.lit(1))),
}


def metrics(silver: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = tuple(MEASURES),
            where: Column | None = None) -> DataFrame:
    """Named payment measures grouped by caller-chosen dimensions (one global row for no dims)."""
    rows = silver if where is None else silver.where(where)
    return rows.groupBy(*by).agg(*[MEASURES[m]().alias(m) for m in measures])


# --- rankings --------------------------------------------------------------------------------

def top_merchants_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the highest completed revenue, ties to the smaller id."""
    per = silver.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "merchant_name").agg(
        completed_revenue().cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    return top_k_ranked(per, [F.col("revenue").desc(), F.col("merchant_id").asc()], k).select(
        "rank", "merchant_id", "merchant_name", "revenue", "txn_count")


def top_refund_rate_merchants(silver: DataFrame, merchants: DataFrame, as_of=AS_OF, k: int = 5) -> DataFrame:
    """Year-to-date REFUNDED share among REFUNDED, COMPLETED and FAILED rows, top k merchants."""
    as_of = _d(as_of)
    ytd = silver.where(
        (F.col("quality_flag") == "CLEAN")
        & F.col("status").isin("REFUNDED", "COMPLETED", "FAILED")
        & F.col("transaction_date").between(F.trunc(as_of, "year"), as_of)
    )
    counts = ytd.groupBy("merchant_id").agg(
        count_where(F.col("status") == "REFUNDED").alias("refund_count"),
        F.count(F.lit(1)).alias("total_count"))
    per = (counts.join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
           .withColumn("refund_rate_pct", pct(F.col("refund_count"), F.col("total_count"), scale=None)))
    return top_k_ranked(per, [F.col("refund_rate_pct").desc(), F.col("merchant_id").asc()], k).select(
        "rank", "merchant_id", "merchant_name", "refund_count", "total_count", "refund_rate_pct")


# --- customer screens ------------------------------------------------------------------------

def high_value_customers(silver: DataFrame, customers: DataFrame, minimum: float = 1000) -> DataFrame:
    """Customers whose completed spend is strictly above the minimum, with completed order count.

    The spend is aggregated first, so the customer join sees one row per customer.
    """
    spend = silver.where(F.col("status") == "COMPLETED").groupBy("customer_id").agg(
        F.sum("amount").alias("_spend"), F.count(F.lit(1)).alias("completed_orders"))
    return (spend.where(F.col("_spend") > F.lit(minimum))
            .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id")
            .select("customer_id", "customer_name", F.col("_spend").cast("double").alias("total_spend"),
                    "completed_orders"))


def repeat_failure_customers(silver: DataFrame, n: int = 3) -> DataFrame:
    """Customers with more than n FAILED rows, with their latest failure date."""
    return (silver.where((F.col("status") == "FAILED") & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("failed_count"),
                                        F.max("transaction_date").alias("last_failed_date"))
            .where(F.col("failed_count") > n))


def churn_rfm(silver: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Recency, frequency and completed monetary value per customer; at risk after ``days`` idle."""
    as_of = _d(as_of)
    return (silver.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") <= as_of))
            .groupBy("customer_id").agg(
                F.max("transaction_date").alias("last_txn_date"),
                F.count(F.lit(1)).alias("frequency"),
                completed_revenue().cast("double").alias("monetary"))
            .withColumn("recency_days", F.datediff(as_of, F.col("last_txn_date")).cast("int"))
            .withColumn("at_risk", F.col("recency_days") > days)
            .select("customer_id", "last_txn_date", "recency_days", "frequency", "monetary", "at_risk"))


# Spend bands for thirty-day segments (lower bounds; VIP is strictly above its bound).
SEGMENT_BANDS = {"VIP": 5000, "High": 1000, "Mid": 200}


def customer_segments(silver: DataFrame, as_of=AS_OF, days: int = 30, bands=SEGMENT_BANDS) -> DataFrame:
    """Thirty-day completed spend and frequency per customer, segmented VIP / High / Mid / Low."""
    as_of = _d(as_of)
    spend = (silver.where(F.col("customer_id").isNotNull()
                          & F.col("transaction_date").between(F.date_sub(as_of, days), as_of))
             .groupBy("customer_id").agg(completed_revenue().cast("double").alias("spend_30d"),
                                         F.count(F.lit(1)).alias("frequency_30d")))
    s = F.col("spend_30d")
    segment = (F.when(s > bands["VIP"], "VIP").when(s >= bands["High"], "High")
               .when(s >= bands["Mid"], "Mid").otherwise("Low"))
    return spend.withColumn("segment", segment)


def dormant_customers(silver: DataFrame, customers: DataFrame, tier: str = "GOLD", city: str = "Mumbai",
                      days: int = 30, as_of=AS_OF) -> DataFrame:
    """Customers of a tier and city with no transaction in the last ``days`` days (anti-join)."""
    as_of = _d(as_of)
    candidates = customers.where((F.col("account_tier") == tier) & (F.col("city") == city)) \
        .select("customer_id", "full_name")
    recent = silver.where(F.col("transaction_date").between(F.date_sub(as_of, days), as_of)).select("customer_id")
    last = (silver.where(F.col("transaction_date") <= as_of).groupBy("customer_id")
            .agg(F.max("transaction_date").alias("last_txn_date")))
    return (candidates.join(recent, "customer_id", "left_anti")
            .join(last, "customer_id", "left")
            .select("customer_id", "full_name", "last_txn_date"))


# --- merchant screens ------------------------------------------------------------------------

def average_amount_by(silver: DataFrame, dim: str = "merchant_id") -> DataFrame:
    """Mean positive amount per value of ``dim`` plus a grand-total row (``is_total``).

    ``rollup`` computes both levels in one aggregation pass.
    """
    rows = silver.where(F.col("amount") > 0)
    rolled = rows.rollup(dim).agg(F.avg("amount").cast("double").alias("avg_amount"),
                                  F.count(F.lit(1)).alias("txn_count"),
                                  F.grouping(dim).alias("_g"))
    return (rolled.where((F.col("_g") == 1) | F.col(dim).isNotNull())
            .select(dim, (F.col("_g") == 1).alias("is_total"), "avg_amount", "txn_count"))


def gold_digest(performance: DataFrame) -> DataFrame:
    """One row over all-time merchant performance: count, revenue, mean and worst failure rate."""
    rows = performance.where(F.col("merchant_id").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("merchant_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("failure_rate_pct").alias("mean_failure_rate_pct"),
        F.max("failure_rate_pct").alias("max_failure_rate_pct"),
        # worst merchant: highest rate, ties to the smallest id
        F.min_by("merchant_id", F.struct(-F.col("failure_rate_pct"), F.col("merchant_id"))).alias("worst_merchant_id"),
    )


def flag_low_yield(performance: DataFrame, min_txns: int = 2, max_avg: float = 1000) -> DataFrame:
    """Merchants with at least ``min_txns`` rows and revenue per row strictly below ``max_avg``."""
    ratio = F.try_divide(F.col("total_revenue"), F.col("txn_count").cast("double"))
    return (performance.where(F.col("merchant_id").isNotNull())
            .withColumn("avg_revenue_per_txn", ratio)
            .where((F.col("txn_count") >= min_txns) & (F.col("avg_revenue_per_txn") < max_avg))
            .withColumn("reason", F.format_string(
                "revenue per transaction %.2f is below the limit %.2f", F.col("avg_revenue_per_txn"),
                F.lit(float(max_avg))))
            .select("merchant_id", "txn_count", "total_revenue", "avg_revenue_per_txn", "reason"))


def merchant_risk(performance: DataFrame, threshold: float = 30) -> DataFrame:
    """Merchant-days above the failure-rate threshold, with a confidence from the day's volume."""
    n = F.col("txn_count")
    return (performance.where(F.col("merchant_id").isNotNull() & F.col("report_date").isNotNull()
                              & (F.col("failure_rate_pct") > threshold))
            .select("merchant_id", "report_date", "txn_count", "failure_rate_pct",
                    F.lit("suspicious").alias("risk_label"),
                    F.when(n >= 30, "HIGH").when(n >= 10, "MEDIUM").otherwise("LOW").alias("confidence")))


def merchant_risk_over(silver: DataFrame, as_of=AS_OF, days: int = 7, threshold: float = 20) -> DataFrame:
    """Merchants whose failure rate over the last ``days`` days (to ``as_of``) exceeds the threshold,
    with the same volume-based confidence as the daily screen."""
    as_of = _d(as_of)
    recent = silver.where(F.col("merchant_id").isNotNull()
                          & F.col("transaction_date").between(F.date_sub(as_of, days - 1), as_of))
    per = recent.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("txn_count"),
                                            pct(count_where(F.col("status") == "FAILED"), F.count(F.lit(1)))
                                            .alias("failure_rate_pct"))
    n = F.col("txn_count")
    return (per.where(F.col("failure_rate_pct") > threshold)
            .select("merchant_id", "txn_count", "failure_rate_pct", F.lit("suspicious").alias("risk_label"),
                    F.when(n >= 30, "HIGH").when(n >= 10, "MEDIUM").otherwise("LOW").alias("confidence")))


def merchant_kpis(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """KPIs over COMPLETED and FAILED rows only, test merchants (name prefix TEST_) removed."""
    dim = (merchants.select("merchant_id", trim_any("merchant_name").alias("merchant_name"),
                            "business_category", "merchant_city")
           .where(~F.coalesce(F.col("merchant_name").startswith("TEST_"), F.lit(False))))
    rows = silver.where(F.col("status").isin("COMPLETED", "FAILED")).select(
        "merchant_id", "status", "amount", "customer_id")
    per = rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_txns"),
        count_where(F.col("status") == "COMPLETED").alias("completed_txns"),
        count_where(F.col("status") == "FAILED").alias("failed_txns"),
        completed_revenue().cast("double").alias("total_revenue"),
        F.avg(F.when(F.col("status") == "COMPLETED", F.col("amount"))).cast("double").alias("avg_completed_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).withColumn("failure_rate_pct", pct(F.col("failed_txns"), F.col("total_txns")))
    return per.join(dim, "merchant_id").select(
        "merchant_id", "merchant_name", "business_category", "merchant_city", "total_txns", "completed_txns",
        "failed_txns", "total_revenue", "avg_completed_amount", "unique_customers", "failure_rate_pct")


def month_over_month(silver: DataFrame, by: str = "payment_method", as_of=AS_OF) -> DataFrame:
    """Growth % of this month's amount over last month's per group present in both months."""
    as_of = _d(as_of)
    cur_start = F.trunc(as_of, "month")
    prev_start = F.add_months(cur_start, -1)
    rows = silver.where(F.col(by).isNotNull() & F.col("amount").isNotNull()
                        & (F.col("transaction_date") >= prev_start)
                        & (F.col("transaction_date") < F.add_months(cur_start, 1)))
    per = rows.groupBy(by).agg(
        F.sum(F.when(F.col("transaction_date") >= cur_start, F.col("amount"))).cast("decimal(28,2)").alias("current_amount"),
        F.sum(F.when(F.col("transaction_date") < cur_start, F.col("amount"))).cast("decimal(28,2)").alias("previous_amount"),
    ).where(F.col("current_amount").isNotNull() & F.col("previous_amount").isNotNull())
    growth = F.when(F.col("previous_amount") == 0, F.lit(0.0)).otherwise(
        (F.col("current_amount").cast("double") - F.col("previous_amount").cast("double")) * 100.0
        / F.col("previous_amount").cast("double"))
    return per.withColumn("growth_pct", growth)


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti").select(*child.columns)


def relative_outliers(silver: DataFrame, factor: float = 3) -> DataFrame:
    """Rows whose amount is strictly above ``factor`` times the overall mean amount.

    The mean is a one-row aggregate joined back; a one-row side is always safe to broadcast.
    """
    mean = silver.agg(F.avg("amount").cast("double").alias("mean_amount"))
    return (silver.select("transaction_id", "amount").join(F.broadcast(mean))
            .where(F.col("amount").cast("double") > F.lit(factor) * F.col("mean_amount"))
            .select("transaction_id", "amount", "mean_amount",
                    (F.col("amount").cast("double") / F.col("mean_amount")).alias("ratio")))


def filter_after(silver: DataFrame, cutoff, inclusive: bool = False, col: str = "transaction_date") -> DataFrame:
    """Rows dated strictly after the cutoff (on or after with ``inclusive``); NULL dates drop."""
    c = _d(cutoff)
    cond = F.col(col) >= c if inclusive else F.col(col) > c
    return silver.where(cond)


def filter_by(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly."""
    return df.where(F.col(col).isin(list(values)))


def contract_breaches(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per silver transaction and contract rule it breaks: dated before the merchant's
    contract start or after its end, at an inactive merchant, or under a contract that ends before
    it starts. The merchant dimension is joined after reducing silver to the needed columns."""
    dim = merchants.select("merchant_id", "contract_start_date", "contract_end_date", "is_active")
    rows = (silver.where(F.col("merchant_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("transaction_id", "merchant_id", "transaction_date", "amount", "status").join(dim, "merchant_id"))
    d, start, end = F.col("transaction_date"), F.col("contract_start_date"), F.col("contract_end_date")
    rules = [("BEFORE_CONTRACT", d < start), ("AFTER_CONTRACT", d > end), ("INACTIVE_MERCHANT", ~F.col("is_active")),
             ("INVALID_CONTRACT", end < start)]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return rows.select("transaction_id", "merchant_id", "transaction_date", "amount", "status",
                       F.explode(broken).alias("breach"))


# --- query entry points (spark, data root) ---------------------------------------------------

def build_daily_merchant_metrics(spark: SparkSession, root: str) -> DataFrame:
    return daily_merchant_metrics(load_silver(spark, root))


def build_compliance_summary(spark: SparkSession, root: str, limit: float = 50000) -> DataFrame:
    """Write the row-level review flags as a detail table (partitioned by transaction date) and
    summarise them per date and payment method."""
    detail_path = os.path.join(new_run_dir(spark, "compliance_detail"), "table")
    detail = with_review_flag(load_silver(spark, root), limit).select(
        "transaction_id", "transaction_date", "payment_method", "status", "amount", "requires_review")
    return compliance_summary(sinks.stored(detail, detail_path, "transaction_date"), limit)


def build_failure_rate_by_method(spark: SparkSession, root: str) -> DataFrame:
    return failure_rate_by(load_silver(spark, root), "payment_method")


def build_metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    return metrics(load_silver(spark, root), by=("payment_method", "category"))


def build_top_merchants_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_merchants_by_revenue(load_silver(spark, root), k=10)


def build_top_refund_rate_merchants(spark: SparkSession, root: str) -> DataFrame:
    return top_refund_rate_merchants(load_silver(spark, root), read_table(spark, root, "merchant_dim"))


def build_high_value_customers(spark: SparkSession, root: str) -> DataFrame:
    return high_value_customers(load_silver(spark, root), read_table(spark, root, "cust_profiles"))


def build_repeat_failure_customers(spark: SparkSession, root: str) -> DataFrame:
    return repeat_failure_customers(load_silver(spark, root))


def build_churn_rfm(spark: SparkSession, root: str) -> DataFrame:
    return churn_rfm(load_silver(spark, root))


def build_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(load_silver(spark, root))


def build_dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    return dormant_customers(load_silver(spark, root), read_table(spark, root, "cust_profiles"))


def build_average_amount_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    return average_amount_by(load_silver(spark, root), "merchant_id")


def build_gold_digest(spark: SparkSession, root: str) -> DataFrame:
    return gold_digest(merchant_performance(load_silver(spark, root), daily=False))


def build_low_yield_merchants(spark: SparkSession, root: str) -> DataFrame:
    return flag_low_yield(merchant_performance(load_silver(spark, root), daily=False))


def build_merchant_risk(spark: SparkSession, root: str) -> DataFrame:
    return merchant_risk(merchant_performance(load_silver(spark, root), daily=True))


def build_merchant_kpis(spark: SparkSession, root: str) -> DataFrame:
    return merchant_kpis(load_silver(spark, root), read_table(spark, root, "merchant_dim"))


def build_month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return month_over_month(load_silver(spark, root), "payment_method")


def build_orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    silver = load_silver(spark, root).select("transaction_id", "merchant_id", "transaction_date", "amount")
    return orphans(silver, read_table(spark, root, "merchant_dim"), "merchant_id")


def build_relative_outliers(spark: SparkSession, root: str) -> DataFrame:
    return relative_outliers(load_silver(spark, root))


def build_transactions_after_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return filter_after(load_silver(spark, root), "2026-06-15").select(
        "transaction_id", "transaction_date", "amount", "status")


def build_merchant_contract_breaches(spark: SparkSession, root: str) -> DataFrame:
    return contract_breaches(load_silver(spark, root), read_table(spark, root, "merchant_dim"))


def build_merchants_by_category(spark: SparkSession, root: str) -> DataFrame:
    return filter_by(read_table(spark, root, "merchant_dim"), "business_category", ["GROCERY", "PHARMACY"]).select(
        "merchant_id", "merchant_name", "business_category", "merchant_city", "is_active")


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

_REV = "CAST(coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DOUBLE)"
_FAILED = "count(*) FILTER (WHERE status = 'FAILED')"

DAILY_MERCHANT_METRICS_SQL = f"""WITH {SILVER_SQL}
SELECT transaction_date, merchant_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       {_FAILED} AS failed_count, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM silver GROUP BY 1, 2"""

COMPLIANCE_SUMMARY_SQL = f"""WITH {SILVER_SQL}
SELECT transaction_date, payment_method, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE amount > 50000) AS review_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 50000), 0) AS DECIMAL(28,2)) AS review_amount
FROM silver GROUP BY 1, 2"""

FAILURE_RATE_BY_METHOD_SQL = f"""WITH {SILVER_SQL}
SELECT payment_method, count(*) AS total_txns, {_FAILED} AS failed_txns,
       round(100.0 * {_FAILED} / count(*), 2) AS failure_rate_pct
FROM silver GROUP BY 1"""

METRIC_ROLLUP_SQL = f"""WITH {SILVER_SQL}
SELECT payment_method, category, {_REV} AS revenue,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed_count, {_FAILED} AS failed_count,
       count(*) AS total_count, round(100.0 * {_FAILED} / count(*), 2) AS failure_rate
FROM silver GROUP BY 1, 2"""

TOP_MERCHANTS_BY_REVENUE_SQL = f"""WITH {SILVER_SQL},
per AS (SELECT merchant_id, max(merchant_name) AS merchant_name, {_REV} AS revenue, count(*) AS txn_count
        FROM silver WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, merchant_id) AS INTEGER) AS rank,
         merchant_id, merchant_name, revenue, txn_count FROM per) WHERE rank <= 10"""

TOP_REFUND_RATE_MERCHANTS_SQL = f"""WITH {SILVER_SQL},
per AS (
  SELECT s.merchant_id, max(m.merchant_name) AS merchant_name,
         count(*) FILTER (WHERE s.status = 'REFUNDED') AS refund_count, count(*) AS total_count
  FROM silver s JOIN merchant_dim m ON s.merchant_id = m.merchant_id
  WHERE s.quality_flag = 'CLEAN' AND s.status IN ('REFUNDED', 'COMPLETED', 'FAILED')
    AND s.transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY 100.0 * refund_count / total_count DESC, merchant_id) AS INTEGER) AS rank,
         merchant_id, merchant_name, refund_count, total_count,
         100.0 * refund_count / total_count AS refund_rate_pct FROM per) WHERE rank <= 5"""

HIGH_VALUE_CUSTOMERS_SQL = f"""WITH {SILVER_SQL}
SELECT s.customer_id, max(c.full_name) AS customer_name, CAST(sum(s.amount) AS DOUBLE) AS total_spend,
       count(*) AS completed_orders
FROM silver s JOIN cust_profiles c ON s.customer_id = c.customer_id
WHERE s.status = 'COMPLETED' GROUP BY s.customer_id HAVING sum(s.amount) > 1000"""

REPEAT_FAILURE_CUSTOMERS_SQL = f"""WITH {SILVER_SQL}
SELECT customer_id, count(*) AS failed_count, max(transaction_date) AS last_failed_date
FROM silver WHERE status = 'FAILED' AND customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 3"""

CHURN_RFM_SQL = f"""WITH {SILVER_SQL}
SELECT customer_id, max(transaction_date) AS last_txn_date,
       CAST(DATE '2026-06-30' - max(transaction_date) AS INTEGER) AS recency_days, count(*) AS frequency,
       {_REV} AS monetary, (DATE '2026-06-30' - max(transaction_date)) > 14 AS at_risk
FROM silver WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2026-06-30' GROUP BY 1"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {SILVER_SQL},
per AS (SELECT customer_id, {_REV} AS spend_30d, count(*) AS frequency_30d FROM silver
        WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' GROUP BY 1)
SELECT *, CASE WHEN spend_30d > 5000 THEN 'VIP' WHEN spend_30d >= 1000 THEN 'High'
               WHEN spend_30d >= 200 THEN 'Mid' ELSE 'Low' END AS segment FROM per"""

DORMANT_CUSTOMERS_SQL = f"""WITH {SILVER_SQL}
SELECT c.customer_id, c.full_name,
       (SELECT max(transaction_date) FROM silver s WHERE s.customer_id = c.customer_id
          AND s.transaction_date <= DATE '2026-06-30') AS last_txn_date
FROM cust_profiles c
WHERE c.account_tier = 'GOLD' AND c.city = 'Mumbai'
  AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.customer_id = c.customer_id
                  AND s.transaction_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30')"""

AVERAGE_AMOUNT_BY_MERCHANT_SQL = f"""WITH {SILVER_SQL}
SELECT merchant_id, false AS is_total, CAST(avg(amount) AS DOUBLE) AS avg_amount, count(*) AS txn_count
FROM silver WHERE amount > 0 AND merchant_id IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, true, CAST(avg(amount) AS DOUBLE), count(*) FROM silver WHERE amount > 0"""

_ALLTIME_PERF_SQL = f"""perf AS (
  SELECT merchant_id, {_REV} AS total_revenue, count(*) AS txn_count,
         round(100.0 * {_FAILED} / count(*), 2) AS failure_rate_pct
  FROM silver GROUP BY merchant_id)"""

GOLD_DIGEST_SQL = f"""WITH {SILVER_SQL}, {_ALLTIME_PERF_SQL}
SELECT count(*) AS merchant_count, sum(total_revenue) AS total_revenue,
       avg(failure_rate_pct) AS mean_failure_rate_pct, max(failure_rate_pct) AS max_failure_rate_pct,
       arg_min(merchant_id, (-failure_rate_pct, merchant_id)) AS worst_merchant_id
FROM perf WHERE merchant_id IS NOT NULL"""

LOW_YIELD_MERCHANTS_SQL = f"""WITH {SILVER_SQL}, {_ALLTIME_PERF_SQL}
SELECT merchant_id, txn_count, total_revenue, total_revenue / txn_count AS avg_revenue_per_txn,
       printf('revenue per transaction %.2f is below the limit %.2f', total_revenue / txn_count, 1000.0) AS reason
FROM perf WHERE merchant_id IS NOT NULL AND txn_count >= 2 AND total_revenue / txn_count < 1000"""

MERCHANT_RISK_SQL = f"""WITH {SILVER_SQL},
perf AS (SELECT merchant_id, transaction_date AS report_date, count(*) AS txn_count,
                round(100.0 * {_FAILED} / count(*), 2) AS failure_rate_pct
         FROM silver GROUP BY 1, 2)
SELECT merchant_id, report_date, txn_count, failure_rate_pct, 'suspicious' AS risk_label,
       CASE WHEN txn_count >= 30 THEN 'HIGH' WHEN txn_count >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS confidence
FROM perf WHERE merchant_id IS NOT NULL AND report_date IS NOT NULL AND failure_rate_pct > 30"""

MERCHANT_KPIS_SQL = f"""WITH {SILVER_SQL}
SELECT s.merchant_id, max(regexp_replace(m.merchant_name, '^\\s+|\\s+$', '', 'g')) AS merchant_name,
       max(m.business_category) AS business_category, max(m.merchant_city) AS merchant_city,
       count(*) AS total_txns, count(*) FILTER (WHERE status = 'COMPLETED') AS completed_txns,
       {_FAILED} AS failed_txns, {_REV} AS total_revenue,
       CAST(avg(amount) FILTER (WHERE status = 'COMPLETED') AS DOUBLE) AS avg_completed_amount,
       count(DISTINCT customer_id) AS unique_customers,
       round(100.0 * {_FAILED} / count(*), 2) AS failure_rate_pct
FROM silver s JOIN merchant_dim m ON s.merchant_id = m.merchant_id
WHERE s.status IN ('COMPLETED', 'FAILED')
  AND NOT starts_with(regexp_replace(m.merchant_name, '^\\s+|\\s+$', '', 'g'), 'TEST_')
GROUP BY s.merchant_id"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {SILVER_SQL},
cur AS (SELECT payment_method, sum(amount) AS a FROM silver WHERE payment_method IS NOT NULL AND amount IS NOT NULL
        AND transaction_date >= DATE '2026-06-01' AND transaction_date < DATE '2026-07-01' GROUP BY 1),
prev AS (SELECT payment_method, sum(amount) AS a FROM silver WHERE payment_method IS NOT NULL AND amount IS NOT NULL
        AND transaction_date >= DATE '2026-05-01' AND transaction_date < DATE '2026-06-01' GROUP BY 1)
SELECT cur.payment_method, CAST(cur.a AS DECIMAL(28,2)) AS current_amount, CAST(prev.a AS DECIMAL(28,2)) AS previous_amount,
       CASE WHEN prev.a = 0 THEN 0.0 ELSE 100.0 * (CAST(cur.a AS DOUBLE) - CAST(prev.a AS DOUBLE)) / CAST(prev.a AS DOUBLE) END AS growth_pct
FROM cur JOIN prev ON cur.payment_method = prev.payment_method"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {SILVER_SQL}
SELECT transaction_id, merchant_id, transaction_date, amount FROM silver s
WHERE merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchant_dim m WHERE m.merchant_id = s.merchant_id)"""

RELATIVE_OUTLIERS_SQL = f"""WITH {SILVER_SQL},
m AS (SELECT CAST(avg(amount) AS DOUBLE) AS mean_amount FROM silver)
SELECT transaction_id, amount, mean_amount, CAST(amount AS DOUBLE) / mean_amount AS ratio
FROM silver, m WHERE CAST(amount AS DOUBLE) > 3 * mean_amount"""

TRANSACTIONS_AFTER_CUTOFF_SQL = f"""WITH {SILVER_SQL}
SELECT transaction_id, transaction_date, amount, status FROM silver WHERE transaction_date > DATE '2026-06-15'"""

MERCHANTS_BY_CATEGORY_SQL = """SELECT merchant_id, merchant_name, business_category, merchant_city, is_active
FROM merchant_dim WHERE business_category IN ('GROCERY', 'PHARMACY')"""

MERCHANT_CONTRACT_BREACHES_SQL = f"""WITH {SILVER_SQL},
r AS (SELECT s.transaction_id, s.merchant_id, s.transaction_date, s.amount, s.status, m.contract_start_date AS cs,
        m.contract_end_date AS ce, m.is_active FROM silver s JOIN merchant_dim m ON s.merchant_id = m.merchant_id
      WHERE s.transaction_date IS NOT NULL)
SELECT transaction_id, merchant_id, transaction_date, amount, status, 'BEFORE_CONTRACT' AS breach FROM r WHERE transaction_date < cs
UNION ALL SELECT transaction_id, merchant_id, transaction_date, amount, status, 'AFTER_CONTRACT' FROM r WHERE transaction_date > ce
UNION ALL SELECT transaction_id, merchant_id, transaction_date, amount, status, 'INACTIVE_MERCHANT' FROM r WHERE NOT is_active
UNION ALL SELECT transaction_id, merchant_id, transaction_date, amount, status, 'INVALID_CONTRACT' FROM r WHERE ce < cs"""
