"""Partner-facing jobs: per-partner transaction feeds with salted customer ids, and marketing
attribution of completed spend to promotion channels.

Partner mappings, salts and promotions are small caller-supplied tables; the transaction side
is aggregated or deduplicated before it meets them.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import pct
from ..operators.dedup import keep_first
from ..sources import sinks
from .silver import parse_feed

PARTNER_COLUMNS = ("partner_id", "transaction_id", "merchant_id", "masked_customer_id", "amount", "payment_method",
                   "txn_timestamp")


def feed_breaches(parsed: DataFrame, max_duplicate_pct: float = 2.0, max_null_merchant_pct: float = 1.0) -> DataFrame:
    """One row: duplicate and NULL-merchant shares over parsed rows with an id, and whether either
    exceeds its limit."""
    rows = parsed.where(F.col("transaction_id").isNotNull())
    stats = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("ids"),
                     F.count_if(F.col("merchant_id").isNull()).alias("null_merchants"))
    dup = pct(F.col("rows") - F.col("ids"), F.col("rows"), scale=None)
    nul = pct(F.col("null_merchants"), F.col("rows"), scale=None)
    return stats.select("rows", dup.alias("duplicate_pct"), nul.alias("null_merchant_pct"),
                        F.coalesce((dup > max_duplicate_pct) | (nul > max_null_merchant_pct), F.lit(False))
                        .alias("breach"))


def partner_rows(parsed: DataFrame) -> DataFrame:
    """Exportable transactions: id, merchant and customer present, positive amount; the latest
    event per id (ties: latest load, then larger amount)."""
    ok = parsed.where(F.col("transaction_id").isNotNull() & F.col("merchant_id").isNotNull()
                      & F.col("customer_id").isNotNull() & (F.col("amount") > 0))
    return keep_first(ok, ["transaction_id"], [F.col("transaction_ts").desc_nulls_last(),
                                               F.col("ingestion_timestamp").desc_nulls_last(),
                                               F.col("amount").desc_nulls_last()])


def partner_feeds(raw: DataFrame, partner_merchants: DataFrame, partner_salts: DataFrame) -> DataFrame:
    """Rows for every (transaction, partner owning its merchant), customer ids hashed with the
    partner's salt. ``partner_merchants``: (partner_id, merchant_id); ``partner_salts``:
    (partner_id, salt)."""
    rows = partner_rows(parse_feed(raw))
    owners = partner_merchants.join(partner_salts, "partner_id")
    return rows.join(owners, "merchant_id").select(
        "partner_id", "transaction_id", "merchant_id",
        F.sha2(F.concat(F.col("customer_id"), F.col("salt")), 256).alias("masked_customer_id"),
        "amount", "payment_method", F.col("transaction_ts").alias("txn_timestamp"))


def export_partner_feeds(spark: SparkSession, raw: DataFrame, partner_merchants: DataFrame, partner_salts: DataFrame,
                         out_root: str, run_date, run_id: str) -> DataFrame:
    """Check the feed, then write each partner's rows under ``out_root/feeds`` partitioned by
    partner and run date. On a breach nothing is exported: the offending rows (repeated ids and
    NULL merchants) go to ``out_root/quarantine`` and the run id to ``out_root/audit``.
    Partners without merchants are skipped with a warning. Returns the exported rows."""
    parsed = parse_feed(raw)
    verdict = feed_breaches(parsed).first()
    if verdict["breach"]:
        with_id = parsed.where(F.col("transaction_id").isNotNull())
        repeated = with_id.groupBy("transaction_id").count().where(F.col("count") > 1).select("transaction_id", "count")
        bad = (with_id.join(repeated, "transaction_id", "left")
               .where(F.col("count").isNotNull() | F.col("merchant_id").isNull()).drop("count"))
        (bad.drop("customer_id").withColumn("run_date", F.lit(run_date)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(os.path.join(out_root, "quarantine")))
        audit = spark.createDataFrame([(run_id, run_date, float(verdict["duplicate_pct"] or 0),
                                        float(verdict["null_merchant_pct"] or 0))],
                                      "run_id string, run_date date, duplicate_pct double, null_merchant_pct double")
        sinks.append_rows(audit, os.path.join(out_root, "audit"))
        return spark.createDataFrame([], _feed_schema())
    mapped = partner_salts.join(partner_merchants, "partner_id", "left_semi")
    for (pid,) in partner_salts.join(partner_merchants, "partner_id", "left_anti").select("partner_id").collect():
        warnings.warn(f"partner {pid} has no mapped merchants; skipped")
    feeds = partner_feeds(raw, partner_merchants, mapped)
    (feeds.withColumn("run_date", F.lit(run_date)).hint("rebalance", "partner_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("partner_id", "run_date")
     .parquet(os.path.join(out_root, "feeds")))
    exported = feeds.withColumn("run_date", F.lit(run_date))
    return (sinks.read_or_empty(spark, os.path.join(out_root, "feeds"), exported).where(F.col("run_date") == F.lit(run_date))
            .select(*PARTNER_COLUMNS))


def _feed_schema() -> str:
    return ("partner_id string, transaction_id string, merchant_id string, masked_customer_id string, "
            "amount decimal(18,2), payment_method string, txn_timestamp timestamp")


def marketing_attribution(silver: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per channel: promoted customers, their discount cost, buyers among them, their completed
    revenue and the return on the discount cost. ``promotions``: (customer_id, channel,
    discount_cost), one promotion per customer."""
    spend = (silver.where((F.col("status") == "COMPLETED") & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("amount").alias("_spend")))
    per = promotions.join(spend, "customer_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("promoted_customers"),
        F.count("_spend").alias("buyers"),
        F.sum(F.col("discount_cost").cast("double")).alias("discount_cost"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("double").alias("revenue"))
    return per.select("channel", "promoted_customers", "buyers", "discount_cost", "revenue",
                      F.try_divide(F.col("revenue") - F.col("discount_cost"), F.col("discount_cost")).alias("roi"))
