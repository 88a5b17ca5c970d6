"""Ledger repairs: canonical merchant names, approved fix chains and downstream ledger metrics.

Every fix is a lazy projection or filter, so a whole remediation is one Spark plan. Canonical
names are found with an equi-join on name prefixes (each raw spelling expands to its own
prefixes), which scales with the number of spellings instead of spellings × rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import clean_text, is_blank, parse_amount, parse_feed_timestamp, trim_any
from .dedup import keep_first


def canonical_rules(merchants: DataFrame, name_col: str = "merchant_name") -> DataFrame:
    """Distinct non-blank trimmed dimension names with their upper-case match key."""
    name = clean_text(name_col)
    return (merchants.select(name.alias("canonical_name")).where(F.col("canonical_name").isNotNull())
            .distinct().withColumn("_prefix", F.upper("canonical_name")))


def canonicalize(names: DataFrame, name_col: str, rules: DataFrame) -> DataFrame:
    """Adds ``canonical_name`` and ``matched``: the longest rule (then lowest text) whose upper-case
    form is a prefix of upper(trim(name)); otherwise trim(name).

    ``names`` should hold distinct spellings; each spelling is exploded into its prefixes and
    equi-joined to the rules, then the best match per spelling is kept.
    """
    spellings = (names.select(name_col).distinct().where(F.col(name_col).isNotNull())
                 .withColumn("_u", F.upper(trim_any(name_col))))
    prefixes = spellings.select(
        name_col, F.explode(F.expr("transform(sequence(1, greatest(length(_u), 1)), i -> substring(_u, 1, i))"))
        .alias("_prefix"))
    matches = prefixes.join(rules, "_prefix")
    best = keep_first(matches, [name_col], [F.length("canonical_name").desc(), F.col("canonical_name").asc()],
                      tie_break_all=False).select(name_col, "canonical_name")
    return (names.join(best, name_col, "left")
            .withColumn("matched", F.col("canonical_name").isNotNull())
            .withColumn("canonical_name", F.coalesce(F.col("canonical_name"), trim_any(name_col))))


# Fixes in the order they are applied, with what each one does.
LEDGER_FIXES = (
    ("drop_null_ids", "drop rows whose id is NULL or blank"),
    ("dedup", "one row per trimmed id: latest load, larger amount, larger raw event time"),
    ("fill_merchant", "NULL or blank merchant name becomes UNKNOWN"),
    ("fill_customer", "NULL or blank customer id becomes GUEST"),
    ("normalize_timestamps", "event time parsed from any of the feed's layouts"),
    ("drop_future", "drop rows dated on or after 2099-01-01; NULL times stay"),
    ("canonicalize_names", "merchant name mapped to its canonical dimension name"),
    ("repair_negatives", "negative amounts reclassified as REFUND, or made absolute"),
    ("drop_outliers", "drop rows whose absolute amount exceeds the limit"),
)


def remediate_ledger(raw: DataFrame, merchants: DataFrame, decisions: Mapping[str, str],
                     refund_mode: str = "reclassify", future_limit: dt.datetime = dt.datetime(2099, 1, 1),
                     outlier_limit: float = 100000) -> DataFrame:
    """Apply the approved ledger fixes (decision ``APPLY``) in their fixed order.

    ``decisions`` maps fix names of ``LEDGER_FIXES`` to APPLY, REJECT or INVESTIGATE; a fix without an
    entry isn't applied. Rows without an id are never taken for copies of each other. Output columns: transaction_id, customer_id, merchant_name,
    transaction_amount, transaction_timestamp, transaction_type, payment_method, source_system,
    remediation_status (CLEANED).
    """
    if refund_mode not in ("reclassify", "abs"):
        raise ValueError("refund_mode must be reclassify or abs")
    def approved(fix: str) -> bool:
        return decisions.get(fix) == "APPLY"

    df = raw.select(
        trim_any("transaction_id").alias("transaction_id"),
        F.col("customer_id"), F.col("merchant_name"),
        parse_amount("amount").alias("transaction_amount"),
        F.col("txn_ts"), F.col("ingestion_timestamp"),
        F.upper(trim_any("transaction_type")).alias("transaction_type"),
        F.col("payment_method"), F.col("source_system"),
    )
    if approved("drop_null_ids"):
        df = df.where(~is_blank("transaction_id"))
    if approved("dedup"):
        no_id = df.where(is_blank("transaction_id"))
        df = keep_first(df.where(~is_blank("transaction_id")), ["transaction_id"],
                        [F.col("ingestion_timestamp").desc_nulls_last(), F.col("transaction_amount").desc_nulls_last(),
                         F.col("txn_ts").desc_nulls_last()])
        if not approved("drop_null_ids"):
            df = df.unionByName(no_id)
    if approved("fill_merchant"):
        df = df.withColumn("merchant_name", F.when(is_blank("merchant_name"), F.lit("UNKNOWN"))
                           .otherwise(F.col("merchant_name")))
    if approved("fill_customer"):
        df = df.withColumn("customer_id", F.when(is_blank("customer_id"), F.lit("GUEST"))
                           .otherwise(trim_any("customer_id")))
    if approved("normalize_timestamps"):
        df = df.withColumn("transaction_timestamp", parse_feed_timestamp("txn_ts"))
    else:
        df = df.withColumn("transaction_timestamp", F.lit(None).cast("timestamp"))
    if approved("drop_future"):
        df = df.where(~F.coalesce(F.col("transaction_timestamp") >= F.lit(future_limit), F.lit(False)))
    if approved("canonicalize_names"):
        df = canonicalize(df, "merchant_name", canonical_rules(merchants)).drop("matched") \
            .withColumn("merchant_name", F.col("canonical_name")).drop("canonical_name")
    if approved("repair_negatives"):
        neg = F.coalesce(F.col("transaction_amount") < 0, F.lit(False))
        if refund_mode == "reclassify":
            df = df.withColumn("transaction_type", F.when(
                neg & F.col("transaction_type").isNotNull() & ~F.col("transaction_type").isin("REFUND", "CHARGEBACK"),
                F.lit("REFUND")).otherwise(F.col("transaction_type")))
        else:
            df = df.withColumn("transaction_amount", F.when(neg, F.abs("transaction_amount"))
                               .otherwise(F.col("transaction_amount")))
    if approved("drop_outliers"):
        df = df.where(~F.coalesce(F.abs("transaction_amount") > F.lit(outlier_limit), F.lit(False)))
    return df.select("transaction_id", "customer_id", "merchant_name", "transaction_amount",
                     "transaction_timestamp", "transaction_type", "payment_method", "source_system",
                     F.lit("CLEANED").alias("remediation_status"))


def ledger_measures(amount: Column, txn_type: Column, high_value: float = 100000) -> list[Column]:
    """Gross, refunds, net, purchase and chargeback counts and large rows; 0 on empty input."""
    zero = F.lit(0).cast("decimal(38,2)")
    gross = F.when((amount > 0) & (txn_type.isin("PURCHASE", "SUCCESS") | txn_type.isNull()), amount)
    refund = F.when((amount < 0) | (txn_type == "REFUND"), amount)
    return [
        F.coalesce(F.sum(gross).cast("decimal(38,2)"), zero).alias("gross"),
        F.coalesce(F.sum(refund).cast("decimal(38,2)"), zero).alias("refunds"),
        F.coalesce(F.sum(amount).cast("decimal(38,2)"), zero).alias("net"),
        F.count_if(F.coalesce(txn_type == "PURCHASE", F.lit(False))).alias("purchase_count"),
        F.count_if(F.coalesce(txn_type == "CHARGEBACK", F.lit(False))).alias("chargeback_count"),
        F.count_if(F.coalesce(F.abs(amount) > high_value, F.lit(False))).alias("high_value_count"),
    ]


def ledger_metrics(df: DataFrame, amount: str = "amount", txn_type: str = "transaction_type") -> DataFrame:
    return df.agg(*ledger_measures(F.col(amount), F.col(txn_type)))
