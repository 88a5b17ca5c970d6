"""Gateway fees against the agreed rates: each settlement is matched to the rate in force when it was paid."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from ..session import new_run_dir
from ..sources.tables import read_table
from .silver import SILVER_SQL, load_silver

#: Fees that differ by no more than this are right.
TOLERANCE = 0.01
FEE_STATUSES = ("NO_TRANSACTION", "NO_RATE", "NO_FEE", "OVERCHARGED", "UNDERCHARGED", "MATCHED")


def rate_periods(fees: DataFrame) -> DataFrame:
    """Agreed rates with the period in which each holds: from its first day until the next rate's.

    Of several rates with one first day the smallest rule id counts. A withdrawn rate (null) holds too: there is
    none in its period.
    """
    rates = keep_first(fees, ["gateway", "payment_method", "effective_from"], [F.col("fee_rule_id")])
    following = Window.partitionBy("gateway", "payment_method").orderBy("effective_from")
    return rates.select("gateway", "payment_method", "effective_from",
                        F.lead("effective_from").over(following).alias("effective_until"), "fee_pct")


def fee_audit(settlements: DataFrame, silver: DataFrame, fees: DataFrame) -> DataFrame:
    """Every settlement with its expected fee, the difference and a status, the first of ``FEE_STATUSES`` that fits."""
    ledger = silver.select("transaction_id", "payment_method", F.lit(True).alias("_in_ledger"))
    rates = rate_periods(fees).withColumnsRenamed({"gateway": "_gateway", "payment_method": "_method"})
    day = F.to_date("settled_at")
    in_force = ((F.col("gateway") == F.col("_gateway")) & (F.col("payment_method") == F.col("_method"))
                & (day >= F.col("effective_from")) & (F.col("effective_until").isNull() | (day < F.col("effective_until"))))
    rows = settlements.join(ledger, "transaction_id", "left").join(rates, in_force, "left")
    expected = F.round(F.col("settled_amount") * F.col("fee_pct") / 100, 2).cast("decimal(18,2)")
    status = (F.when(F.col("_in_ledger").isNull(), "NO_TRANSACTION").when(F.col("fee_pct").isNull(), "NO_RATE")
              .when(F.col("fee_amount").isNull(), "NO_FEE").when(F.col("fee_difference") > F.lit(TOLERANCE), "OVERCHARGED")
              .when(F.col("fee_difference") < F.lit(-TOLERANCE), "UNDERCHARGED").otherwise("MATCHED"))
    return (rows.withColumn("expected_fee", expected)
            .withColumn("fee_difference", (F.col("fee_amount") - F.col("expected_fee")).cast("decimal(18,2)"))
            .select("settlement_id", "gateway", "payment_method", "fee_amount", "expected_fee", "fee_difference",
                    status.alias("fee_status")))


def fee_audit_summary(audit: DataFrame) -> DataFrame:
    """Per gateway: settlements by status and the sum of all fee differences."""
    counts = [F.count_if(F.col("fee_status") == status).alias(status.lower()) for status in FEE_STATUSES]
    total = F.coalesce(F.sum("fee_difference"), F.lit(0)).cast("decimal(28,2)")
    return audit.groupBy("gateway").agg(*counts, total.alias("fee_difference"))


def build_settlement_fee_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit all settlements, store the audit and its summary per gateway, and return the audit."""
    folder = new_run_dir(spark, "fee_audit")
    audit = fee_audit(read_table(spark, root, "settlements"), load_silver(spark, root), read_table(spark, root, "gateway_fees"))
    audit.write.parquet(os.path.join(folder, "audit"))
    audit = spark.read.schema(audit.schema).parquet(os.path.join(folder, "audit"))
    fee_audit_summary(audit).write.parquet(os.path.join(folder, "summary"))
    return audit


SETTLEMENT_FEE_AUDIT_SQL = f"""WITH {SILVER_SQL},
rules AS (SELECT * FROM gateway_fees QUALIFY row_number() OVER (PARTITION BY gateway, payment_method, effective_from ORDER BY fee_rule_id) = 1),
paid AS (
  SELECT s.*, t.payment_method, t.transaction_id AS found, CAST(s.settled_at AS DATE) AS day
  FROM settlements s LEFT JOIN silver t ON s.transaction_id = t.transaction_id),
e AS (
  SELECT paid.*, fee_pct, round(settled_amount * fee_pct * 0.01::DECIMAL(3,2), 2)::DECIMAL(18,2) AS expected_fee
  FROM paid ASOF LEFT JOIN rules
    ON paid.gateway = rules.gateway AND paid.payment_method = rules.payment_method AND paid.day >= rules.effective_from)
SELECT settlement_id, gateway, payment_method, fee_amount, expected_fee, fee_amount - expected_fee AS fee_difference,
  CASE WHEN found IS NULL THEN 'NO_TRANSACTION' WHEN fee_pct IS NULL THEN 'NO_RATE' WHEN fee_amount IS NULL THEN 'NO_FEE'
    WHEN fee_amount - expected_fee > 0.01 THEN 'OVERCHARGED' WHEN fee_amount - expected_fee < -0.01 THEN 'UNDERCHARGED'
    ELSE 'MATCHED' END AS fee_status
FROM e"""
