"""Quality gate for an unseen text feed: profile, check, repair, quarantine, decide.

Every step is a Spark job over the whole feed. The gate's verdict is a one-row aggregate; the
only values brought to the driver are that row, the rule results (one row per rule) and the
median used for repairs, which go into the small JSON report.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import is_blank, is_plain_number, trim_any
from ..operators.expectations import Rule, load_decision, quarantine, run_suite
from ..operators.profile import profile_columns
from ..sources import sinks
from ..sources.tables import FEED_PAYLOAD_COLUMNS, read_table
from ..session import new_run_dir

# Expectation suite for a landed transaction feed; only the id rules are critical.
FEED_SUITE = (
    Rule("R1", "not_null", "transaction_id", "CRITICAL"),
    Rule("R2", "unique", "transaction_id", "CRITICAL"),
    Rule("R3", "not_null", "amount", "WARNING"),
    Rule("R4", "between", "amount", "WARNING", {"min": 0, "max": 1000000}),
    Rule("R5", "regex", "txn_ts", "WARNING", {"pattern": r"[0-9]{4}-[0-9]{2}-[0-9]{2}"}),
    Rule("R6", "in_set", "currency", "WARNING", {"values": ["INR", "USD", "EUR"]}),
    Rule("R7", "not_null", "merchant_name", "WARNING"),
)


def repair_feed(rows: DataFrame, median_amount: float | None, date_col: str = "txn_ts") -> DataFrame:
    """Repairs for loadable rows: every text trimmed, blank amounts set to the median of the
    parsable ones, event times not starting with a valid ISO date set to INVALID_DATE."""
    out = rows
    for name, kind in rows.dtypes:
        if kind == "string":
            out = out.withColumn(name, trim_any(name))
    fill = F.lit(None).cast("string") if median_amount is None else F.lit(f"{median_amount:.2f}")
    out = out.withColumn("amount", F.when(is_blank("amount"), fill).otherwise(F.col("amount")))
    iso = F.col(date_col).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}") & F.try_to_date(
        F.substring(F.col(date_col), 1, 10), "yyyy-MM-dd").isNotNull()
    return out.withColumn(date_col, F.when(F.col(date_col).isNull(), F.lit(None))
                          .when(F.coalesce(iso, F.lit(False)), F.col(date_col)).otherwise(F.lit("INVALID_DATE")))


def quality_gate(spark: SparkSession, feed: DataFrame, suite=FEED_SUITE, out_dir: str | None = None,
                 reject_above: float = 20.0, alert_above: float = 10.0) -> DataFrame:
    """Run the gate and return one row per rule with failed rows, quarantined rows, decision and alert.

    With ``out_dir`` it first profiles the feed, and also writes the repaired clean rows and the
    quarantined rows (with reasons and a time) as CSV, and a JSON report.
    """
    profile = None
    if out_dir is not None:
        profile = sinks.saved_table(profile_columns(feed), os.path.join(out_dir, "profile_table"))
        sinks.write_csv(profile, os.path.join(out_dir, "profile"))
    work = new_run_dir(spark, "quality_gate_rows")
    results = sinks.saved_table(run_suite(feed, suite), os.path.join(work, "results"))
    flagged = sinks.saved_table(quarantine(feed, suite), os.path.join(work, "flagged"))
    totals = flagged.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("_quarantined")).alias("quarantined_rows"))
    critical_failed = results.where((F.col("severity") == "CRITICAL") & ~F.col("passed")).count() > 0
    pct = F.coalesce(F.try_divide(F.col("quarantined_rows") * 100.0, F.col("rows").cast("double")), F.lit(0.0))
    decision, alert = load_decision(pct, F.lit(critical_failed), reject_above, alert_above)
    verdict = totals.select("rows", "quarantined_rows", pct.alias("quarantine_pct"),
                            decision.alias("decision"), alert.alias("alert"))
    out = results.join(F.broadcast(verdict), how="inner").select(
        "rule_id", "rule_type", "column_name", "severity", F.col("failed_count").alias("failed_rows"), "passed",
        "quarantined_rows", "decision", "alert")
    if out_dir is not None:
        _export(spark, feed, flagged, out, verdict, profile, out_dir)
    return out


def _export(spark, feed, flagged, results, verdict, profile, out_dir):
    parsable = F.when(is_plain_number("amount"), trim_any("amount").cast("double"))
    median = feed.agg(F.percentile_approx(parsable, 0.5, 10000)).first()[0]
    clean = repair_feed(flagged.where(~F.col("_quarantined")).select(*feed.columns), median)
    sinks.write_csv(clean, os.path.join(out_dir, "clean"))
    stamped = flagged.where(F.col("_quarantined")).select(
        *feed.columns, F.col("_quarantine_reason").alias("quarantine_reason"),
        F.current_timestamp().alias("quarantined_at"))
    sinks.write_csv(stamped, os.path.join(out_dir, "quarantine"))
    v = verdict.first().asDict()
    report = {"generated_at": dt.datetime.now(dt.timezone.utc).isoformat(), "median_amount": median,
              "rows": v["rows"], "quarantined_rows": v["quarantined_rows"], "quarantine_pct": v["quarantine_pct"],
              "decision": v["decision"], "alert": v["alert"],
              "results": [r.asDict() for r in results.collect()],
              "profile": [r.asDict() for r in profile.collect()]}
    sinks.write_json_record(spark, report, os.path.join(out_dir, "report"))


def build_quality_gate_load(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "txn_raw").select(*FEED_PAYLOAD_COLUMNS)
    return quality_gate(spark, feed, FEED_SUITE, new_run_dir(spark, "quality_gate"))


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

_TRIM_ID = "regexp_replace(transaction_id, '^\\s+|\\s+$', '', 'g')"
_BLANK_ID = f"(transaction_id IS NULL OR {_TRIM_ID} = '')"
_NUM = "regexp_full_match(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?')"

QUALITY_GATE_LOAD_SQL = f"""
WITH k AS (SELECT *, coalesce(nullif({_TRIM_ID}, ''), '') AS key FROM txn_raw),
c AS (SELECT key, count(*) AS n FROM k GROUP BY key),
f AS (SELECT k.*, {_BLANK_ID} AS f1, c.n > 1 AS f2,
        (amount IS NULL OR regexp_replace(amount, '^\\s+|\\s+$', '', 'g') = '') AS f3,
        NOT coalesce({_NUM} AND TRY_CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DOUBLE) BETWEEN 0 AND 1000000, false) AS f4,
        NOT coalesce(regexp_matches(txn_ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false) AS f5,
        NOT coalesce(currency IN ('INR', 'USD', 'EUR'), false) AS f6,
        (merchant_name IS NULL OR regexp_replace(merchant_name, '^\\s+|\\s+$', '', 'g') = '') AS f7
      FROM k JOIN c ON k.key = c.key),
t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE f1 OR f2) AS q,
        count(*) FILTER (WHERE f1) AS c1, count(*) FILTER (WHERE f2) AS c2, count(*) FILTER (WHERE f3) AS c3,
        count(*) FILTER (WHERE f4) AS c4, count(*) FILTER (WHERE f5) AS c5, count(*) FILTER (WHERE f6) AS c6,
        count(*) FILTER (WHERE f7) AS c7 FROM f),
r AS (SELECT 'R1' AS rule_id, 'not_null' AS rule_type, 'transaction_id' AS column_name, 'CRITICAL' AS severity, c1 AS failed_rows FROM t
      UNION ALL SELECT 'R2', 'unique', 'transaction_id', 'CRITICAL', c2 FROM t
      UNION ALL SELECT 'R3', 'not_null', 'amount', 'WARNING', c3 FROM t
      UNION ALL SELECT 'R4', 'between', 'amount', 'WARNING', c4 FROM t
      UNION ALL SELECT 'R5', 'regex', 'txn_ts', 'WARNING', c5 FROM t
      UNION ALL SELECT 'R6', 'in_set', 'currency', 'WARNING', c6 FROM t
      UNION ALL SELECT 'R7', 'not_null', 'merchant_name', 'WARNING', c7 FROM t)
SELECT r.*, r.failed_rows = 0 AS passed, t.q AS quarantined_rows,
  CASE WHEN t.q = 0 THEN 'load_clean' WHEN 100.0 * t.q / t.rows > 20 THEN 'reject_all' ELSE 'quarantine_and_load' END AS decision,
  (100.0 * t.q / t.rows > 10) OR (t.c1 > 0 OR t.c2 > 0) AS alert
FROM r, t"""
