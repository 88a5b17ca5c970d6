"""Failure analysis: recurring faults of job runs with the latest fix that worked, and an audit of
automated triage decisions against the labels that people gave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import trim_any
from ..sources.tables import read_table

SIGNATURE_LENGTH = 12


def normalize_message(c: Column) -> Column:
    """Error text without file paths, line numbers and counts, so one fault matches across deployments."""
    no_paths = F.regexp_replace(trim_any(c), r"(/[^\s/]+)+/?", "<path>")
    return F.regexp_replace(no_paths, r"\b[0-9]+\b", "<n>")


def fingerprint(message: Column, context: Column, length: int = SIGNATURE_LENGTH) -> Column:
    """Short MD5 of the normalized error and the line before it."""
    return F.substring(F.md5(F.concat_ws("\n", F.coalesce(normalize_message(message), F.lit("")),
                                         F.coalesce(normalize_message(context), F.lit("")))), 1, length)


def trace_lines(error_text: Column) -> Column:
    """Lines of a call trace without outer white space, blank lines and lines that only mark a place."""
    lines = F.transform(F.split(error_text, r"\r?\n"), trim_any)
    return F.filter(lines, lambda line: ~line.rlike(r"^[~^\s]*$"))


def error_signatures(failures: DataFrame) -> DataFrame:
    """Job failures grouped by signature, with counts and the latest fix that succeeded.

    The signature covers the exception, which is the last line of the trace, and the code line before
    it. A failure without any text counts under the signature of empty text. ``failures`` are
    rows of failure_id, failed_at, error_text, fixed_code and fix_succeeded.
    """
    lines = failures.withColumn("lines", F.coalesce(trace_lines(F.col("error_text")), F.array().cast("array<string>")))
    before = F.get("lines", F.size("lines") - 2)
    parts = lines.select("failure_id", "failed_at", "fixed_code", "fix_succeeded",
                         F.get("lines", F.size("lines") - 1).alias("message"),
                         F.when(~before.rlike("^(File |Traceback )"), before).alias("context"))
    latest_fix = F.when(F.col("fix_succeeded"), F.struct("failed_at", "failure_id"))
    return parts.groupBy(fingerprint(F.col("message"), F.col("context")).alias("signature")).agg(
        F.min("message").alias("message"), F.min("context").alias("context"),
        F.count("*").alias("failure_count"), F.count_if(F.coalesce("fix_succeeded", F.lit(False))).alias("fixed_count"),
        F.max("failed_at").alias("last_failed_at"), F.max_by("fixed_code", latest_fix).alias("latest_fix"),
        F.max(latest_fix)["failed_at"].alias("latest_fix_at"))


def build_error_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Recurring faults over all failed job runs."""
    return error_signatures(read_table(spark, root, "job_failures"))


def decision_report(decisions: DataFrame) -> DataFrame:
    """Per decision, and in a TOTAL row: how many there are, how many agree with their label, latency
    and tokens. Accuracy covers labelled decisions only; letter case doesn't matter."""
    decision, expected = F.upper(trim_any("decision")), F.upper(trim_any("expected_decision"))
    rows = decisions.select(decision.alias("decision"), (decision == expected).alias("correct"), "confidence",
                            "latency_ms", "input_tokens", "output_tokens")
    rolled = rows.rollup("decision").agg(
        F.grouping("decision").alias("_total"), F.count("*").alias("decisions"), F.count("correct").alias("labelled"),
        F.count_if("correct").alias("correct"), F.avg("confidence").alias("avg_confidence"),
        F.avg("latency_ms").alias("avg_latency_ms"), F.max("latency_ms").alias("max_latency_ms"),
        F.sum("input_tokens").alias("input_tokens"), F.sum("output_tokens").alias("output_tokens"))
    return rolled.select(
        F.when(F.col("_total") == 1, "TOTAL").otherwise(F.col("decision")).alias("decision"), "decisions", "labelled",
        "correct", F.round(F.try_divide(F.col("correct") * 100.0, F.col("labelled")), 2).alias("accuracy_pct"),
        "avg_confidence", "avg_latency_ms", "max_latency_ms", "input_tokens", "output_tokens")


def build_decision_report(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all traced triage decisions."""
    return decision_report(read_table(spark, root, "triage_decisions"))


DECISION_REPORT_SQL = """
WITH d AS (SELECT upper(trim(decision)) AS decision, upper(trim(decision)) = upper(trim(expected_decision)) AS correct,
             confidence, latency_ms, input_tokens, output_tokens FROM triage_decisions)
SELECT CASE WHEN grouping(decision) = 1 THEN 'TOTAL' ELSE decision END AS decision, count(*) AS decisions,
  count(correct) AS labelled, count(*) FILTER (WHERE correct) AS correct,
  CASE WHEN count(correct) > 0 THEN round(100.0 * count(*) FILTER (WHERE correct) / count(correct), 2) END AS accuracy_pct,
  avg(confidence) AS avg_confidence, avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
  sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens
FROM d GROUP BY ROLLUP (decision)"""
