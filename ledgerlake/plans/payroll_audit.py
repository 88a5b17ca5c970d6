"""Audit of payroll lines before payout: what is wrong, and which lines should be there but are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .hr import latest_payroll_lines


def payroll_exceptions(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per payroll line and check that it fails, and per line that is missing.

    Checks are NET_MISMATCH (with the difference to what earnings and deductions give), UNKNOWN_EMPLOYEE,
    BEFORE_JOINING and REPEATED_MONTH. MISSING_LINE comes from the grid of active employees and payroll months,
    from the month in which they joined.
    """
    lines = latest_payroll_lines(payroll)
    staff = employees.select("emp_id", "joining_date", "is_active")
    per_month = lines.groupBy("emp_id", "payroll_month").agg(F.count("*").alias("_lines"))
    checked = (lines.join(staff.select("emp_id", "joining_date", F.lit(True).alias("_known")), "emp_id", "left")
               .join(per_month, ["emp_id", "payroll_month"]))
    expected = (F.col("gross_earnings") + F.coalesce("performance_bonus", F.lit(0)) - F.col("tds_deducted") - F.col("pf_deducted"))
    difference = (F.col("net_take_home") - expected).cast("decimal(18,2)")
    checks = {"NET_MISMATCH": difference != 0, "UNKNOWN_EMPLOYEE": F.col("_known").isNull(),
              "BEFORE_JOINING": F.col("joining_date") > F.last_day("payroll_month"), "REPEATED_MONTH": F.col("_lines") > 1}
    failed = F.array_compact(F.array(*[F.when(failing, F.lit(name)) for name, failing in checks.items()]))
    wrong = (checked.withColumn("exception", F.explode(failed))
             .select("emp_id", "payroll_month", "payroll_id", "exception",
                     F.when(F.col("exception") == "NET_MISMATCH", difference).alias("difference")))

    # One row with the list of payroll months, which grows with the calendar only.
    months = lines.agg(F.collect_set("payroll_month").alias("months"))
    due = (staff.where("is_active").join(F.broadcast(months)).select("emp_id", "joining_date", F.explode("months").alias("payroll_month"))
           .where(F.col("joining_date") <= F.last_day("payroll_month")))
    missing = due.join(per_month, ["emp_id", "payroll_month"], "left_anti").select(
        "emp_id", "payroll_month", F.lit(None).cast("bigint").alias("payroll_id"), F.lit("MISSING_LINE").alias("exception"),
        F.lit(None).cast("decimal(18,2)").alias("difference"))
    return wrong.unionByName(missing)


def build_payroll_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Exceptions of all payroll lines and employees."""
    return payroll_exceptions(read_table(spark, root, "payroll"), read_table(spark, root, "employees"))


PAYROLL_EXCEPTIONS_SQL = """
WITH lines AS (
  SELECT * FROM payroll QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY loaded_at DESC, net_take_home DESC, emp_id,
    payroll_month, working_days, present_days, gross_earnings, performance_bonus NULLS FIRST, tds_deducted, pf_deducted) = 1),
checked AS (
  SELECT l.*, e.emp_id AS known, e.joining_date,
    net_take_home - (gross_earnings + coalesce(performance_bonus, 0) - tds_deducted - pf_deducted) AS difference,
    count(*) OVER (PARTITION BY l.emp_id, payroll_month) AS n
  FROM lines l LEFT JOIN employees e ON l.emp_id = e.emp_id)
SELECT emp_id, payroll_month, payroll_id, 'NET_MISMATCH' AS exception, difference::DECIMAL(18,2) AS difference
FROM checked WHERE difference != 0
UNION ALL SELECT emp_id, payroll_month, payroll_id, 'UNKNOWN_EMPLOYEE', NULL FROM checked WHERE known IS NULL
UNION ALL SELECT emp_id, payroll_month, payroll_id, 'BEFORE_JOINING', NULL FROM checked WHERE joining_date > last_day(payroll_month)
UNION ALL SELECT emp_id, payroll_month, payroll_id, 'REPEATED_MONTH', NULL FROM checked WHERE n > 1
UNION ALL SELECT e.emp_id, m.payroll_month, NULL, 'MISSING_LINE', NULL
FROM employees e, (SELECT DISTINCT payroll_month FROM lines) m
WHERE e.is_active AND e.joining_date <= last_day(m.payroll_month)
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.emp_id = e.emp_id AND l.payroll_month = m.payroll_month)"""
