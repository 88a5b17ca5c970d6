"""Teams along the reporting lines: headcount and payroll cost of everyone below each manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from ..operators.hierarchy import roll_up
from ..sources.tables import read_table


def team_rollup(employees: DataFrame, payroll: DataFrame) -> DataFrame:
    """One row per employee that someone reports to, with the size and payroll cost of the whole team below.

    A payroll line counts as it was loaded last. Reporting loops are flagged; everyone in a loop is in the team of
    all others in it. Managers missing from ``employees`` get no row and end the lines that lead to them.
    """
    lines = keep_first(payroll, ["payroll_id"], [F.col(c).desc_nulls_last() for c in ("loaded_at", "net_take_home", "gross_earnings")])
    cost = lines.groupBy("emp_id").agg(F.sum("gross_earnings").cast("decimal(28,2)").alias("payroll_cost"))
    people = employees.select("emp_id", "reporting_mgr_id", "is_active")
    nodes = people.join(cost, "emp_id", "left").select(
        F.col("emp_id").alias("node"), F.col("reporting_mgr_id").alias("parent"), F.lit(1).alias("total_reports"),
        F.coalesce("is_active", F.lit(False)).cast("int").alias("active_reports"), "payroll_cost")
    managers = (people.where(F.col("reporting_mgr_id").isNotNull()).groupBy(F.col("reporting_mgr_id").alias("node"))
                .agg(F.count_if(F.col("emp_id") != F.col("reporting_mgr_id")).alias("direct_reports")))
    return roll_up(nodes, ["total_reports", "active_reports", "payroll_cost"]).join(managers, "node").select(
        F.col("node").alias("emp_id"), "direct_reports", "total_reports", "active_reports", "payroll_cost", "levels_to_top", "in_loop")


def build_team_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Teams of all managers."""
    return team_rollup(read_table(spark, root, "employees"), read_table(spark, root, "payroll"))


TEAM_ROLLUP_SQL = """WITH RECURSIVE
line AS (
  SELECT emp_id, gross_earnings FROM payroll
  QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY loaded_at DESC, net_take_home DESC, gross_earnings DESC) = 1),
cost AS (SELECT emp_id, sum(gross_earnings) AS cost FROM line GROUP BY emp_id),
edge AS (SELECT e.emp_id AS x, m.emp_id AS up FROM employees e JOIN employees m ON e.reporting_mgr_id = m.emp_id),
above AS (SELECT x, up FROM edge UNION SELECT a.x, e.up FROM above a JOIN edge e ON a.up = e.x),
looped AS (SELECT x FROM above WHERE x = up),
team AS (
  SELECT up AS emp_id, count(*) AS total, count(*) FILTER (WHERE is_active) AS active, coalesce(sum(cost), 0) AS cost
  FROM above JOIN employees e ON e.emp_id = x LEFT JOIN cost c ON c.emp_id = x WHERE x <> up GROUP BY up),
lines AS (SELECT x, count(*) AS levels, bool_or(up IN (SELECT x FROM looped)) AS stuck FROM above GROUP BY x)
SELECT e.emp_id, (SELECT count(*) FROM employees r WHERE r.reporting_mgr_id = e.emp_id AND r.emp_id <> e.emp_id) AS direct_reports,
  coalesce(total, 0) AS total_reports, coalesce(active, 0) AS active_reports, coalesce(t.cost, 0)::DECIMAL(28,2) AS payroll_cost,
  CASE WHEN NOT coalesce(stuck, false) THEN coalesce(levels, 0)::INT END AS levels_to_top, e.emp_id IN (SELECT x FROM looped) AS in_loop
FROM employees e LEFT JOIN team t ON t.emp_id = e.emp_id LEFT JOIN lines l ON l.x = e.emp_id
WHERE e.emp_id IN (SELECT reporting_mgr_id FROM employees)"""
