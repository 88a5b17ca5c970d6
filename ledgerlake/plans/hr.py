"""HR warehouse models: payroll ledger with the grade in force, people dimension, headcount.

The grade in force for a payroll month is an as-of lookup. It is computed per distinct
(employee, month) pair: compensation rows join on the employee, rows effective after the
month end drop, and the latest remaining row per pair wins. The fan-out is bounded by one
employee's compensation history, and the result joins back to the ledger on the pair.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import sha256_hex
from ..functions.parse import years_crossed
from ..operators.dedup import keep_first
from ..operators.topk import top_k_ranked
from ..sources import sinks
from ..sources.tables import read_table
from ..session import new_run_dir

AS_OF = dt.date(2026, 6, 30)

LEDGER_COLUMNS = ("payroll_id", "payroll_month", "emp_id", "department_id", "work_location", "employment_type",
                  "grade_band", "gross_earnings", "net_take_home", "tds_deducted", "pf_deducted", "performance_bonus",
                  "payment_status", "payment_date", "_loaded_at")


def _loaded(as_of: dt.date):
    return F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)).cast("timestamp")


def latest_payroll_lines(payroll: DataFrame) -> DataFrame:
    """Newest line per payroll_id; equal load times keep the larger net take-home."""
    return keep_first(payroll, ["payroll_id"], [F.col("loaded_at").desc_nulls_last(),
                                                F.col("net_take_home").desc_nulls_last()])


def grade_in_force(lines: DataFrame, compensation: DataFrame) -> DataFrame:
    """(emp_id, payroll_month, grade_band): the latest compensation row effective by the month end;
    same-date rows tie-break to the larger basic CTC, then the larger grade."""
    pairs = lines.select("emp_id", "payroll_month").distinct()
    comp = compensation.where(F.col("emp_id").isNotNull()).select("emp_id", "effective_date", "basic_ctc", "grade_band")
    candidates = (pairs.join(comp, "emp_id")
                  .where(F.col("effective_date") <= F.last_day("payroll_month")))
    best = keep_first(candidates, ["emp_id", "payroll_month"], [
        F.col("effective_date").desc(), F.col("basic_ctc").desc_nulls_last(), F.col("grade_band").desc_nulls_last()],
        tie_break_all=False)
    return best.select("emp_id", "payroll_month", "grade_band")


def payroll_ledger(lines: DataFrame, employees: DataFrame, compensation: DataFrame) -> DataFrame:
    """Ledger rows for lines of known employees, with department, location, type and grade."""
    emp = employees.select("emp_id", "department_id", "work_location", "employment_type")
    joined = lines.join(emp, "emp_id")
    grades = grade_in_force(joined, compensation)
    return (joined.join(grades, ["emp_id", "payroll_month"], "left")
            .withColumn("_loaded_at", F.col("loaded_at"))
            .select(*LEDGER_COLUMNS))


def load_ledger_incrementally(spark: SparkSession, payroll: DataFrame, employees: DataFrame,
                              compensation: DataFrame, path: str, up_to=None) -> int:
    """One incremental run: lines newer than the ledger's high-water mark, upserted by payroll_id."""
    mark = sinks.high_water_mark(spark, path, "_loaded_at")
    new = payroll if mark is None else payroll.where(F.col("loaded_at") > F.lit(mark))
    if up_to is not None:
        new = new.where(F.col("loaded_at") <= F.lit(up_to))
    latest = latest_payroll_lines(new)
    folder = new_run_dir(spark, "ledger_batch")
    latest.write.parquet(os.path.join(folder, "latest"))
    latest = spark.read.parquet(os.path.join(folder, "latest"))
    payroll_ledger(latest, employees, compensation).write.parquet(os.path.join(folder, "rows"))
    batch = spark.read.parquet(os.path.join(folder, "rows"))
    n = batch.count()
    if n or not latest.isEmpty():
        sinks.upsert(spark, batch, path, "payroll_id", "payroll_month", replaced=latest)
    return n


def dim_people(employees: DataFrame, reviews: DataFrame, as_of=AS_OF) -> DataFrame:
    """Employees with every review of their latest cycle (ties kept), age, tenure and hashed ids."""
    latest_cycle = reviews.groupBy("emp_id").agg(F.max("review_cycle").alias("review_cycle"))
    latest = reviews.join(latest_cycle, ["emp_id", "review_cycle"]).select(
        "emp_id", "review_id", "final_rating", "promotion_recommended")
    rating = F.when(F.col("final_rating").isNotNull(), F.format_string("%.1f", F.col("final_rating")))
    return employees.join(latest, "emp_id", "left").select(
        "emp_id", "review_id", "emp_code", "department_id", "designation_id", "grade_band", "employment_type",
        "work_location", "joining_date", "is_active",
        years_crossed(F.col("date_of_birth"), F.lit(as_of)).alias("age_band"),
        F.datediff(F.lit(as_of), F.col("joining_date")).cast("int").alias("tenure_days"),
        F.coalesce(rating, F.lit("NOT_REVIEWED")).alias("latest_rating"),
        F.coalesce(F.col("promotion_recommended"), F.lit(False)).alias("promotion_flag"),
        sha256_hex("personal_email").alias("email_hash"),
        sha256_hex("pan_number").alias("pan_hash"),
        _loaded(as_of).alias("_loaded_at"))


def headcount(employees: DataFrame, as_of=AS_OF) -> DataFrame:
    """Headcount, active and contractor counts and mean tenure per department, location, type, grade."""
    return employees.groupBy("department_id", "work_location", "employment_type", "grade_band").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_count"),
        F.count_if(F.coalesce(F.col("employment_type") == "CONTRACT", F.lit(False))).alias("contractor_count"),
        F.avg(F.datediff(F.lit(as_of), F.col("joining_date"))).cast("double").alias("avg_tenure_days"))


def hash_identifiers(employees: DataFrame, columns=("personal_email", "mobile_number", "pan_number",
                                                   "bank_account_number"), salt: str | None = None) -> DataFrame:
    """Contact and tax identifiers replaced by SHA-256 hex of the stored text (salt appended)."""
    return employees.select("emp_id", "emp_code", *[sha256_hex(c, salt).alias(c) for c in columns])


# --- query entry points ----------------------------------------------------------------------

def _hr(spark, root):
    return (read_table(spark, root, "payroll"), read_table(spark, root, "employees"),
            read_table(spark, root, "comp_history"))


# Load time splitting payroll into two incremental runs in the ledger job.
SECOND_RUN_FROM = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def build_payroll_ledger_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the ledger in a fresh folder with two incremental runs and an idle re-run."""
    payroll, employees, comp = _hr(spark, root)
    path = os.path.join(new_run_dir(spark, "fct_payroll_ledger"), "table")
    load_ledger_incrementally(spark, payroll, employees, comp, path, up_to=SECOND_RUN_FROM)
    load_ledger_incrementally(spark, payroll, employees, comp, path)
    load_ledger_incrementally(spark, payroll, employees, comp, path)
    return sinks.read_or_empty(spark, path, payroll_ledger(payroll, employees, comp)).select(*LEDGER_COLUMNS)


def build_dim_people(spark: SparkSession, root: str) -> DataFrame:
    return dim_people(read_table(spark, root, "employees"), read_table(spark, root, "perf_reviews"))


def build_headcount(spark: SparkSession, root: str) -> DataFrame:
    return headcount(read_table(spark, root, "employees"))


def build_hash_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return hash_identifiers(read_table(spark, root, "employees"))


def build_latest_history_rows(spark: SparkSession, root: str) -> DataFrame:
    payroll = read_table(spark, root, "payroll")
    top = top_k_ranked(payroll, [F.col("loaded_at").desc(), F.col("payroll_id").desc(),
                                F.col("net_take_home").desc()], 100)
    return top.select("rank", "payroll_id", "emp_id", "payment_status", "net_take_home", "loaded_at")


def build_hr_models(spark: SparkSession, root: str) -> DataFrame:
    """Build the HR models in dependency order and report each one's size."""
    payroll, employees, comp = _hr(spark, root)
    reviews = read_table(spark, root, "perf_reviews")
    folder = new_run_dir(spark, "hr_models")
    report = []

    def publish(name, kind, df):
        if kind == "view":
            out = sinks.materialize(spark, df, name, "view")
        elif kind == "table":
            out = sinks.materialize(spark, df, name, "table", os.path.join(folder, name))
        else:
            out = df
            out.createOrReplaceTempView(name)
        report.append((name, kind, out.count()))
        return out

    workforce = publish("stg_workforce", "view", employees.where(F.col("emp_id").isNotNull()))
    compensation = publish("stg_compensation", "view", comp.where(F.col("emp_id").isNotNull()))
    lines = publish("stg_monthly_payroll", "view", payroll)
    performance = publish("stg_performance", "view", reviews)
    ledger_path = os.path.join(folder, "fct_payroll_ledger")
    load_ledger_incrementally(spark, lines, workforce, compensation, ledger_path)
    publish("fct_payroll_ledger", "incremental", sinks.read_or_empty(spark, ledger_path, payroll_ledger(lines, workforce, compensation)))
    publish("dim_people", "table", dim_people(workforce, performance))
    publish("int_headcount", "table", headcount(workforce))
    return spark.createDataFrame(report, "model_name string, materialization string, row_count bigint")


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

PAYROLL_LEDGER_CTE = """
lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY payroll_id
            ORDER BY loaded_at DESC, net_take_home DESC, emp_id, payroll_month, working_days, present_days,
            gross_earnings, performance_bonus NULLS FIRST, tds_deducted, pf_deducted, payment_status,
            payment_date NULLS FIRST) AS rn FROM payroll) WHERE rn = 1),
j AS (SELECT l.*, e.department_id, e.work_location, e.employment_type FROM lines l JOIN employees e ON l.emp_id = e.emp_id),
g AS (SELECT emp_id, payroll_month, grade_band FROM (
        SELECT p.emp_id, p.payroll_month, c.grade_band, row_number() OVER (PARTITION BY p.emp_id, p.payroll_month
          ORDER BY c.effective_date DESC, c.basic_ctc DESC NULLS LAST, c.grade_band DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT emp_id, payroll_month FROM j) p
        JOIN comp_history c ON c.emp_id = p.emp_id AND c.effective_date <= last_day(p.payroll_month)) WHERE rn = 1),
ledger AS (SELECT j.payroll_id, j.payroll_month, j.emp_id, j.department_id, j.work_location, j.employment_type,
             g.grade_band, j.gross_earnings, j.net_take_home, j.tds_deducted, j.pf_deducted, j.performance_bonus,
             j.payment_status, j.payment_date, j.loaded_at AS _loaded_at
           FROM j LEFT JOIN g ON j.emp_id = g.emp_id AND j.payroll_month = g.payroll_month)"""

PAYROLL_LEDGER_INCREMENTAL_SQL = f"WITH {PAYROLL_LEDGER_CTE} SELECT * FROM ledger"

DIM_PEOPLE_SQL = """
WITH lc AS (SELECT emp_id, max(review_cycle) AS review_cycle FROM perf_reviews GROUP BY 1),
r AS (SELECT p.emp_id, p.review_id, p.final_rating, p.promotion_recommended FROM perf_reviews p
      JOIN lc ON p.emp_id = lc.emp_id AND p.review_cycle = lc.review_cycle)
SELECT e.emp_id, r.review_id, e.emp_code, e.department_id, e.designation_id, e.grade_band, e.employment_type,
       e.work_location, e.joining_date, e.is_active, CAST(2026 - year(e.date_of_birth) AS INTEGER) AS age_band,
       CAST(DATE '2026-06-30' - e.joining_date AS INTEGER) AS tenure_days,
       coalesce(printf('%.1f', r.final_rating), 'NOT_REVIEWED') AS latest_rating,
       coalesce(r.promotion_recommended, false) AS promotion_flag,
       sha256(e.personal_email) AS email_hash, sha256(e.pan_number) AS pan_hash,
       TIMESTAMPTZ '2026-06-30 00:00:00+00' AS _loaded_at
FROM employees e LEFT JOIN r ON e.emp_id = r.emp_id"""

HEADCOUNT_SQL = """
SELECT department_id, work_location, employment_type, grade_band, count(*) AS headcount,
       count(*) FILTER (WHERE is_active) AS active_count, count(*) FILTER (WHERE employment_type = 'CONTRACT') AS contractor_count,
       avg(DATE '2026-06-30' - joining_date) AS avg_tenure_days
FROM employees GROUP BY 1, 2, 3, 4"""

HASH_IDENTIFIERS_SQL = """
SELECT emp_id, emp_code, sha256(personal_email) AS personal_email, sha256(mobile_number) AS mobile_number,
       sha256(pan_number) AS pan_number, sha256(bank_account_number) AS bank_account_number FROM employees"""

LATEST_HISTORY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at DESC, payroll_id DESC, net_take_home DESC) AS INTEGER) AS rank,
       payroll_id, emp_id, payment_status, net_take_home, loaded_at
FROM payroll QUALIFY rank <= 100"""

HR_MODELS_BUILD_SQL = f"""
SELECT 'stg_workforce' AS model_name, 'view' AS materialization, (SELECT count(*) FROM employees WHERE emp_id IS NOT NULL) AS row_count
UNION ALL SELECT 'stg_compensation', 'view', (SELECT count(*) FROM comp_history WHERE emp_id IS NOT NULL)
UNION ALL SELECT 'stg_monthly_payroll', 'view', (SELECT count(*) FROM payroll)
UNION ALL SELECT 'stg_performance', 'view', (SELECT count(*) FROM perf_reviews)
UNION ALL SELECT 'fct_payroll_ledger', 'incremental', (SELECT count(*) FROM ({PAYROLL_LEDGER_INCREMENTAL_SQL}))
UNION ALL SELECT 'dim_people', 'table', (SELECT count(*) FROM ({DIM_PEOPLE_SQL}))
UNION ALL SELECT 'int_headcount', 'table', (SELECT count(*) FROM ({HEADCOUNT_SQL}))"""
