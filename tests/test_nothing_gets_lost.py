"""Jobs keep every row and value they should, and apply only what was asked. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import data_root
from ledgerlake.operators.remediation import remediate_ledger
from ledgerlake.plans import delivery, hr, partners
from ledgerlake.plans.incidents import error_signatures
from ledgerlake.plans.quality_gate import repair_feed
from ledgerlake.sources import landing, sinks
from ledgerlake.sources.tables import read_table

DAY = dt.date(2026, 3, 1)


def test_every_failure_counts_under_its_signature(spark):
    trace = 'Traceback:\n  File "/srv/%s/a.py", line %d, in run\r\n    total += row["x"]\n    ~~~^^\nKeyError: "x"\n\n'
    at = [dt.datetime(2026, 1, d) for d in range(1, 7)]
    rows = [(1, at[0], trace % ("a1", 5), "old", True), (2, at[1], trace % ("b2", 77), "new", True),
            (3, at[2], trace % ("c3", 9), "bad", False), (4, at[3], 'KeyError: "x"', None, None),
            (5, at[4], None, None, None), (6, at[5], " \n", None, None)]
    found = error_signatures(spark.createDataFrame(
        rows, "failure_id long, failed_at timestamp, error_text string, fixed_code string, fix_succeeded boolean")).collect()
    by_parts = {(r.message, r.context): (r.failure_count, r.fixed_count, r.latest_fix) for r in found}
    assert by_parts == {('KeyError: "x"', 'total += row["x"]'): (3, 2, "new"), ('KeyError: "x"', None): (1, 0, None),
                        (None, None): (2, 0, None)}


def test_remediation_applies_only_approved_fixes(spark):
    raw = read_table(spark, data_root("odd"), "txn_raw")
    merchants = read_table(spark, data_root("odd"), "merchant_dim")
    assert remediate_ledger(raw, merchants, {}).count() == raw.count()
    no_id = raw.where(F.coalesce(F.trim("transaction_id", F.lit(" \t")), F.lit("")) == "").count()
    deduped = remediate_ledger(raw, merchants, {"dedup": "APPLY", "drop_null_ids": "REJECT"})
    assert no_id > 1 and deduped.where("coalesce(transaction_id, '') = ''").count() == no_id


def test_partner_quarantine_holds_copies(spark, tmp_path):
    raw = read_table(spark, data_root("sf0.001"), "txn_raw").where("transaction_id IS NOT NULL").limit(20)
    tripled = raw.unionByName(raw).unionByName(raw)
    owners = spark.createDataFrame([("P1", "M000000000")], "partner_id string, merchant_id string")
    salts = spark.createDataFrame([("P1", "made-up-salt")], "partner_id string, salt string")
    assert partners.export_partner_feeds(spark, tripled, owners, salts, str(tmp_path), DAY, "r1").count() == 0
    parsed = partners.parse_feed(tripled).where("transaction_id IS NOT NULL")
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == parsed.count()


def test_a_failed_read_is_not_an_empty_day(spark, tmp_path, monkeypatch):
    assert landing.ingest_bronze(spark, str(tmp_path), [DAY]).count() == 0
    monkeypatch.setattr(landing, "read_csv_raw", lambda spark, path, columns: spark.range(1).select("no_such_column"))
    with pytest.raises(AnalysisException):
        landing.ingest_bronze(spark, str(tmp_path), [DAY])


def test_exports_keep_outer_white_space(spark, tmp_path):
    rows = [("  T1 ", 'a "quoted", value'), ("\tT2", None)]
    sinks.write_csv(spark.createDataFrame(rows, "id string, note string"), str(tmp_path / "out"))
    back = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_impossible_dates_are_marked(spark):
    feed = spark.createDataFrame([("1", "2026-02-30 10:00:00"), ("1", "2026-02-28 10:00:00")], "amount string, txn_ts string")
    assert [r.txn_ts for r in repair_feed(feed, None).collect()] == ["INVALID_DATE", "2026-02-28 10:00:00"]


def _rerun(spark, path, rows, id_column, owner_column, load, build):
    """Load a row, then a newer version with an unknown owner; the table must equal one built at once."""
    first = rows.limit(1)
    later = first.withColumn(owner_column, F.lit(-1).cast("long")).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    load(first, path)
    assert spark.read.parquet(path).count() == 1
    load(first.unionByName(later), path)
    assert spark.read.parquet(path).count() == build(first.unionByName(later)).count() == 0


def test_reissued_line_of_unknown_employee_replaces_the_old_one(spark, tmp_path):
    payroll, employees, compensation = (read_table(spark, data_root("sf0.001"), t) for t in ("payroll", "employees", "comp_history"))
    _rerun(spark, str(tmp_path / "t"), payroll.join(employees.select("emp_id"), "emp_id", "left_semi"), "payroll_id", "emp_id",
           lambda rows, path: hr.load_ledger_incrementally(spark, rows, employees, compensation, path),
           lambda rows: hr.payroll_ledger(hr.latest_payroll_lines(rows), employees, compensation))


def test_snapshot_with_unknown_outlet_replaces_the_old_one(spark, tmp_path):
    orders, outlets, ratings = (read_table(spark, data_root("sf0.001"), t) for t in ("food_orders", "outlets", "food_ratings"))
    _rerun(spark, str(tmp_path / "t"), orders.where("order_id IS NOT NULL").join(outlets.select("outlet_id"), "outlet_id", "left_semi"),
           "order_id", "outlet_id", lambda rows, path: delivery.load_deliveries_incrementally(spark, rows, outlets, ratings, path),
           lambda rows: delivery.fact_deliveries(delivery.latest_orders(rows), outlets, ratings))
