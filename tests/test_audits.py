"""Outages, payroll and fee audits, payouts and scorecard history on small made-up tables, with results worked out by hand,
and on the given tables against SQL."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from helpers import assert_same, data_root, duckdb_over
from ledgerlake.plans import delivery, fee_audit, governed_load, monitoring, outages, payroll_audit, restatement
from ledgerlake.plans.silver import SILVER_COLUMNS

CASES = [
    (outages.build_merchant_outages, outages.MERCHANT_OUTAGES_SQL),
    (payroll_audit.build_payroll_exceptions, payroll_audit.PAYROLL_EXCEPTIONS_SQL),
    (fee_audit.build_settlement_fee_audit, fee_audit.SETTLEMENT_FEE_AUDIT_SQL),
    (delivery.build_outlet_payouts, delivery.OUTLET_PAYOUTS_SQL),
    (monitoring.build_quality_scorecard_history, monitoring.QUALITY_SCORECARD_HISTORY_SQL),
    (governed_load.build_governed_table_load, governed_load.GOVERNED_TABLE_LOAD_SQL),
    (restatement.build_restate_published_days, restatement.RESTATED_DAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("build,sql", CASES, ids=[build.__name__ for build, _ in CASES])
def test_audits_match_sql(spark, scale, build, sql):
    assert_same(build(spark, data_root(scale)), duckdb_over(data_root(scale)), sql)


def _at(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def test_outages_cross_hours_and_midnight(spark):
    rows = [("M1", "T1", "COMPLETED", _at(1, 22), "C1", 1), ("M1", "T3", "FAILED", _at(1, 23), "C1", 2), ("M1", "T2", "FAILED", _at(1, 23), "C2", 3),
            ("M1", "T4", "PENDING", _at(1, 23, 30), "C9", 9), ("M1", "T5", "FAILED", _at(2, 0, 10), "C1", 4), ("M1", "T6", "COMPLETED", _at(2, 0, 20), "C1", 5),
            ("M1", "T7", "FAILED", _at(2, 0, 30), "C1", 1), ("M1", "T8", "FAILED", _at(2, 0, 40), None, 1), ("M1", "T9", "FAILED", _at(3, 5), None, 1),
            ("M2", "T10", "FAILED", _at(1, 1), "C1", 1), ("M2", "T11", "FAILED", _at(1, 2), "C1", 1), ("M2", "T12", "COMPLETED", _at(1, 3), "C1", 1),
            ("M2", "T13", "FAILED", _at(1, 4), "C1", 1), (None, "T14", "FAILED", _at(1, 4), "C1", 1)]
    table = spark.createDataFrame(rows, "merchant_id string, transaction_id string, status string, transaction_ts timestamp, customer_id string, "
                                        "amount int").selectExpr("*", "date(transaction_ts) AS transaction_date")
    found = outages.merchant_outages(table).orderBy("started_at").collect()
    assert [(r.merchant_id, r.first_transaction_id, r.failed_txns, r.affected_customers, int(r.failed_amount)) for r in found] == [
        ("M1", "T2", 3, 2, 9), ("M1", "T7", 3, 1, 3)]
    times = [(r.started_at, r.last_failure_at, r.recovered_at) for r in found]
    local = [tuple(t and t.replace(tzinfo=dt.timezone.utc) for t in row) for row in times]
    assert local == [(_at(1, 23), _at(2, 0, 10), _at(2, 0, 20)), (_at(2, 0, 30), _at(3, 5), None)]
    assert outages.merchant_outages(table, min_failures=1).count() == 4


def test_payroll_exceptions_by_hand(spark):
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    columns = ("payroll_id long, emp_id long, payroll_month date, gross_earnings decimal(12,2), performance_bonus decimal(12,2), "
               "tds_deducted decimal(12,2), pf_deducted decimal(12,2), net_take_home decimal(12,2), loaded_at timestamp")

    def line(number, employee, month, net, loaded=1, bonus=None):
        return number, employee, month, Decimal(100), bonus, Decimal(10), Decimal(5), Decimal(net), _at(loaded, 0)

    lines = [line(1, 1, january, 85), line(1, 1, january, 80, loaded=2), line(2, 1, february, 95, bonus=Decimal(10)), line(3, 2, january, 85),
             line(4, 2, january, 85), line(5, 9, january, 85), line(6, 3, january, 85)]
    staff = [(1, dt.date(2020, 1, 1), True), (2, dt.date(2026, 1, 31), True), (3, dt.date(2026, 2, 28), True), (4, dt.date(2026, 2, 10), True),
             (5, dt.date(2020, 1, 1), False)]
    found = payroll_audit.payroll_exceptions(spark.createDataFrame(lines, columns),
                                             spark.createDataFrame(staff, "emp_id long, joining_date date, is_active boolean"))
    assert sorted(((r.emp_id, r.payroll_month.month, r.payroll_id, r.exception, r.difference and int(r.difference)) for r in found.collect()),
                  key=str) == sorted([
        (1, 1, 1, "NET_MISMATCH", -5), (2, 1, 3, "REPEATED_MONTH", None), (2, 1, 4, "REPEATED_MONTH", None), (9, 1, 5, "UNKNOWN_EMPLOYEE", None),
        (3, 1, 6, "BEFORE_JOINING", None), (2, 2, None, "MISSING_LINE", None), (3, 2, None, "MISSING_LINE", None),
        (4, 2, None, "MISSING_LINE", None)], key=str)


def test_fees_are_checked_against_the_rate_in_force(spark):
    fees = spark.createDataFrame(
        [(1, "G", "UPI", dt.date(2026, 1, 1), Decimal("1.00")), (2, "G", "UPI", dt.date(2026, 1, 10), Decimal("2.00")),
         (3, "G", "UPI", dt.date(2026, 1, 10), Decimal("9.00")), (4, "G", "UPI", dt.date(2026, 1, 20), None)],
        "fee_rule_id long, gateway string, payment_method string, effective_from date, fee_pct decimal(5,2)")
    silver = spark.createDataFrame([("T1", "UPI"), ("T2", None)], "transaction_id string, payment_method string")
    cases = [("S1", "T1", _at(9, 23), "1.00", "MATCHED"), ("S2", "T1", _at(10, 0), "2.02", "OVERCHARGED"), ("S3", "T1", _at(10, 0), "1.98", "UNDERCHARGED"),
             ("S4", "T1", _at(10, 0), "2.01", "MATCHED"), ("S5", "T1", _at(10, 0), None, "NO_FEE"), ("S6", "T1", _at(20, 0), "1.00", "NO_RATE"),
             ("S7", "T2", _at(9, 0), "1.00", "NO_RATE"), ("S8", "T9", _at(9, 0), "1.00", "NO_TRANSACTION")]
    settlements = spark.createDataFrame([(s, t, "G", Decimal(100), fee and Decimal(fee), at) for s, t, at, fee, _ in cases],
                                        "settlement_id string, transaction_id string, gateway string, settled_amount decimal(18,2), "
                                        "fee_amount decimal(18,2), settled_at timestamp")
    audit = fee_audit.fee_audit(settlements, silver, fees)
    assert {r.settlement_id: r.fee_status for r in audit.collect()} == {case[0]: case[4] for case in cases}
    summary, = fee_audit.fee_audit_summary(audit).collect()
    assert (summary.matched, summary.no_rate, summary.no_fee, summary.fee_difference) == (2, 2, 1, Decimal("0.01"))


def test_payouts_by_hand(spark):
    columns = ("order_id long, user_id long, outlet_id long, order_placed_at timestamp, delivered_at timestamp, item_total decimal(10,2), "
               "final_amount_paid decimal(10,2), order_status string, loaded_at timestamp")
    orders = [(1, 1, 7, _at(5, 0), None, Decimal(100), Decimal(90), "OUT_FOR_DELIVERY", _at(5, 1)),
              (1, 1, 7, _at(5, 0), _at(5, 1), Decimal(100), Decimal(90), "DELIVERED", _at(6, 1)),
              (2, 1, 7, _at(11, 23), _at(12, 1), Decimal(50), Decimal(60), "DELIVERED", _at(12, 1)),
              (3, 1, 7, _at(12, 0), None, Decimal(50), Decimal(60), "CANCELLED", _at(12, 1)),
              (4, 1, 8, _at(12, 0), _at(12, 1), Decimal(10), Decimal(10), "DELIVERED", _at(12, 1))]
    template = spark.read.parquet(os.path.join(data_root("sf0.001"), "food_orders.parquet")).limit(0)
    table = template.unionByName(spark.createDataFrame(orders, columns), allowMissingColumns=True)
    outlets = spark.createDataFrame([(7, 20.0)], "outlet_id long, commission_pct double")
    found = delivery.outlet_payouts(table, outlets).orderBy("outlet_id").collect()
    assert [(r.outlet_id, r.week_start.day, r.order_count, int(r.item_sales), r.commission, r.payout) for r in found] == [
        (7, 5, 2, 150, 30.0, 120.0), (8, 12, 1, 10, None, None)]


def test_scorecards_are_kept_and_replaced_by_date(spark, tmp_path):
    path = str(tmp_path / "scorecards")
    types = {"amount": "decimal(18,2)", "transaction_date": "date", "transaction_ts": "timestamp", "ingestion_timestamp": "timestamp"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in SILVER_COLUMNS)

    def score(day, ids):
        rows = [tuple(i if c == "transaction_id" else day if c == "transaction_date" else None for c in SILVER_COLUMNS) for i in ids]
        return monitoring.record_scorecards(monitoring.daily_scorecards(spark.createDataFrame(rows, schema), SILVER_COLUMNS), path)

    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 4)
    score(second, ["a", "b"])
    score(first, ["a", "a"])
    history = monitoring.scorecard_history(score(first, ["a", "b", "c", "c"])).orderBy("run_date").collect()
    assert [(r.run_date, r.row_count, r.duplicate_rate) for r in history] == [(first, 4, 0.25), (second, 2, 0.0)]
    assert history[0].previous_score is None and history[0].score_change is None
    assert history[1].previous_score == history[0].overall_quality_score and history[1].score_change == pytest.approx(25 / 3, abs=1e-5)
