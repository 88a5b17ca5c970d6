"""The merchant master's history, and restating published days from late transactions."""

import datetime as dt
import os

import pytest

from helpers import data_root
from ledgerlake.operators.history import apply_snapshot, read_history
from ledgerlake.plans import gold, restatement
from ledgerlake.plans.silver import silver_transactions
from ledgerlake.sources.tables import FEED_LOAD_COLUMNS, FEED_PAYLOAD_COLUMNS, read_table

JANUARY, MARCH, MAY = dt.date(2026, 1, 1), dt.date(2026, 3, 1), dt.date(2026, 5, 1)
MASTER = "id string, city string, active boolean, note string"


def _versions(spark, path):
    rows = read_history(spark, path).select("id", "city", "active", "valid_from", "valid_to").collect()
    return sorted(map(tuple, rows), key=str)


def test_history_keeps_every_version(spark, tmp_path):
    path = str(tmp_path / "history")

    def take(date, rows):
        apply_snapshot(spark, spark.createDataFrame(rows, MASTER), date, path, "id", ["city", "active"])

    take(JANUARY, [("a", "Pune", True, "x"), ("b", None, True, "x"), ("c", "Agra", True, "x"), (None, "Goa", True, "x")])
    take(MARCH, [("a", "Pune", True, "y"), ("b", None, False, "x"), ("d", "Goa", True, "x")])
    after_march = _versions(spark, path)
    assert after_march == sorted([
        ("a", "Pune", True, JANUARY, None), ("b", None, True, JANUARY, MARCH), ("b", None, False, MARCH, None),
        ("c", "Agra", True, JANUARY, MARCH), ("d", "Goa", True, MARCH, None)], key=str)
    take(MARCH, [("d", "Goa", True, "x"), ("a", "Pune", True, "y"), ("b", None, False, "x")])
    assert _versions(spark, path) == after_march
    take(MARCH, [("a", "Pune", True, "y"), ("b", None, True, "x"), ("c", "Agra", True, "x")])  # the snapshot, corrected
    assert _versions(spark, path) == sorted([
        ("a", "Pune", True, JANUARY, None), ("b", None, True, JANUARY, None), ("c", "Agra", True, JANUARY, None)], key=str)
    take(MAY, [])
    assert all(row[4] == MAY for row in _versions(spark, path))
    take(dt.date(2026, 6, 1), [("a", "Pune", True, "x")])
    assert [row for row in _versions(spark, path) if row[0] == "a"] == [
        ("a", "Pune", True, JANUARY, MAY), ("a", "Pune", True, dt.date(2026, 6, 1), None)]
    with pytest.raises(ValueError):
        take(MARCH, [("a", "Pune", True, "x")])


def _feed(spark, rows):
    """A feed of (id, amount text, event time text, status, load time); all other columns are the same."""
    fields = [*FEED_PAYLOAD_COLUMNS, *FEED_LOAD_COLUMNS]
    full = []
    for tid, amount, event, status, loaded in rows:
        row = dict.fromkeys(fields) | {"transaction_id": tid, "merchant_id": "M1", "amount": amount, "txn_ts": event, "status": status,
                                       "ingestion_timestamp": dt.datetime(*loaded, tzinfo=dt.timezone.utc)}
        full.append(tuple(row[c] for c in fields))
    schema = ", ".join(f"{c} {'timestamp' if c == 'ingestion_timestamp' else 'string'}" for c in fields)
    return spark.createDataFrame(full, schema)


def test_restated_days_of_a_made_up_feed(spark):
    feed = _feed(spark, [
        ("late", "10", "2026-01-01 10:00:00", "COMPLETED", (2026, 1, 3)),       # loaded just after the day was published
        ("in time", "5", "2026-01-01 10:00:00", "COMPLETED", (2026, 1, 2, 23)),
        ("resent", "7", "2026-01-05 10:00:00", "COMPLETED", (2026, 1, 5)), ("resent", "7", "2026-01-05 10:00:00", "COMPLETED", (2026, 2, 1)),
        ("changed", "7", "2026-01-06 10:00:00", "COMPLETED", (2026, 1, 6)), ("changed", "7", "2026-01-06 10:00:00", "FAILED", (2026, 2, 1)),
        ("moved", "3", "2026-01-07 10:00:00", "COMPLETED", (2026, 1, 7)), ("moved", "3", "2026-01-08 10:00:00", "COMPLETED", (2026, 2, 1)),
        ("undated", "3", None, "COMPLETED", (2026, 1, 7))])
    found = restatement.restated_days(restatement.transaction_states(feed)).orderBy("report_date").collect()
    assert [(r.report_date.day, r.rows_added, r.rows_removed, r.rows_changed, int(r.published_revenue), int(r.restated_revenue))
            for r in found] == [(1, 1, 0, 0, 5, 15), (6, 0, 0, 1, 7, 0), (7, 0, 1, 0, 3, 0), (8, 1, 0, 0, 0, 3)]


def test_restating_rebuilds_the_listed_days_only(spark, tmp_path):
    root, folder = data_root("sf0.001"), str(tmp_path)
    raw, merchants = read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim")
    restatement.publish(restatement.transaction_states(raw), merchants, folder)

    def files(name):
        return {os.path.join(path, file) for path, _, names in os.walk(os.path.join(folder, name)) for file in names if "part-" in file}

    before = {name: files(name) for name in restatement.GOLD}
    days = {str(row.report_date) for row in restatement.restate(spark, raw, merchants, folder).collect()}
    silver = silver_transactions(raw, merchants).where("transaction_date IS NOT NULL")
    for name, full in (("merchant_performance", gold.merchant_performance(silver)), ("daily_summary", gold.daily_summary(silver))):
        changed = {path.split("report_date=")[1].split("/")[0] for path in before[name] ^ files(name)}
        assert days and changed == days
        stored = spark.read.parquet(os.path.join(folder, name)).where("report_date IS NOT NULL").select(*full.columns)
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
