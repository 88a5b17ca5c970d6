"""Loading tables by sensitivity, and erasing customers. All names, numbers and addresses are made up for the tests."""

import datetime as dt
import os

import pytest

from ledgerlake.plans.erasure import erase_customers, store_customer_data
from ledgerlake.plans.governed_load import Decision, load_governed, store
from ledgerlake.plans.privacy import RestrictedTable


def _tables(spark):
    staff = [("E1", "ABCDE1234F", "9876543210", "asha@corp.example", "Pune"), ("E2", "PQRSX9876K", None, "no address", "Agra"),
             ("E3", "ABCDE1234F", "9876543210", "asha@corp.example", None)]
    return {
        "employees": spark.createDataFrame(staff, "id string, pan string, phone string, email string, city string"),
        "vendors": spark.createDataFrame([("ABCDE1234F",)], "pan string"),
        "contacts": spark.createDataFrame([("V1", "+919876543210"), ("V2", "12")], "id string, phone string"),
        "cities": spark.createDataFrame([("Pune", 1), ("Agra", 2)], "city string, n int"),
        "empty": spark.createDataFrame([], "city string, n int"),
    }


def test_tables_are_loaded_by_their_tier(spark, tmp_path):
    tables, folder = _tables(spark), str(tmp_path)
    found = {row.table_name: tuple(row)[1:] for row in load_governed(spark, tables, folder, signed_off=["employees"]).collect()}
    assert found == {"employees": ("RESTRICTED", "MASKED", 3, ["email", "pan", "phone"]), "vendors": ("RESTRICTED", "BLOCKED", 0, []),
                     "contacts": ("CONFIDENTIAL", "MASKED", 2, ["phone"]), "cities": ("PUBLIC", "RAW", 2, []), "empty": ("PUBLIC", "RAW", 0, [])}
    assert not os.path.exists(os.path.join(folder, "vendors"))
    first, second, third = spark.read.parquet(os.path.join(folder, "employees")).orderBy("id").collect()
    assert (first.id, first.city, first.phone) == ("E1", "Pune", "XXXXXX3210") and second.phone is None and third.city is None
    assert first.email.endswith("@corp.example") and "asha" not in first.email and second.email not in (None, "no address")
    assert first.pan == third.pan != second.pan and "ABCDE" not in first.pan
    assert sorted(spark.read.parquet(os.path.join(folder, "cities")).collect()) == [("Agra", 2), ("Pune", 1)]


@pytest.mark.parametrize("tier", ["CONFIDENTIAL", "RESTRICTED"])
def test_sensitive_tables_are_not_loaded_raw(spark, tmp_path, tier):
    path = str(tmp_path / "employees")
    with pytest.raises(RestrictedTable):
        store(_tables(spark)["employees"], Decision("employees", tier, "RAW", {}), path)
    assert not os.path.exists(path)


def test_erased_customers_leave_the_ledger_whole(spark, tmp_path):
    folder = str(tmp_path)
    day = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    feed = [("T1", " C1 ", "d1", "10.0.0.1", "5", day), ("T1", " C1 ", "d1", "10.0.0.1", "5", day), ("T2", "c1", "d2", "10.0.0.2", " 6 ", day),
            ("T3", None, "d3", "10.0.0.3", "7", day), ("T4", "  ", "d4", "10.0.0.4", "8", day + dt.timedelta(days=1)),
            ("T5", "C2", "d5", "10.0.0.5", "9", day + dt.timedelta(days=2))]
    profiles = [("C1", "Asha", dt.date(2025, 1, 1)), ("C2", "Ravi", dt.date(2025, 1, 9)), ("C3", "Mina", None)]
    store_customer_data(
        spark.createDataFrame(profiles, "customer_id string, full_name string, registration_date date"),
        spark.createDataFrame(feed, "transaction_id string, customer_id string, device_id string, ip_address string, amount string, "
                                    "ingestion_timestamp timestamp"), folder)
    requests = spark.createDataFrame([("C1",), ("C1 ",), ("C3",), ("C9",), (" ",), (None,)], "customer_id string")

    def state():
        rows = spark.read.parquet(os.path.join(folder, "txn_raw")).drop("ingestion_timestamp", "load_date").collect()
        return sorted(map(tuple, rows)), [r.customer_id for r in spark.read.parquet(os.path.join(folder, "cust_profiles")).collect()]

    log = [(r.table_name, r.rows_changed) for r in erase_customers(spark, requests, folder).collect()]
    erased = ("ERASED", "ERASED", "ERASED", "5")
    after = state()
    assert after == ([("T1", *erased), ("T1", *erased), *[row[:5] for row in feed[2:]]], ["C2"])
    assert sorted(log) == [("cust_profiles", 2), ("txn_raw", 2)]
    assert [(r.table_name, r.rows_changed) for r in erase_customers(spark, requests, folder).collect()] == log and state() == after
