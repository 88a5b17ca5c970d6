"""Streaming jobs over small landed files: restarts from the checkpoint add nothing and the
results equal the batch rules."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import data_root
from ledgerlake.streaming import failures, jobs
from ledgerlake.streaming.settlements import watch_settlements

SCHEMA = "transaction_id string, amount string, currency string, ingestion_timestamp timestamp"


def _land(spark, folder, name, rows, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(path + ".tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (mtime, mtime))


def _ts(day, hour=2):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_first_arrival_dedup_survives_restart(spark, tmp_path):
    landing, f = str(tmp_path / "landing"), jobs.sink_folders(str(tmp_path / "job"))
    _land(spark, landing, "a", [("T1", "1", "INR", _ts(1)), ("T2", "2", "INR", _ts(1)), (" T1 ", "9", "INR", _ts(1, 3)),
                                (" ", "3", "INR", _ts(1))], 1_000)
    _land(spark, landing, "b", [("T3", "3", "INR", _ts(2)), ("T1", "4", "INR", _ts(3))], 2_000)
    args = (spark, landing, spark.createDataFrame([], SCHEMA).schema, f["out"], f["state"], f["checkpoint"],
            "transaction_id", "ingestion_timestamp", dt.timedelta(days=7))
    jobs.first_arrival_dedup(*args, files_per_batch=1)
    # resend of T2 within the delay, and T3 far beyond it
    _land(spark, landing, "c", [("T2", "2", "INR", _ts(4)), ("T3", "5", "INR", _ts(20))], 3_000)
    jobs.first_arrival_dedup(*args, files_per_batch=1)
    jobs.first_arrival_dedup(*args, files_per_batch=1)
    out = spark.read.parquet(f["out"])
    got = sorted((r.transaction_id, r.amount) for r in out.collect())
    assert ("T1", "1") in got and ("T2", "2") in got and ("T3", "3") in got
    assert [g for g in got if g[0] in ("T1", "T2")] == [("T1", "1"), ("T2", "2")]
    assert all(k.strip() for k, _ in got)


def test_quality_ingest_routes_every_row_once(spark, tmp_path):
    landing, f = str(tmp_path / "landing"), jobs.sink_folders(str(tmp_path / "job"))
    rows_a = [("T1", " 10.5 ", "INR", _ts(1)), (None, "1", "INR", _ts(1)), ("T2", "1,000", "usd", _ts(1))]
    rows_b = [("T3", "2000000", "EUR", _ts(2)), ("T3", "5", None, _ts(2))]
    _land(spark, landing, "a", rows_a, 1_000)
    cols = ("transaction_id", "amount", "currency", "ingestion_timestamp")
    schema = spark.createDataFrame([], SCHEMA).schema
    jobs.quality_ingest(spark, landing, schema, f["clean"], f["quarantine"], f["checkpoint"], cols, files_per_batch=1)
    _land(spark, landing, "b", rows_b, 2_000)
    jobs.quality_ingest(spark, landing, schema, f["clean"], f["quarantine"], f["checkpoint"], cols, files_per_batch=1)
    jobs.quality_ingest(spark, landing, schema, f["clean"], f["quarantine"], f["checkpoint"], cols, files_per_batch=1)
    clean = spark.read.parquet(f["clean"]).collect()
    quarantined = {(r.transaction_id, r.reasons) for r in spark.read.parquet(f["quarantine"]).collect()}
    assert [r.transaction_id for r in clean] == ["T1"]
    assert quarantined == {(None, "not_null:transaction_id"), ("T2", "between:amount; in_set:currency"),
                           ("T3", "between:amount"), ("T3", "in_set:currency")}


def test_latest_state_does_not_depend_on_batch_cuts(spark, tmp_path):
    schema = "order_id long, status string, amount double, loaded_at timestamp, placed timestamp"
    rows = [(1, "OUT", 10.0, _ts(1), _ts(1, 1)), (1, "DELIVERED", 10.0, _ts(2), _ts(1, 1)),
            (2, "OUT", 5.0, _ts(3), _ts(2, 1)), (2, "CANCELLED", 6.0, _ts(3), _ts(2, 1)), (None, "X", 1.0, _ts(1), _ts(1))]
    order = [F.col("loaded_at").desc(), F.col("amount").desc()]
    results = []
    for cut in (1, 2, 5):
        landing = str(tmp_path / f"landing{cut}")
        os.makedirs(landing)
        for i in range(0, len(rows), cut):
            p = os.path.join(landing, f"f{i}")
            spark.createDataFrame(rows[i:i + cut], schema).coalesce(1).write.parquet(p)
        f = jobs.sink_folders(str(tmp_path / f"job{cut}"))
        jobs.latest_state(spark, landing + "/*", spark.createDataFrame([], schema).schema, f["table"], f["checkpoint"],
                          "order_id", order, "order_date", F.to_date("placed"), files_per_batch=1)
        results.append(sorted((r.order_id, r.status) for r in spark.read.parquet(f["table"]).collect()))
    assert results[0] == results[1] == results[2] == [(1, "DELIVERED"), (2, "CANCELLED")]


def test_watermark_dedup_drops_replays_across_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, "a", [("T1", "1", "INR", _ts(1)), ("T2", "2", "INR", _ts(1))], 1_000)
    _land(spark, landing, "b", [("T1", "9", "INR", _ts(2)), ("T3", "3", "INR", _ts(2))], 2_000)
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = jobs.dedup_within_watermark(jobs.read_landing(spark, landing, schema, 1), "transaction_id",
                                         "ingestion_timestamp", "7 days")
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.transaction_id, r.amount) for r in spark.read.parquet(out).collect())
    assert got == [("T1", "1"), ("T2", "2"), ("T3", "3")]


FEED_SCHEMA = ("transaction_id string, merchant_id string, merchant_name string, customer_id string, amount string, currency string, "
               "txn_ts string, status string, transaction_type string, payment_method string, failure_reason string, "
               "device_id string, ip_address string, source_system string, ingestion_timestamp timestamp")


def _land_feed(spark, folder, name, rows, mtime):
    """Land payments of (id, event time text, status, payment method, load day)."""
    full = [(i, None, None, None, "5", None, event, status, None, method, None, None, None, None, _ts(day))
            for i, event, status, method, day in rows]
    target = os.path.join(folder, name)
    spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.parquet(target)
    for file in os.listdir(target):
        os.utime(os.path.join(target, file), (mtime, mtime))


def test_failure_monitor_counts_every_attempt_once(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema

    def hours():
        found = failures.monitor_failures(spark, os.path.join(landing, "*"), schema, folder, files_per_batch=1)
        return sorted(((r.payment_method, r.window_start.strftime("%d %H"), r.attempts, r.failed, r.failure_rate_pct, r.alert)
                       for r in found.collect()), key=str)

    many = [(f"T{i}", "2026-01-10 10:15:00", "failed" if i < 4 else "COMPLETED", "UPI", 11) for i in range(10)]
    _land_feed(spark, landing, "a", [*many, ("T1", "2026-01-10 10:59:59", "FAILED", None, 11), (None, "2026-01-10 10:00:00", "FAILED", "UPI", 11),
                                     ("T90", "2099-01-01 00:00:00", "FAILED", "UPI", 11), ("T91", None, "FAILED", "UPI", 11)], 1_000)
    assert hours() == sorted([("UPI", "10 10", 10, 4, 40.0, True), (None, "10 10", 1, 1, 100.0, False)], key=str)
    # Arrives 19 days after the event, with a repeat and a row that is too old.
    _land_feed(spark, landing, "b", [("T50", "2026-01-10 10:00:00", "COMPLETED", "UPI", 29), ("T50", "2026-01-10 10:00:00", "COMPLETED", "UPI", 29),
                                     ("T51", "2026-01-01 10:00:00", "FAILED", "UPI", 29), ("T52", "2026-01-29 01:00:00", "FAILED", "UPI", 29)], 2_000)
    expected = sorted([("UPI", "10 10", 12, 4, 33.33, True), (None, "10 10", 1, 1, 100.0, False), ("UPI", "29 01", 1, 1, 100.0, False)], key=str)
    assert hours() == expected
    assert hours() == expected


def test_settlement_watch_resumes_and_raises_each_alert_once(spark, tmp_path):
    """Settlements may come before their purchase, twice or not at all; the rows are made up for the test."""
    def at(day):
        return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)

    feed_schema = spark.read.parquet(os.path.join(data_root("sf0.001"), "txn_raw.parquet")).schema
    settlement_schema = "transaction_id string, settlement_status string, settled_at timestamp"
    feed, settled, folder = (str(tmp_path / name) for name in ("feed", "settled", "watch"))

    def arrive(payments, settlements):
        rows = [{"transaction_id": t, "amount": str(amount), "txn_ts": f"2026-01-{day:02d} 00:00:00", "status": status, "transaction_type": "purchase",
                 "ingestion_timestamp": at(day + 1)} for t, amount, day, status in payments]
        spark.createDataFrame([tuple(r.get(f.name) for f in feed_schema) for r in rows], feed_schema).write.mode("append").parquet(feed)
        spark.createDataFrame(settlements, settlement_schema).write.mode("append").parquet(settled)
        found = watch_settlements(spark, feed, feed_schema, settled, spark.read.parquet(settled).schema, folder)
        return {r.transaction_id: (int(r.amount), r.alert) for r in found.collect()}

    first = arrive([("late", 5, 1, "completed"), ("never", 6, 1, "completed"), ("never", 7, 1, "completed"), ("failed", 1, 1, "failed"),
                    ("exact", 1, 1, "completed")],
                   [("exact", "SETTLED", at(5)), ("early", "SETTLED", at(6)), ("late", "FAILED", at(3)), ("other", "SETTLED", at(8))])
    assert first == {"late": (5, "UNSETTLED"), "never": (7, "UNSETTLED")}
    second = arrive([("early", 1, 4, "completed"), ("never", 7, 1, "completed"), ("not_due", 1, 9, "completed")],
                    [("late", "SETTLED", at(9)), ("late", "SETTLED", at(10)), ("other", "PENDING", at(13))])
    assert second == {"late": (5, "LATE"), "never": (7, "UNSETTLED")}
    raised = spark.read.parquet(os.path.join(folder, "raised")).select("transaction_id", "alert").collect()
    assert sorted(tuple(r) for r in raised) == [("late", "UNSETTLED"), ("never", "UNSETTLED")]


def _with_many_partitions(spark, run):
    """Run a job with far more shuffle partitions than its few rows need."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def _files(folder):
    return sum(not name.startswith((".", "_")) for _, _, names in os.walk(folder) for name in names)


def test_dedup_writes_few_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, "a", [(f"T{i}", "1", "INR", _ts(1 + i % 4)) for i in range(200)], 1_000)
    f = jobs.sink_folders(str(tmp_path / "job"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _with_many_partitions(spark, lambda: jobs.first_arrival_dedup(
        spark, landing, schema, f["out"], f["state"], f["checkpoint"], "transaction_id", "ingestion_timestamp", dt.timedelta(days=7)))
    assert spark.read.parquet(f["out"]).count() == 200
    assert _files(f["out"]) <= 4 and _files(f["state"]) <= 8


def test_settlement_watch_writes_few_files(spark, tmp_path):
    feed, settled, folder = (str(tmp_path / name) for name in ("feed", "settled", "watch"))
    _land_feed(spark, feed, "a", [(f"T{i}", "2026-01-10 10:15:00", "COMPLETED", "UPI", 11) for i in range(200)], 1_000)
    spark.createDataFrame([(f"T{i}", "SETTLED", _ts(12)) for i in range(200)], "transaction_id string, settlement_status string, settled_at timestamp").write.parquet(settled)
    _with_many_partitions(spark, lambda: watch_settlements(
        spark, os.path.join(feed, "*"), spark.createDataFrame([], FEED_SCHEMA).schema, settled, spark.read.parquet(settled).schema, folder))
    assert _files(folder) <= 20


def test_failure_monitor_writes_few_files(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    _land_feed(spark, landing, "a", [(f"T{i}", f"2026-01-10 {i % 24:02d}:15:00", "FAILED", "UPI", 11) for i in range(200)], 1_000)
    _with_many_partitions(spark, lambda: failures.monitor_failures(
        spark, os.path.join(landing, "*"), spark.createDataFrame([], FEED_SCHEMA).schema, folder))
    assert _files(folder) <= 20
