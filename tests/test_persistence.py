"""Writers and persisted jobs: partition replacement, upserts, incremental loads, the nightly load,
the quality gate's exports."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from ledgerlake.operators.schema import load_conforming
from ledgerlake.plans import medallion, payments_marts
from ledgerlake.plans.gold import customer_ltv
from ledgerlake.plans.quality_gate import FEED_SUITE, quality_gate
from ledgerlake.sources import landing, sinks
from ledgerlake.sources.tables import FEED_PAYLOAD_COLUMNS, read_table


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_rewrites_partition_a_key_left(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    first = spark.createDataFrame([("k1", d1, 1), ("k2", d1, 2), ("k3", None, 3)], "k string, d date, v int")
    sinks.upsert(spark, first, path, "k", "d")
    batch = spark.createDataFrame([("k1", d2, 10), ("k3", d2, 30), ("k4", d1, 4)], "k string, d date, v int")
    sinks.upsert(spark, batch, path, "k", "d")
    got = _rows(spark.read.parquet(path), "k", "d", "v")
    assert got == [("k1", d2, 10), ("k2", d1, 2), ("k3", d2, 30), ("k4", d1, 4)]
    sinks.upsert(spark, batch, path, "k", "d")
    assert _rows(spark.read.parquet(path), "k", "d", "v") == got


def test_merge_latest_is_order_independent(spark, tmp_path):
    d = dt.date(2026, 1, 1)
    old = spark.createDataFrame([("k", d, 1)], "k string, d date, t int")
    new = spark.createDataFrame([("k", d, 5)], "k string, d date, t int")
    order = [F.col("t").desc()]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    sinks.merge_latest(spark, old, a, "k", "d", order)
    sinks.merge_latest(spark, new, a, "k", "d", order)
    sinks.merge_latest(spark, new, b, "k", "d", order)
    sinks.merge_latest(spark, old, b, "k", "d", order)
    assert _rows(spark.read.parquet(a), "k", "t") == _rows(spark.read.parquet(b), "k", "t") == [("k", 5)]


def test_incremental_fact_equals_one_shot_and_idles(spark, tmp_path):
    root = data_root("sf0.001")
    raw, cust, merch = (read_table(spark, root, n) for n in ("txn_raw", "cust_profiles", "merchant_dim"))
    path = str(tmp_path / "fact")
    cut = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    assert payments_marts.load_fact_incrementally(spark, raw, cust, merch, path, up_to=cut) > 0
    assert payments_marts.load_fact_incrementally(spark, raw, cust, merch, path) > 0
    files = sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))
    assert payments_marts.load_fact_incrementally(spark, raw, cust, merch, path) == 0
    assert sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)) == files
    cols = payments_marts.FACT_COLUMNS
    one_shot = payments_marts.fact_transactions(raw, cust, merch)
    assert _rows(spark.read.parquet(path), *cols) == _rows(one_shot, *cols)


def _tables(spark, out):
    return {name: _rows(spark.read.parquet(os.path.join(out, *name.split("/"))),
                        *[c for c in spark.read.parquet(os.path.join(out, *name.split("/"))).columns])
            for name in ("silver", "gold/merchant_performance", "gold/daily_summary", "gold/customer_ltv")}


def test_nightly_loads_one_by_one_equal_backfill_and_rerun_is_idempotent(spark, tmp_path):
    root = data_root("sf0.001")
    raw, merch = read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim")
    firsts = (raw.groupBy("pipeline_run_id").agg(F.min("ingestion_timestamp").alias("t")).orderBy("t").limit(4)
              .collect())
    runs = [r.pipeline_run_id for r in firsts]
    one_by_one, backfill = str(tmp_path / "a"), str(tmp_path / "b")
    for run in runs:
        medallion.run_loads(spark, raw, merch, one_by_one, [run])
    medallion.run_loads(spark, raw, merch, backfill, runs)
    a = _tables(spark, one_by_one)
    assert a == _tables(spark, backfill)
    silver_now = spark.read.parquet(os.path.join(one_by_one, "silver"))
    ltv = spark.read.parquet(os.path.join(one_by_one, "gold", "customer_ltv")).drop("bucket")
    full = customer_ltv(silver_now)
    assert _rows(ltv, *full.columns) == _rows(full, *full.columns)
    medallion.run_loads(spark, raw, merch, one_by_one, [runs[1]])
    assert _tables(spark, one_by_one) == a
    records = glob.glob(os.path.join(one_by_one, "runs", "*", "*.txt"))
    assert len(records) == len(runs) + 1


def test_halted_load_writes_only_bronze(spark, tmp_path):
    root = data_root("sf0.001")
    raw, merch = read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim")
    run = raw.select("pipeline_run_id").first()[0]
    out = str(tmp_path / "h")
    rec = medallion.run_loads(spark, raw, merch, out, [run], max_reject_pct=-1).collect()
    assert rec[0].run_status == "HALTED"
    assert os.path.isdir(os.path.join(out, "bronze")) and not os.path.exists(os.path.join(out, "silver"))


def test_quality_gate_exports_conserve_rows(spark, tmp_path):
    root = data_root("odd")
    feed = read_table(spark, root, "txn_raw").select(*FEED_PAYLOAD_COLUMNS)
    out = str(tmp_path / "gate")
    results = quality_gate(spark, feed, FEED_SUITE, out).collect()
    clean = spark.read.option("header", True).csv(os.path.join(out, "clean"))
    quarantined = spark.read.option("header", True).csv(os.path.join(out, "quarantine"))
    assert clean.count() + quarantined.count() == feed.count()
    assert quarantined.count() == results[0].quarantined_rows
    assert quarantined.where(F.col("quarantine_reason").isNull()).count() == 0
    assert clean.where(F.col("amount").isNull()).count() == 0
    assert os.path.isdir(os.path.join(out, "report"))


def test_generic_incremental_load_takes_only_newer_rows(spark, tmp_path):
    t = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    src = spark.createDataFrame([("k1", dt.date(2026, 1, 1), 1, t[0]), ("k2", dt.date(2026, 1, 1), 2, t[0]),
                                 ("k1", dt.date(2026, 1, 2), 3, t[1]), ("k3", None, 4, t[2]),
                                 ("k3", None, 5, t[2])], "k string, d date, v int, at timestamp")
    path = str(tmp_path / "inc")
    assert sinks.incremental_load(spark, src, path, "k", "at", "d", [F.col("v").desc()], up_to=t[0]) == 2
    assert sinks.incremental_load(spark, src, path, "k", "at", "d", [F.col("v").desc()]) == 2
    assert sinks.incremental_load(spark, src, path, "k", "at", "d", [F.col("v").desc()]) == 0
    got = _rows(spark.read.parquet(path), "k", "v")
    assert got == [("k1", 3), ("k2", 2), ("k3", 5)]


def test_breaking_batches_are_not_loaded(spark, tmp_path):
    expected = spark.createDataFrame([], "id string, amount double").schema
    rows = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 5.0)], "id string, amount double, discount double")
    batches = {"added": rows, "removed": rows.drop("amount")}
    assert load_conforming(batches, expected, str(tmp_path)) == {"added": True, "removed": False}
    assert _rows(spark.read.parquet(str(tmp_path / "added")), "id", "discount_anomaly") == [("a", True), ("b", False)]
    assert not os.path.exists(tmp_path / "removed")


def test_landed_csv_files_keep_their_load_time(spark, tmp_path):
    loaded = {"2026-01-05": 1_767_578_700, "2026-01-06": 1_767_665_100}
    for day, seconds in loaded.items():
        folder = str(tmp_path / "landing" / day)
        spark.createDataFrame([(day, " 1 ", "")], "id string, n string, note string").coalesce(1).write.option("header", True) \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
        for file in os.listdir(folder):
            os.utime(os.path.join(folder, file), (seconds, seconds))
    days = [dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)]
    bronze = landing.ingest_bronze(spark, str(tmp_path / "landing"), days, str(tmp_path / "bronze"), columns=["id", "n", "note"])
    assert {(r.id, r.n, r.note, r.ingest_date.isoformat(), int(r.ingestion_timestamp.timestamp())) for r in bronze.collect()} == {
        (day, " 1 ", None, day, seconds) for day, seconds in loaded.items()}
    with pytest.raises(FileNotFoundError):
        landing.ingest_bronze(spark, str(tmp_path / "landing"), days, columns=["id", "n", "note"], on_missing="raise")
    typed = landing.read_csv_inferred(spark, str(tmp_path / "landing" / "2026-01-05"))
    assert typed.dtypes == [("id", "date"), ("n", "bigint"), ("note", "string")]
    assert [tuple(r) for r in typed.collect()] == [(dt.date(2026, 1, 5), 1, None)]
