"""Operators on small hand-made frames: dedup, expectations, schema drift, canonical names, drift."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.drift import psi, value_set_drift
from ledgerlake.operators.expectations import Rule, failing_rows, quarantine, run_suite
from ledgerlake.operators.remediation import canonical_rules, canonicalize
from ledgerlake.operators.schema import BreakingSchemaChange, compare_types, conform, schema_changes


def test_keep_first_one_survivor_whatever_the_partitioning(spark):
    rows = [("k1", 1, "a"), ("k1", 1, "b"), ("k1", 0, "c"), ("k2", 5, None), ("k2", 5, "z"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    results = set()
    for n in (1, 3, 7):
        out = keep_first(df.repartition(n), ["k"], [F.col("o").desc()]).orderBy("k").collect()
        results.add(tuple(tuple(r) for r in out))
    assert results == {((None, 1, "n"), ("k1", 1, "a"), ("k2", 5, None))}


def test_suite_results_and_missing_column(spark):
    rows = [("1", 10.0, "A"), ("1", -1.0, "B"), (" ", None, None), (None, 5000.0, "A")]
    df = spark.createDataFrame(rows, "id string, amount double, s string")
    suite = [Rule("u", "unique", "id", "CRITICAL"), Rule("n", "not_null", "id", "CRITICAL"),
             Rule("b", "between", "amount", params={"min": 0, "max": 100}),
             Rule("i", "in_set", "s", params={"values": ["A"]}), Rule("e", "in_set", "s", params={"values": []}),
             Rule("r", "regex", "s", params={"pattern": "[AB]"}),
             Rule("m", "aggregate", "amount", params={"metric": "mean", "min": 0, "max": 10}),
             Rule("x", "not_null", "missing")]
    res = {r.rule_id: r for r in run_suite(df, suite).collect()}
    assert res["u"].failed_count == 4  # two '1' rows, and blank and NULL share one key
    assert res["n"].failed_count == 2
    assert res["b"].failed_count == 3
    assert res["i"].failed_count == 2 and res["e"].failed_count == 0
    assert res["r"].failed_count == 1
    assert res["m"].failed_count == 1 and res["m"].metric_value == pytest.approx(5009.0 / 3)
    assert res["x"].failed_count is None and res["x"].passed is False
    bad = failing_rows(df, suite).count()
    assert bad == 4


def test_unknown_rule_type_raises():
    with pytest.raises(ValueError):
        Rule("q", "between_dates", "x")


def test_quarantine_reasons_and_conservation(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "id string")
    suite = [Rule("n", "not_null", "id", "CRITICAL"), Rule("u", "unique", "id", "CRITICAL")]
    q = quarantine(df, suite)
    rows = {(r.id, r._quarantine_reason) for r in q.collect()}
    assert rows == {("1", "unique:id"), ("2", None), (None, "not_null:id")}
    assert q.where("_quarantined").count() + q.where("not _quarantined").count() == df.count()


def test_schema_changes_grade_batches():
    base = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DecimalType(10, 2)),
                         T.StructField("c", T.StringType())])
    assert compare_types(T.IntegerType(), T.LongType()) == "WIDENED"
    assert compare_types(T.DoubleType(), T.FloatType()) == "NARROWED"
    assert compare_types(T.DecimalType(10, 2), T.DecimalType(12, 2)) == "WIDENED"
    assert compare_types(T.StringType(), T.IntegerType()) == "RETYPED"
    added = T.StructType(base.fields + [T.StructField("d", T.FloatType()), T.StructField("e", T.BooleanType())])
    rows = {r["column_name"]: r for r in schema_changes(base, added)}
    assert rows["d"]["action"] == "FLAG" and rows["e"]["action"] == "KEEP" and rows["a"]["severity"] == "HIGH"
    only_string = T.StructType(base.fields + [T.StructField("s", T.StringType())])
    assert schema_changes(base, only_string)[0]["severity"] == "LOW"
    removed = T.StructType(base.fields[:2])
    assert schema_changes(base, removed)[0]["severity"] == "BREAKING"


def test_conform_flags_and_halts(spark):
    base = T.StructType([T.StructField("a", T.IntegerType())])
    df = spark.createDataFrame([(1, 2.0), (2, None)], "a int, d float")
    out = conform(df, base)
    assert [r.d_anomaly for r in out.orderBy("a").collect()] == [False, True]
    with pytest.raises(BreakingSchemaChange):
        conform(spark.createDataFrame([(1,)], "x int"), base)


def test_canonical_names_match_brute_force(spark):
    dims = spark.createDataFrame([("Boha Power",), ("BOHA",), ("  Rapara Bazaar ",), ("",), ("Boha Power Grid",)],
                                 "merchant_name string")
    names = ["boha power pvt ltd", " BOHA POWER GRID x", "Bohax", "rapara", "Rapara Bazaar", "  ", "zeta"]
    raw = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.canonical_name, r.matched) for r in canonicalize(raw, "name", canonical_rules(dims)).collect()}
    rules = sorted({d.strip() for d in ["Boha Power", "BOHA", "  Rapara Bazaar ", "", "Boha Power Grid"] if d.strip()},
                   key=lambda r: (-len(r), r))
    for n in names:
        hit = next((r for r in rules if n.strip().upper().startswith(r.upper())), None)
        assert got[n] == ((hit, True) if hit else (n.strip(), False)), n


def test_value_set_drift_and_psi(spark):
    base = spark.createDataFrame([("A", 1.0), ("B", 2.0), (None, 3.0)], "c string, x double")
    cur = spark.createDataFrame([("A", 1.0), ("C", 10.0), ("C", None)], "c string, x double")
    drift = {r.column_name: r for r in value_set_drift(base, cur, ["c"]).collect()}
    assert drift["c"].added_values == ["C"] and drift["c"].lost_values == ["B"] and drift["c"].drifted_share == 1.0
    same = psi(base, base, ["x"], ["c"]).collect()
    assert all(abs(r.psi) < 1e-12 for r in same)
    moved = {r.column_name: r.psi for r in psi(base, cur, ["x"], ["c"]).collect()}
    assert moved["c"] > 0.2 and moved["x"] > 0.2


def test_dates_are_not_shifted_by_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),)], "d date")
    assert df.select(F.date_format("d", "yyyy-MM-dd")).first()[0] == "2026-01-01"


def test_cleansing_operators(spark):
    from ledgerlake.operators.cleanse import (above_group_average, cast_columns, drop_blank_keys, fill_defaults,
                                              impute_median, mark_invalid_dates, stage, top_by, trim_strings,
                                              union_batches)
    df = spark.createDataFrame([(" 1 ", "x", "2026-01-05", None), ("2", " ", "05/01/2026", "C1"),
                                ("bad", None, None, "C2")], "n string, k string, d string, c string")
    typed = cast_columns(df, {"n": "int", "d": "date"}).collect()
    assert [r.n for r in typed] == [1, 2, None] and typed[0].d == dt.date(2026, 1, 5) and typed[1].d is None
    assert drop_blank_keys(df, "k").count() == 1
    filled = fill_defaults(df, {"c": "GUEST"}).collect()
    assert [r.c for r in filled] == ["GUEST", "C1", "C2"]
    imputed, median, n = impute_median(df, "n")
    assert n == 1 and median in (1.0, 2.0) and imputed.where(F.col("n").isNull()).count() == 0
    assert [r.d for r in mark_invalid_dates(df, "d").collect()] == ["2026-01-05", "INVALID_DATE", None]
    assert trim_strings(df).first().n == "1"
    staged = stage(df, {"n": "num", "c": "cust"}, require=["cust"], loaded_at=F.lit(dt.datetime(2026, 1, 1)))
    assert staged.columns == ["num", "cust", "_loaded_at"] and staged.count() == 2
    u = union_batches(df.select("n"), df.select("n", "k"))
    assert u.count() == 6 and u.columns == ["n", "k"]
    amounts = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 9.0)], "g string, v double")
    assert [(r.g, r.v) for r in above_group_average(amounts, "g", "v").collect()] == [("a", 3.0)]
    top = top_by(amounts, "g", F.sum("v"), 1).collect()
    assert [(r["rank"], r.g) for r in top] == [(1, "b")]


def test_metrics_without_dimensions_is_one_global_row(spark):
    from ledgerlake.plans.analytics import metrics
    rows = [("COMPLETED", 10.0), ("FAILED", 5.0), ("COMPLETED", 2.5), (None, 1.0)]
    df = spark.createDataFrame(rows, "status string, amount double")
    out = metrics(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.revenue, r.completed_count, r.failed_count, r.total_count, r.failure_rate) == (12.5, 2, 1, 4, 25.0)
    by = {x.status: x.total_count for x in metrics(df, by=["status"]).collect()}
    assert by == {"COMPLETED": 2, "FAILED": 1, None: 1}


def test_read_partition_returns_one_value(spark, tmp_path):
    from ledgerlake.sources import sinks
    from ledgerlake.sources.tables import read_partition
    path = str(tmp_path / "p")
    rows = [("a", dt.date(2026, 1, 1)), ("b", dt.date(2026, 1, 2)), ("c", dt.date(2026, 1, 2))]
    sinks.write_partitioned(spark.createDataFrame(rows, "k string, d date"), path, "d")
    assert sorted(r.k for r in read_partition(spark, path, "d", dt.date(2026, 1, 2)).collect()) == ["b", "c"]


def test_fill_defaults_numeric_and_union_renames(spark):
    from ledgerlake.operators.cleanse import fill_defaults, union_batches
    df = spark.createDataFrame([(None, None, None), ("  ", 1, 2.5)], "merchant_name string, n int, x double")
    out = fill_defaults(df, {"merchant_name": "UNKNOWN"}, numeric_zero=True).orderBy("n").collect()
    assert [(r.merchant_name, r.n, r.x) for r in out] == [("UNKNOWN", 0, 0.0), ("UNKNOWN", 1, 2.5)]
    a = spark.createDataFrame([("1", "c1")], "id string, customer_id string")
    b = spark.createDataFrame([("2", "u2")], "id string, user_id string")
    u = union_batches(a, b, renames={"customer_id": "user_id"})
    assert sorted(tuple(r) for r in u.collect()) == [("1", "c1"), ("2", "u2")] and u.columns == ["id", "user_id"]
