"""Approximate answers within their stated bounds, masking leaves no identifier, and plans keep
the shapes that matter at scale."""

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from ledgerlake.functions.parse import parse_amount
from ledgerlake.plans import feed_quality, privacy, silver
from ledgerlake.sources.tables import read_table

SCALES = ["sf0.001", "odd", "sf0.01"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    root = data_root(scale)
    raw = read_table(spark, root, "txn_raw")
    got = {r.column_name: r for r in feed_quality.build_approx_distinct_counts(spark, root).collect()}
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns],
                    *[F.count_if(F.col(c).isNull()).alias("n_" + c) for c in raw.columns]).first()
    for c in raw.columns:
        assert got[c].exact_nulls == exact["n_" + c]
        if exact[c] == 0:
            assert got[c].approx_distinct == 0
        else:
            assert abs(got[c].approx_distinct - exact[c]) <= 0.05 * exact[c], c


@pytest.mark.parametrize("scale", SCALES)
def test_approx_median_rank_bounds(spark, scale):
    root = data_root(scale)
    raw = read_table(spark, root, "txn_raw")
    r = feed_quality.build_approx_median_amount(spark, root).first()
    amounts = raw.select(parse_amount("amount").cast("double").alias("a"))
    stats = amounts.agg(F.count("a").alias("n"), F.count_if(F.col("a").isNull()).alias("nulls"),
                        F.count_if(F.col("a") < r.median_amount).alias("below"),
                        F.count_if(F.col("a") > r.median_amount).alias("above"),
                        F.min("a").alias("lo"), F.max("a").alias("hi")).first()
    assert r.n_values == stats.n and r.filled_rows == stats.nulls
    assert stats.below <= stats.n / 2 + 0.01 * stats.n and stats.above <= stats.n / 2 + 0.01 * stats.n
    assert stats.lo <= r.median_amount <= stats.hi


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_masking_leaves_no_raw_identifier(spark, scale):
    root = data_root(scale)
    masked = privacy.build_mask_personal_data(spark, root)
    cust = read_table(spark, root, "cust_profiles")
    raw_values = set()
    for c in ("customer_id", "customer_email", "customer_phone", "pan_number", "account_number", "full_name"):
        raw_values |= {r[0].strip() for r in cust.select(c).where(F.col(c).isNotNull()).collect() if r[0].strip()}
    out_values = set()
    for c in ("customer_token", "email_masked", "phone_masked", "pan_masked", "account_masked"):
        out_values |= {r[0] for r in masked.select(c).where(F.col(c).isNotNull()).collect()}
    assert not (raw_values & out_values)
    assert masked.select("customer_token").distinct().count() == cust.count()


def test_silver_plan_prunes_limits_and_stays_in_the_jvm(spark):
    df = silver.load_silver(spark, data_root("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan
    report = feed_quality.build_domain_violations(spark, data_root("sf0.001"))
    assert "Python" not in _plan(report)


def test_dated_read_prunes_partitions_and_columns(spark, tmp_path):
    import datetime as dt
    from ledgerlake.sources import sinks
    path = str(tmp_path / "t")
    rows = [("a", 1, dt.date(2026, 1, 1)), ("b", 2, dt.date(2026, 1, 2))]
    sinks.write_partitioned(spark.createDataFrame(rows, "k string, v int, d date"), path, "d")
    df = spark.read.parquet(path).where(F.col("d") == F.lit(dt.date(2026, 1, 2))).select("k")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(d" in plan and "2026-01-02" in plan
    assert "ReadSchema: struct<k:string>" in plan
    assert [r.k for r in df.collect()] == ["b"]


def test_restricted_tables_are_refused(spark):
    findings = privacy.build_pii_scan_classify(spark, data_root("sf0.001"))
    restricted = {r.table_name for r in findings.where("tier = 'RESTRICTED'").collect()}
    assert "cust_profiles" in restricted
    with pytest.raises(privacy.RestrictedTable):
        privacy.assert_loadable(findings, "cust_profiles")
    privacy.assert_loadable(findings, "cust_profiles", allow_restricted=True)
    privacy.assert_loadable(findings, "no_such_table")


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [feed_quality.build_canonicalize_merchant_names, feed_quality.build_ledger_remediation,
                                   silver.load_silver])
def test_joins_are_equi_joins(spark, build):
    plan = _executed(build(spark, data_root("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_silver_records_stage_counts(spark):
    root = data_root("sf0.001")
    raw, merch = read_table(spark, root, "txn_raw"), read_table(spark, root, "merchant_dim")
    obs = {}
    out = silver.silver_transactions(raw, merch, observations=obs)
    out.write.format("noop").mode("overwrite").save()
    counts = silver.stage_counts(obs)
    valid = silver.valid_rows(silver.parse_feed(raw))
    assert counts == {"input": raw.count(), "after_filter": valid.count(),
                      "after_dedup": valid.select("transaction_id").distinct().count(),
                      "output": valid.select("transaction_id").distinct().count()}
