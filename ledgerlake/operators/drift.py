"""Drift between a baseline and a current dataset: value sets and binned distributions (PSI).

Both sides are tagged, unioned and unpivoted into long form, so every column is handled by the
same two aggregations whatever the column count. Numeric bins use the baseline's range, taken
from a one-row aggregate that is broadcast (a single row, so its size is fixed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE_FLOOR = 1e-6


def _tagged(baseline: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    base = baseline.select(F.lit("baseline").alias("side"), *[F.col(c) for c in columns])
    cur = current.select(F.lit("current").alias("side"), *[F.col(c) for c in columns])
    return base.unionByName(cur)


def value_set_drift(baseline: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values only in current (added), only in baseline (lost), sorted; drifted flag and
    the share of drifted columns."""
    cols = list(columns)
    long = (_tagged(baseline, current, cols)
            .select("side", *[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot(["side"], cols, "column_name", "value")
            .where(F.col("value").isNotNull()))
    per_value = long.groupBy("column_name", "value").agg(
        F.max(F.col("side") == "baseline").alias("in_base"), F.max(F.col("side") == "current").alias("in_cur"))
    diffs = per_value.where(F.col("in_base") != F.col("in_cur")).groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("in_cur"), F.col("value")))).alias("added_values"),
        F.array_sort(F.collect_list(F.when(F.col("in_base"), F.col("value")))).alias("lost_values"))
    spark = baseline.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(diffs, "column_name", "left").select(
        "column_name",
        F.coalesce("added_values", F.array().cast("array<string>")).alias("added_values"),
        F.coalesce("lost_values", F.array().cast("array<string>")).alias("lost_values"))
    out = out.withColumn("drifted", (F.size("added_values") > 0) | (F.size("lost_values") > 0))
    return out.withColumn("drifted_share",
                          F.sum(F.col("drifted").cast("int")).over(Window.partitionBy()) / F.lit(float(len(cols))))


def _numeric_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    raw = F.floor(F.lit(bins) * (x - lo) / (hi - lo))
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0)).otherwise(clamped).cast("string")


def psi(baseline: DataFrame, current: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = (),
        bins: int = 10) -> DataFrame:
    """Population stability index per column, baseline first.

    Numeric columns: ``bins`` equal-width bins over the baseline's non-NULL range, NULLs ignored.
    Categorical columns: one bin per value, NULL included. Shares are floored at 1e-6.
    """
    numeric, categorical = list(numeric), list(categorical)
    tagged = _tagged(baseline, current, numeric + categorical)
    if numeric:
        ranges = baseline.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in numeric],
                              *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in numeric])
        tagged = tagged.join(F.broadcast(ranges), how="inner")
    binned = tagged.select(
        "side",
        *[_numeric_bin(F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), bins).alias(c) for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000NULL")).alias(c) for c in categorical])
    long = binned.unpivot(["side"], numeric + categorical, "column_name", "bin").where(F.col("bin").isNotNull())
    counts = long.groupBy("column_name", "side", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = Window.partitionBy("column_name", "side")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(totals))
    per_bin = shares.groupBy("column_name", "bin").agg(
        F.greatest(F.coalesce(F.sum(F.when(F.col("side") == "baseline", F.col("share"))), F.lit(0.0)),
                   F.lit(SHARE_FLOOR)).alias("b"),
        F.greatest(F.coalesce(F.sum(F.when(F.col("side") == "current", F.col("share"))), F.lit(0.0)),
                   F.lit(SHARE_FLOOR)).alias("c"))
    scores = per_bin.groupBy("column_name").agg(
        F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"))
    names = baseline.sparkSession.createDataFrame([(c,) for c in numeric + categorical], "column_name string")
    return names.join(scores, "column_name", "left").select("column_name", F.coalesce("psi", F.lit(0.0)).alias("psi"))


def drift_report(baseline: DataFrame, current: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 threshold: float = 0.2, dataset_share: float = 0.5) -> DataFrame:
    """PSI per column with drift flags, the drifted share and a dataset-level flag."""
    n = len(numeric) + len(categorical)
    scored = psi(baseline, current, numeric, categorical).withColumn("drifted", F.col("psi") >= threshold)
    share = F.sum(F.col("drifted").cast("int")).over(Window.partitionBy()) / F.lit(float(n))
    return (scored.withColumn("drifted_share", share)
            .withColumn("dataset_drift", F.col("drifted_share") >= dataset_share))


def side_profile(baseline: DataFrame, current: DataFrame, columns: Sequence[str], mean_columns: Sequence[str]) -> DataFrame:
    """Per column and side: NULL %, distinct non-NULL values, and the mean for ``mean_columns``."""
    cols = list(columns)
    tagged = _tagged(baseline, current, cols)
    long = (tagged.select("side", *[F.col(c).cast("string").alias(c) for c in cols],
                          *[F.col(c).cast("double").alias(f"_num_{c}") for c in mean_columns])
            .unpivot(["side", *[f"_num_{c}" for c in mean_columns]], cols, "column_name", "value"))
    mean_expr = None
    for c in mean_columns:
        term = F.when(F.col("column_name") == c, F.col(f"_num_{c}"))
        mean_expr = term if mean_expr is None else F.coalesce(mean_expr, term)
    per_value = long.groupBy("column_name", "side", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(mean_expr if mean_expr is not None else F.lit(None).cast("double")).alias("s"),
        F.count(mean_expr if mean_expr is not None else F.lit(None)).alias("k"))
    return per_value.groupBy("column_name", "side").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        (F.sum("s") / F.sum("k")).alias("mean"))
