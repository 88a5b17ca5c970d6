"""Column profiling over any DataFrame.

Wide profiles are computed in long form: every column is unpivoted into (column_name, value)
and aggregated by (column_name, value) first, which collapses repeats inside each map task,
then by column_name. That keeps exact distinct counts to two bounded shuffles instead of one
``count_distinct`` per column (which would multiply the input rows by the column count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import is_plain_number, pct, plain_number, trim_any


def as_text(df: DataFrame, column: str) -> Column:
    """A column's value as text; timestamps as yyyy-MM-dd HH:mm:ss."""
    kind = df.schema[column].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(column), "yyyy-MM-dd HH:mm:ss")
    return F.col(column).cast("string")


def long_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) rows, one per input row and column, values as text."""
    columns = list(columns or df.columns)
    text = df.select(*[as_text(df, c).alias(c) for c in columns])
    return text.unpivot([], columns, "column_name", "value")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_rates(df: DataFrame) -> DataFrame:
    """NULL count and percentage per column, from one aggregation pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)
    ])).alias("s"))
    return stacked.select(
        "s.column_name", "s.null_count",
        F.coalesce(pct(F.col("s.null_count"), F.col("_rows")), F.lit(0.0)).alias("null_pct"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL-or-blank count and %, distinct count and %, and, for columns where
    over half the rows parse as plain numbers, min / max / mean / negatives of those numbers."""
    per_value = long_text(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    num = plain_number("value")
    parses = is_plain_number("value")
    blank = F.coalesce(trim_any("value") == "", F.lit(True))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("null_or_empty_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(parses, F.col("n")).otherwise(0)).alias("_parsed"),
        F.min(num).alias("_min"),
        F.max(num).alias("_max"),
        F.sum(num * F.col("n")).alias("_sum"),
        F.sum(F.when(num < 0, F.col("n")).otherwise(0)).alias("_neg"),
    )
    numeric = F.col("_parsed") > F.col("row_count") / 2
    return per_col.select(
        "column_name",
        F.col("row_count").cast("long"),
        F.col("null_or_empty_count").cast("long"),
        pct(F.col("null_or_empty_count"), F.col("row_count")).alias("null_pct"),
        F.col("distinct_count").cast("long"),
        pct(F.col("distinct_count"), F.col("row_count")).alias("distinct_pct"),
        numeric.alias("is_numeric"),
        F.when(numeric, F.col("_min")).alias("min_value"),
        F.when(numeric, F.col("_max")).alias("max_value"),
        F.when(numeric, F.col("_sum") / F.col("_parsed")).alias("mean_value"),
        F.when(numeric, F.col("_neg")).cast("long").alias("negative_count"),
    )


def top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The k most frequent non-NULL values per column, ties by value in code-point order.

    ``rank <= k`` over a per-column window becomes a WindowGroupLimit, so every task forwards at
    most k candidates per column to the final ranking.
    """
    columns = list(columns or string_columns(df))
    counts = (df.select(*columns).unpivot([], columns, "column_name", "value")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))
    w = Window.partitionBy("column_name").orderBy(F.col("value_count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "value_count"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact NULL count and HyperLogLog++ distinct estimate per column, in one pass."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
                 *[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("exact_nulls"),
                 F.col(f"_d{i}").cast("long").alias("approx_distinct"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")


def value_counts(df: DataFrame, column: str, null_label: str = "UNKNOWN") -> DataFrame:
    """Frequency of each stored value of one column; NULL reported as ``null_label``."""
    return (df.groupBy(F.coalesce(F.col(column), F.lit(null_label)).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")))
