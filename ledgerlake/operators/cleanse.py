"""General cleansing and shaping operators for any DataFrame: typing, staging projections, key and
default handling, median imputation, date and whitespace repairs, batch unions, group-relative
filters and ranked top-k by a measure.

All are single projections, filters or aggregates over built-in expressions. Imputation needs one
value (the median) on the driver: it is a single approximate-percentile aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import clean_text, is_blank, trim_any
from .topk import top_k_ranked


def cast_columns(df: DataFrame, types: Mapping[str, str], date_format: str = "yyyy-MM-dd",
                 timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Type text columns; values that do not parse become NULL instead of failing the job."""
    def typed(name: str, kind: str) -> Column:
        text = clean_text(name)
        if kind == "date":
            return F.try_to_date(text, date_format)
        if kind == "timestamp":
            return F.try_to_timestamp(text, F.lit(timestamp_format))
        return text.try_cast(kind)
    return df.select(*[typed(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def stage(df: DataFrame, columns: Sequence[str] | Mapping[str, str], require: Sequence[str] = (),
          loaded_at: Column | str | None = None) -> DataFrame:
    """Staging projection: chosen (optionally renamed) columns, rows with all ``require`` columns
    present, and a ``_loaded_at`` stamp taken from a column of the data (never the query time)."""
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    out = df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()],
                    *([] if loaded_at is None else [(F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at)
                                                    .alias("_loaded_at")]))
    for c in require:
        out = out.where(F.col(c).isNotNull())
    return out


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL, empty or whitespace."""
    return df.where(~is_blank(key))


# Defaults used when identifiers or measures are missing.
DEFAULTS = {"merchant_name": "UNKNOWN", "customer_id": "GUEST"}


def fill_defaults(df: DataFrame, values: Mapping[str, object] = DEFAULTS, numeric_zero: bool = False) -> DataFrame:
    """Replace NULL or blank text with its default; with ``numeric_zero`` numeric NULLs become 0."""
    out = df
    for c, v in values.items():
        if c in df.columns:
            out = out.withColumn(c, F.when(is_blank(c), F.lit(v)).otherwise(F.col(c))
                                 if dict(df.dtypes)[c] == "string" else F.coalesce(F.col(c), F.lit(v)))
    if numeric_zero:
        for c, kind in df.dtypes:
            if c not in values and (kind in ("int", "bigint", "double", "float") or kind.startswith("decimal")):
                out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(kind)))
    return out


def impute_median(df: DataFrame, column: str, accuracy: int = 10000) -> tuple[DataFrame, float | None, int]:
    """Fill NULL or unparsable values of ``column`` with the approximate median of the parsable ones.
    Returns the filled frame, the value used and how many rows it filled."""
    number = trim_any(F.col(column).cast("string")).try_cast("double")
    stats = df.agg(F.percentile_approx(number, 0.5, accuracy).alias("m"), F.count_if(number.isNull()).alias("n")).first()
    median = stats["m"]
    filled = df.withColumn(column, F.coalesce(number, F.lit(median).cast("double")))
    return filled, median, int(stats["n"])


def mark_invalid_dates(df: DataFrame, column: str, fmt: str = "yyyy-MM-dd", marker: str = "INVALID_DATE") -> DataFrame:
    """Non-NULL text that is not a valid date in ``fmt`` becomes ``marker``."""
    ok = F.try_to_date(trim_any(column), fmt).isNotNull()
    return df.withColumn(column, F.when(F.col(column).isNull() | ok, F.col(column)).otherwise(F.lit(marker)))


def trim_strings(df: DataFrame) -> DataFrame:
    """Every text column stripped of leading and trailing whitespace; NULL stays NULL."""
    return df.select(*[trim_any(c).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def union_batches(*batches: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; columns a batch lacks are NULL."""
    out = None
    for b in batches:
        b = b.withColumnsRenamed(dict(renames or {}))
        out = b if out is None else out.unionByName(b, allowMissingColumns=True)
    return out


def above_group_average(df: DataFrame, key: str, value: str, out_col: str = "group_avg") -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of their ``key`` group. The means are an
    aggregate joined back, so a very large group is combined partially in every task."""
    means = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(out_col))
    return df.join(means, key).where(F.col(value).cast("double") > F.col(out_col))


def top_by(df: DataFrame, dim: str, measure: Column, k: int, period: tuple[dt.date, dt.date] | None = None,
           date_col: str = "transaction_date", measure_name: str = "measure") -> DataFrame:
    """The k values of ``dim`` with the largest aggregate ``measure`` (ties to the smaller value),
    optionally within a date period, with their rank."""
    rows = df.where(F.col(dim).isNotNull())
    if period is not None:
        rows = rows.where(F.col(date_col).between(F.lit(period[0]), F.lit(period[1])))
    per = rows.groupBy(dim).agg(measure.alias(measure_name))
    return top_k_ranked(per, [F.col(measure_name).desc(), F.col(dim).asc()], k)
