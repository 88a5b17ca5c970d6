"""Keep one row per key by an explicit ordering.

Written as ``row_number() == 1`` over a key window: Catalyst turns that into a
``WindowGroupLimit`` that keeps one row per key inside every map task before the shuffle,
so a key repeated millions of times ships at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
               tie_break_all: bool = True) -> DataFrame:
    """Exactly one row per key: the first by ``order_by``.

    With ``tie_break_all`` the remaining columns break any tie, so the survivor does not depend
    on partitioning or arrival order.
    """
    order = list(order_by)
    if tie_break_all:
        named = {str(k) for k in keys}
        order += [F.col(c).asc_nulls_first() for c in df.columns
                  if c not in named and _orderable(df, c)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def _orderable(df: DataFrame, column: str) -> bool:
    kind = df.schema[column].dataType.typeName()
    return kind not in ("map", "variant")


def dedup_latest(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Newest row per key by ``order_col``; NULL keys are left as they are."""
    nulls = df.where(F.col(key).isNull())
    ranked = keep_first(df.where(F.col(key).isNotNull()), [key], [F.col(order_col).desc_nulls_last()])
    return ranked.unionByName(nulls)


def dedup_first(df: DataFrame, key: str, sequence: str) -> DataFrame:
    """First arrival per key by an explicit sequence column."""
    return keep_first(df.where(F.col(key).isNotNull()), [key], [F.col(sequence).asc_nulls_last()])
