"""Bounded rankings: top-k rows with their rank, and repeatable hash-ordered samples.

``orderBy(...).limit(k)`` plans as a per-task top-k followed by one k-row merge
(TakeOrderedAndProject), so no task ever sorts the whole input. The rank is then numbered
over the k survivors only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def hash_sample(df: DataFrame, key: str, n: int, seed: str) -> DataFrame:
    """The n rows with the smallest MD5(seed + key): the same sample whatever the partitioning."""
    hashed = df.withColumn("sample_hash", F.md5(F.concat(F.lit(seed), F.col(key).cast("string"))))
    return hashed.orderBy(F.col("sample_hash").asc(), F.col(key).asc()).limit(n)
