"""Consecutive numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.staging import saved


def numbered(df: DataFrame, column: str, name: str = "number") -> DataFrame:
    """Add the place of each row, from 0, in ascending order of ``column`` (nulls last).

    Rows are dealt into ranges of the column, numbered within their range, and moved up by the number
    of rows in the ranges before. Only one row per range comes together. Equal values take
    consecutive numbers in any order.
    """
    order = F.col(column).asc_nulls_last()
    ranged = saved(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    before = W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count("*").alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(W.partitionBy("_range").orderBy(order))
    return (ranged.withColumn(name, place - 1).join(offsets, "_range")
            .withColumn(name, (F.col(name) + F.col("_offset")).cast("long")).drop("_range", "_offset"))
