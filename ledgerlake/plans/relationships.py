"""Relationships between the tables of an undocumented warehouse, found from the values that columns share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import clean_text
from ..session import shared_dir
from ..sources.tables import read_table

TABLES = ("txn_raw", "merchant_dim", "cust_profiles", "settlements", "employees", "comp_history", "payroll", "perf_reviews", "food_users",
          "outlets", "food_orders", "food_ratings", "gateway_fees", "job_failures", "triage_decisions")
#: A column is a key if its distinct values are at least this share of its rows, and a reference if this share of its rows are found.
KEY_PCT, MATCH_PCT = 80, 90


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """How often each value stands in each text or whole-number column: table, column, is_text, value, n.

    Text is trimmed and blanks are left out; numbers compare by value and never equal a text.
    """
    parts = []
    for name, table in tables.items():
        kinds = {f.name: f.dataType.simpleString() for f in table.schema if f.dataType.simpleString() in ("string", "int", "bigint")}
        if kinds:
            parts.append(table.select(F.inline(F.array(*[
                F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.lit(kind == "string").alias("is_text"),
                         (clean_text(c) if kind == "string" else F.col(c).cast("string")).alias("value")) for c, kind in kinds.items()]))))
    return reduce(DataFrame.unionByName, parts).where("value IS NOT NULL").groupBy("table", "column", "is_text", "value").agg(F.count("*").alias("n"))


def table_relationships(tables: dict[str, DataFrame], key_pct: int = KEY_PCT, match_pct: int = MATCH_PCT) -> DataFrame:
    """One row per column (child) whose values are nearly all found in a nearly unique column (parent), with its orphans.

    Values are counted per column before they meet, so a frequent value is one row. A value then joins at most
    as many rows as there are columns.
    """
    shared_dir(next(iter(tables.values())).sparkSession)
    values = column_values(tables).checkpoint()
    columns = values.groupBy("table", "column").agg(F.sum("n").alias("child_rows"), F.count("*").alias("different"))
    keys = columns.where(F.col("different") * 100 >= F.col("child_rows") * key_pct).select("table", "column")
    parents = (values.join(F.broadcast(keys), ["table", "column"])  # one row per column of the warehouse
               .select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"), "is_text", "value"))
    other = (F.col("table") != F.col("parent_table")) | (F.col("column") != F.col("parent_column"))
    matched = (values.join(parents, ["is_text", "value"]).where(other)
               .groupBy("table", "column", "parent_table", "parent_column").agg(F.sum("n").alias("matched")))
    return (matched.join(F.broadcast(columns), ["table", "column"]).where(F.col("matched") * 100 >= F.col("child_rows") * match_pct)
            .select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "parent_table", "parent_column", "child_rows",
                    (F.col("child_rows") - F.col("matched")).alias("orphan_rows"), (F.col("matched") * 100 / F.col("child_rows")).alias("match_pct")))


def build_table_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Relationships between all tables of the payment, HR and delivery data."""
    return table_relationships({name: read_table(spark, root, name) for name in TABLES})
