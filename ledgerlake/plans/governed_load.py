"""Load source tables by sensitivity: harmless ones as they are, sensitive ones masked, restricted ones only if signed off."""

from __future__ import annotations

import os
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import token
from ..session import new_run_dir
from ..sources.tables import read_table
from .privacy import MASKING_SECRET, PII_SCAN_CLASSIFY_SQL, PII_TABLES, RestrictedTable, mask_email, mask_phone, scan_pii

SENSITIVE = ("CONFIDENTIAL", "RESTRICTED")
#: Restricted tables whose masked copy may be loaded.
SIGNED_OFF = ("cust_profiles", "employees")


@dataclass(frozen=True)
class Decision:
    """How one table is loaded; ``masks`` has the best pattern of each sensitive column."""

    table_name: str
    table_tier: str
    load_status: str
    masks: dict[str, str]


def decide(findings: DataFrame, tables: Collection[str], signed_off: Collection[str] = SIGNED_OFF) -> list[Decision]:
    """A decision for each table from the findings of ``scan_pii``, of which there is one per column and pattern at most."""
    tiers, sensitive, best = {}, {}, {}
    for row in findings.collect():
        tiers[row.table_name] = row.table_tier
        if row.tier in SENSITIVE:
            sensitive.setdefault(row.table_name, set()).add(row.column_name)
        if row.is_best:
            best[row.table_name, row.column_name] = row.pattern
    decisions = []
    for name in tables:
        tier = tiers.get(name, "PUBLIC")
        status = "RAW" if tier not in SENSITIVE else "MASKED" if tier == "CONFIDENTIAL" or name in signed_off else "BLOCKED"
        masks = {column: best[name, column] for column in sorted(sensitive.get(name, ()))} if status == "MASKED" else {}
        decisions.append(Decision(name, tier, status, masks))
    return decisions


def masked_value(column: str, pattern: str, secret: str) -> Column:
    """The value as a masked copy shows it: of phone and Aadhaar numbers the last four digits, of emails the domain, else a token."""
    value = F.col(f"`{column}`")
    if pattern in ("PHONE", "AADHAAR"):
        return mask_phone(value)
    if pattern == "EMAIL":
        return F.coalesce(mask_email(value, secret), token(value, secret))
    return token(value, secret)


def store(table: DataFrame, decision: Decision, path: str, secret: str = MASKING_SECRET) -> int:
    """Write a table as its decision says and return the number of rows; nothing is written if it is blocked.

    A decision that would store sensitive columns as they are is refused.
    """
    if decision.load_status == "BLOCKED":
        return 0
    if decision.table_tier in SENSITIVE and not decision.masks:
        raise RestrictedTable(f"{decision.table_name} holds {decision.table_tier.lower()} personal data and can't be loaded raw")
    table.withColumns({column: masked_value(column, pattern, secret) for column, pattern in decision.masks.items()}) \
        .write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).count()


def load_governed(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str,
                  signed_off: Collection[str] = SIGNED_OFF, secret: str = MASKING_SECRET) -> DataFrame:
    """Scan, decide on and store all tables under ``folder``; the decisions are recorded there and returned."""
    rows = [(d.table_name, d.table_tier, d.load_status, store(tables[d.table_name], d, os.path.join(folder, d.table_name), secret),
             list(d.masks)) for d in decide(scan_pii(tables), list(tables), signed_off)]
    path = os.path.join(folder, "load_decisions")
    spark.createDataFrame(rows, "table_name string, table_tier string, load_status string, rows_loaded bigint, "
                                "masked_columns array<string>").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_governed_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the tables that may hold personal data into a new governed store."""
    return load_governed(spark, {name: read_table(spark, root, name) for name in PII_TABLES}, new_run_dir(spark, "governed"))


GOVERNED_TABLE_LOAD_SQL = f"""WITH f AS ({PII_SCAN_CLASSIFY_SQL}),
t AS (SELECT * FROM (VALUES {", ".join(f"('{name}')" for name in PII_TABLES)}) v(table_name)),
n AS ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in PII_TABLES)}),
s AS (
  SELECT t.table_name, coalesce(any_value(table_tier), 'PUBLIC') AS table_tier,
    list_sort(list(DISTINCT column_name) FILTER (WHERE tier IN ('CONFIDENTIAL', 'RESTRICTED'))) AS sensitive
  FROM t LEFT JOIN f USING (table_name) GROUP BY t.table_name),
d AS (SELECT *, CASE WHEN table_tier IN ('PUBLIC', 'INTERNAL') THEN 'RAW'
    WHEN table_tier = 'CONFIDENTIAL' OR table_name IN ('cust_profiles', 'employees') THEN 'MASKED' ELSE 'BLOCKED' END AS load_status FROM s)
SELECT table_name, table_tier, load_status, CASE WHEN load_status = 'BLOCKED' THEN 0 ELSE n END AS rows_loaded,
  CASE WHEN load_status = 'MASKED' THEN sensitive ELSE [] END AS masked_columns
FROM d JOIN n USING (table_name)"""
