"""Schema evolution: compare a batch's schema with the expected one, conform it, migrate versions.

Schema comparison works on ``StructType`` metadata (one entry per column), so it costs nothing
per row; conforming and migrating are single projections, and combining versions is a
``unionByName`` that keeps every row.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric widening order inside each family.
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL = ("float", "double")

log = logging.getLogger(__name__)


def _family(t: T.DataType) -> str:
    name = t.simpleString()
    if name in _INTEGRAL:
        return "integral"
    if name in _FRACTIONAL:
        return "fractional"
    if isinstance(t, T.DecimalType):
        return "decimal"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "datetime"
    return name


def compare_types(expected: T.DataType, actual: T.DataType) -> str:
    """NONE, WIDENED, NARROWED or RETYPED for a column present on both sides."""
    if expected == actual:
        return "NONE"
    fe, fa = _family(expected), _family(actual)
    if fe != fa:
        return "RETYPED"
    if fe == "integral":
        return "WIDENED" if _INTEGRAL.index(actual.simpleString()) > _INTEGRAL.index(expected.simpleString()) else "NARROWED"
    if fe == "fractional":
        return "WIDENED" if _FRACTIONAL.index(actual.simpleString()) > _FRACTIONAL.index(expected.simpleString()) else "NARROWED"
    if fe == "decimal":
        wider = actual.precision - actual.scale >= expected.precision - expected.scale and actual.scale >= expected.scale
        return "WIDENED" if wider else "NARROWED"
    if fe == "datetime":
        return "WIDENED" if isinstance(actual, (T.TimestampType, T.TimestampNTZType)) else "NARROWED"
    return "RETYPED"


def _action(change: str, actual: T.DataType | None) -> str:
    if change in ("REMOVED", "NARROWED"):
        return "HALT"
    if change == "ADDED":
        return "KEEP" if isinstance(actual, (T.StringType, T.BooleanType)) else "FLAG"
    if change == "RETYPED":
        return "FLAG"
    return "KEEP"


def schema_changes(expected: T.StructType, actual: T.StructType) -> list[dict]:
    """One entry per column of either schema: types (DDL names), change, action; plus the batch
    severity (BREAKING, HIGH, LOW or NONE) repeated on every entry."""
    exp = {f.name: f.dataType for f in expected.fields}
    act = {f.name: f.dataType for f in actual.fields}
    rows = []
    for name in [*exp, *[n for n in act if n not in exp]]:
        e, a = exp.get(name), act.get(name)
        change = "ADDED" if e is None else "REMOVED" if a is None else compare_types(e, a)
        rows.append({"column_name": name, "expected_type": e.simpleString() if e else None,
                     "actual_type": a.simpleString() if a else None, "change": change, "action": _action(change, a)})
    changes = {r["change"] for r in rows}
    flagged_add = any(r["change"] == "ADDED" and r["action"] == "FLAG" for r in rows)
    severity = ("BREAKING" if changes & {"REMOVED", "NARROWED"} else
                "HIGH" if "RETYPED" in changes or flagged_add else
                "LOW" if "ADDED" in changes else "NONE")
    for r in rows:
        r["severity"] = severity
    return rows


def drift_report(spark: SparkSession, expected: T.StructType, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Schema changes of each named batch against the expected schema, one row per case and column."""
    rows = [{"case_name": case, **r} for case, df in batches.items() for r in schema_changes(expected, df.schema)]
    return spark.createDataFrame(rows, "case_name string, column_name string, expected_type string, "
                                       "actual_type string, change string, action string, severity string")


class BreakingSchemaChange(Exception):
    """A batch removed or narrowed an expected column; its load must halt."""


def conform(batch: DataFrame, expected: T.StructType, drop: Sequence[str] = ()) -> DataFrame:
    """Conform a non-breaking batch to the expected schema: flagged added columns gain ``<col>_anomaly``
    (true where the value is NULL), columns in ``drop`` are removed. Raises on a breaking batch."""
    rows = schema_changes(expected, batch.schema)
    if rows and rows[0]["severity"] == "BREAKING":
        raise BreakingSchemaChange(", ".join(r["column_name"] for r in rows if r["action"] == "HALT"))
    out = batch
    for r in rows:
        if r["action"] == "FLAG" and r["change"] == "ADDED":
            out = out.withColumn(f"{r['column_name']}_anomaly", F.col(r["column_name"]).isNull())
    return out.drop(*drop)


def load_conforming(batches: Mapping[str, DataFrame], expected: T.StructType, folder: str) -> dict[str, bool]:
    """Load each named batch, conformed, into its own folder; the load of a breaking batch halts before anything is written.

    Returns which batches were loaded.
    """
    loaded = {}
    for name, batch in batches.items():
        try:
            conform(batch, expected).write.parquet(os.path.join(folder, name))
            loaded[name] = True
        except BreakingSchemaChange as change:
            log.warning("the load of %s halted, as these columns were removed or narrowed: %s", name, change)
            loaded[name] = False
    return loaded


def migrate(df: DataFrame, target: T.StructType, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Bring a batch to the ``target`` schema: rename columns, add missing ones as NULL of their
    type, and drop columns the target lacks."""
    out = df.withColumnsRenamed(dict(rename or {}))
    return out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in target.fields])


def combine_versions(batches: Mapping[str, DataFrame], target: T.StructType,
                     renames: Mapping[str, Mapping[str, str]] | None = None, version_col: str = "schema_version") -> DataFrame:
    """Migrate every versioned batch to ``target`` and union them, keeping duplicates."""
    renames = renames or {}
    out = None
    for version, df in batches.items():
        part = migrate(df, target, renames.get(version)).withColumn(version_col, F.lit(version))
        out = part if out is None else out.unionByName(part)
    return out
