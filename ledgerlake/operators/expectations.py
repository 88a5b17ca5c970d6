"""Declarative expectation suites: rules yield Boolean failure columns, results are DataFrames.

A suite is evaluated with one flag projection and one aggregation, so a whole suite costs one
pass over the data (plus one grouped count per uniqueness rule). Failing rows never travel to
the driver: they stay a DataFrame the caller can write or quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import is_plain_number, trim_any

ROW_RULES = ("not_null", "unique", "between", "in_set", "regex")
AGGREGATE_METRICS = {
    "row_count": lambda c: F.count(F.lit(1)).cast("double"),
    "mean": lambda c: F.avg(F.col(c).cast("double")),
    "min": lambda c: F.min(F.col(c).cast("double")),
    "max": lambda c: F.max(F.col(c).cast("double")),
}


@dataclass(frozen=True)
class Rule:
    """One expectation. ``rule_type`` is not_null, unique, between, in_set, regex or aggregate."""

    rule_id: str
    rule_type: str
    column: str | None
    severity: str = "WARNING"
    params: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.rule_type not in ROW_RULES + ("aggregate",):
            raise ValueError(f"unknown rule type {self.rule_type!r}")

    @property
    def label(self) -> str:
        return f"{self.rule_type}:{self.column}"


def _between_fails(value: Column, lo, hi, text_numbers: bool) -> Column:
    if text_numbers:
        number = F.when(is_plain_number(value), trim_any(value).try_cast("double"))
    else:
        number = value.cast("double")
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (number >= F.lit(float(lo)))
    if hi is not None:
        ok = ok & (number <= F.lit(float(hi)))
    return ~F.coalesce(ok, F.lit(False))


def row_failure(rule: Rule, df: DataFrame) -> Column | None:
    """Boolean column, true where the row fails; None for a column the frame lacks."""
    if rule.column not in df.columns:
        return None
    c = F.col(rule.column)
    p = rule.params
    if rule.rule_type == "not_null":
        if p.get("blank_is_null", True) and dict(df.dtypes)[rule.column] == "string":
            return F.coalesce(trim_any(c) == "", F.lit(True))
        return c.isNull()
    if rule.rule_type == "between":
        return _between_fails(c, p.get("min"), p.get("max"), dict(df.dtypes)[rule.column] == "string")
    if rule.rule_type == "in_set":
        values = list(p.get("values", []))
        if not values:
            return F.lit(False)
        return ~F.coalesce(c.isin(values), F.lit(False))
    if rule.rule_type == "regex":
        return ~F.coalesce(c.rlike("^(?:" + p["pattern"] + ")"), F.lit(False))
    if rule.rule_type == "unique":
        return F.coalesce(F.col(_dup_col(rule)) > 1, F.lit(False))
    raise ValueError(f"not a row rule: {rule.rule_type}")


def _dup_col(rule: Rule) -> str:
    return f"_dupcount_{rule.rule_id}"


def unique_key(rule: Rule) -> Column:
    """Key a uniqueness rule compares: trimmed text; NULL and blank share one value by default."""
    c = trim_any(F.col(rule.column))
    if rule.params.get("blank_is_null", True):
        c = F.coalesce(F.when(c != "", c), F.lit(""))
    return c


def with_key_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Attach, for every uniqueness rule, how many rows share the row's key.

    Counts are aggregated per key (partially, before the shuffle) and only repeated keys are
    joined back, so a hot key costs one row per map task in the aggregation; adaptive skew-join
    splitting covers the join back. Blank keys, which may be very many, get their common count
    from one row and are spread over the join by their other columns.
    """
    out = df
    for rule in rules:
        if rule.rule_type != "unique" or rule.column not in df.columns:
            continue
        key = f"_key_{rule.rule_id}"
        keyed = out.withColumn(key, unique_key(rule))
        counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        blanks = counts.where(F.col(key) == "").agg(F.max("_n").alias("_blanks"))
        spread = F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string"))
        out = (keyed.withColumn(key, F.when(F.col(key) == "", spread).otherwise(F.col(key)))
               .withColumn("_is_blank", F.col(key).startswith("\0")).join(counts, key, "left").join(F.broadcast(blanks))
               .withColumn(_dup_col(rule), F.when(F.col("_is_blank"), F.col("_blanks")).otherwise(F.col("_n")))
               .drop(key, "_n", "_blanks", "_is_blank"))
    return out


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Input columns plus one Boolean ``_fail_<rule_id>`` per row rule whose column exists."""
    counted = with_key_counts(df, rules)
    flags = []
    for rule in rules:
        if rule.rule_type == "aggregate":
            continue
        cond = row_failure(rule, counted)
        if cond is not None:
            flags.append(cond.alias(f"_fail_{rule.rule_id}"))
    return counted.select(*df.columns, *flags)


def run_suite(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One result row per rule: rule_id, rule_type, column_name, severity, failed_count, passed,
    metric_value. A missing column is a failed result with NULL count; a NULL metric fails."""
    flagged = flag_rows(df, rules)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for rule in rules:
        if rule.rule_type == "aggregate":
            if rule.column is not None and rule.column not in df.columns:
                continue
            aggs.append(AGGREGATE_METRICS[rule.params["metric"]](rule.column).alias(f"_m_{rule.rule_id}"))
        elif f"_fail_{rule.rule_id}" in flagged.columns:
            aggs.append(F.count_if(F.col(f"_fail_{rule.rule_id}")).alias(f"_c_{rule.rule_id}"))
    totals = flagged.agg(*aggs)
    results = []
    for rule in rules:
        metric = F.lit(None).cast("double")
        if rule.rule_type == "aggregate":
            if f"_m_{rule.rule_id}" in totals.columns:
                metric = F.col(f"_m_{rule.rule_id}")
                lo, hi = rule.params.get("min"), rule.params.get("max")
                ok = F.lit(True)
                if lo is not None:
                    ok = ok & (metric >= F.lit(float(lo)))
                if hi is not None:
                    ok = ok & (metric <= F.lit(float(hi)))
                failed = F.when(F.coalesce(ok, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("long")
            else:
                failed = F.lit(None).cast("long")
        elif f"_c_{rule.rule_id}" in totals.columns:
            failed = F.col(f"_c_{rule.rule_id}").cast("long")
        else:
            failed = F.lit(None).cast("long")
        results.append(F.struct(
            F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.rule_type).alias("rule_type"),
            F.lit(rule.column).cast("string").alias("column_name"), F.lit(rule.severity).alias("severity"),
            failed.alias("failed_count"), F.coalesce(failed == 0, F.lit(False)).alias("passed"),
            metric.cast("double").alias("metric_value")))
    return totals.select(F.explode(F.array(*results)).alias("r")).select("r.*")


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing any row rule, with the ids of the rules they fail (``failed_rules``)."""
    flagged = flag_rows(df, rules)
    ids = [F.when(F.col(f"_fail_{r.rule_id}"), F.lit(r.rule_id))
           for r in rules if f"_fail_{r.rule_id}" in flagged.columns]
    return (flagged.withColumn("failed_rules", F.array_compact(F.array(*ids)))
            .where(F.size("failed_rules") > 0)
            .select(*df.columns, "failed_rules"))


def quarantine(df: DataFrame, rules: Sequence[Rule], severities: Sequence[str] = ("CRITICAL",),
               reason_sep: str = "; ") -> DataFrame:
    """Input rows plus ``_quarantine_reason`` (failed rules of the given severities as
    ``type:column`` joined by ``reason_sep``, NULL when the row passes) and ``_quarantined``."""
    chosen = [r for r in rules if r.severity in severities and r.rule_type != "aggregate"]
    flagged = flag_rows(df, chosen)
    labels = [F.when(F.col(f"_fail_{r.rule_id}"), F.lit(r.label))
              for r in chosen if f"_fail_{r.rule_id}" in flagged.columns]
    reasons = F.array_compact(F.array(*labels)) if labels else F.array().cast("array<string>")
    return (flagged.withColumn("_reasons", reasons)
            .select(*df.columns,
                    F.when(F.size("_reasons") > 0, F.array_join("_reasons", reason_sep)).alias("_quarantine_reason"),
                    (F.size("_reasons") > 0).alias("_quarantined")))


def load_decision(quarantined_pct: Column, critical_failed: Column, reject_above: float = 20.0,
                  alert_above: float = 10.0) -> tuple[Column, Column]:
    """Gate verdict and alert flag from the quarantined share and critical failures."""
    decision = (F.when(quarantined_pct == 0, F.lit("load_clean"))
                .when(quarantined_pct > reject_above, F.lit("reject_all"))
                .otherwise(F.lit("quarantine_and_load")))
    alert = (quarantined_pct > alert_above) | critical_failed
    return decision, alert
