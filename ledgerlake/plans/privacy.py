"""Personal data: find it by shape in every text column, classify tables by sensitivity, mask it.

The scan unpivots the text columns of all tables into one long (table, column, value) frame and
counts pattern matches per column in a single aggregation; every regex runs inside Spark.
Masking is keyed one-way tokens (SHA-256 under a caller's secret) and partial masks, all
built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import token
from ..functions.parse import trim_any
from ..operators.profile import string_columns
from ..sources.tables import read_table

# Personal-data shapes, whole trimmed value, case-sensitive, in the order they are tried.
PII_PATTERNS = (
    ("PAN", r"[A-Z]{5}[0-9]{4}[A-Z]"),
    ("AADHAAR", r"\d{4}\s?\d{4}\s?\d{4}"),
    ("PHONE", r"(\+91)?[789]\d{9}"),
    ("EMAIL", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("ACCOUNT", r"\d{9,18}"),
    ("CARD", r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}"),
    ("FULL_NAME", r"[A-Z][a-z]+ [A-Z][a-z]+"),
    ("IP", r"\d{1,3}(\.\d{1,3}){3}"),
)
# Sensitivity tier of each pattern.
PATTERN_TIERS = {"PAN": "RESTRICTED", "AADHAAR": "RESTRICTED", "ACCOUNT": "RESTRICTED", "CARD": "RESTRICTED",
                 "PHONE": "CONFIDENTIAL", "EMAIL": "CONFIDENTIAL", "FULL_NAME": "CONFIDENTIAL", "IP": "INTERNAL"}
# Tier order, lowest first.
TIER_ORDER = ("PUBLIC", "INTERNAL", "CONFIDENTIAL", "RESTRICTED")
# Masking applied per pattern when a column is classified.
MASKING_PLAN = {"PAN": "shape_preserving_token", "AADHAAR": "last_four", "PHONE": "last_four",
                "EMAIL": "hash_user_keep_domain", "ACCOUNT": "keyed_token", "CARD": "keyed_token",
                "FULL_NAME": "pseudonym", "IP": "keyed_token"}



def _pattern_guard(name: str, v: Column) -> Column:
    """A cheap condition every match of the pattern satisfies (length, a required character), so
    the regular expression only runs on plausible values."""
    n = F.length(v)
    guards = {
        "PAN": n == 10,
        "AADHAAR": n.between(12, 14),
        "PHONE": n.isin(10, 13),
        "EMAIL": v.contains("@") & v.contains("."),
        "ACCOUNT": n.between(9, 18),
        "CARD": n.between(16, 19),
        "FULL_NAME": v.contains(" "),
        "IP": n.between(7, 15) & v.contains("."),
    }
    return guards[name]


PII_TABLES = ("cust_profiles", "employees", "food_users", "outlets", "merchant_dim", "txn_raw")


def text_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value) for every trimmed non-NULL value of every text column."""
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 trim_any("value").alias("value")).where(F.col("value").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_pii(tables: Mapping[str, DataFrame], threshold: float = 0.20, high: float = 0.50) -> DataFrame:
    """Per table, column and pattern whose match rate exceeds ``threshold``: rate, confidence,
    tier, whether it is the column's best pattern, and the table's highest tier."""
    values = text_values(tables)
    counts = values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_pattern_guard(name, F.col("value")) & F.col("value").rlike("^(?:" + p + ")$")).alias(f"_m{i}")
          for i, (name, p) in enumerate(PII_PATTERNS)])
    rows = counts.select("table_name", "column_name", F.explode(F.array(*[
        F.struct(F.lit(name).alias("pattern"), F.lit(i).alias("_order"),
                 (F.col(f"_m{i}") / F.col("_n")).alias("match_rate"))
        for i, (name, _) in enumerate(PII_PATTERNS)])).alias("p")).select("table_name", "column_name", "p.*")
    found = rows.where(F.col("match_rate") > threshold)
    tier = F.create_map(*[x for k, v in PATTERN_TIERS.items() for x in (F.lit(k), F.lit(v))])[F.col("pattern")]
    rank = F.create_map(*[x for i, t in enumerate(TIER_ORDER) for x in (F.lit(t), F.lit(i))])
    by_col = Window.partitionBy("table_name", "column_name").orderBy(F.col("match_rate").desc(), F.col("_order"))
    by_table = Window.partitionBy("table_name")
    out = (found.withColumn("confidence", F.when(F.col("match_rate") > high, "HIGH").otherwise("MEDIUM"))
           .withColumn("tier", tier)
           .withColumn("is_best", F.row_number().over(by_col) == 1)
           .withColumn("_tier_rank", rank[F.col("tier")])
           .withColumn("table_tier", F.element_at(F.array(*[F.lit(t) for t in TIER_ORDER]),
                                                  F.max("_tier_rank").over(by_table) + 1)))
    return out.select("table_name", "column_name", "pattern", "match_rate", "confidence", "tier", "is_best",
                      "table_tier")


def sensitivity_summary(findings: DataFrame) -> DataFrame:
    """Per table: counts of findings by tier, the masking plan of its best findings, and whether
    loading is restricted (any RESTRICTED column)."""
    plan = F.create_map(*[x for k, v in MASKING_PLAN.items() for x in (F.lit(k), F.lit(v))])
    best = findings.where("is_best")
    return best.groupBy("table_name").agg(
        *[F.count_if(F.col("tier") == t).alias(f"{t.lower()}_columns") for t in TIER_ORDER[1:]],
        F.map_from_entries(F.collect_list(F.struct("column_name", plan[F.col("pattern")]))).alias("masking_plan"),
    ).withColumn("load_restricted", F.col("restricted_columns") > 0)


class RestrictedTable(Exception):
    """Loading a table classified RESTRICTED was refused."""


def assert_loadable(findings: DataFrame, table_name: str, allow_restricted: bool = False) -> None:
    """Refuse to load a table whose scan found a RESTRICTED column, unless explicitly allowed."""
    hit = findings.where((F.col("table_name") == table_name) & (F.col("tier") == "RESTRICTED")).limit(1).count()
    if hit and not allow_restricted:
        raise RestrictedTable(f"{table_name} holds restricted personal data; mask it before loading")


def build_pii_scan_classify(spark: SparkSession, root: str) -> DataFrame:
    return scan_pii({name: read_table(spark, root, name) for name in PII_TABLES})


# --- masking ---------------------------------------------------------------------------------

def _hex_digit(h: Column, pos: int) -> Column:
    return F.conv(F.substring(h, pos, 1), 16, 10).cast("int")


def pan_token(pan: Column, secret: str) -> Column:
    """Shape-preserving PAN token: letters at positions 1-5 and 10, digits at 6-9, from tok()."""
    h = token(F.upper(trim_any(pan)), secret)
    letters = F.lit("ABCDEFGHIJKLMNOP")
    parts = []
    for pos in range(1, 11):
        v = _hex_digit(h, pos)
        if 6 <= pos <= 9:
            parts.append((v % 10).cast("string"))
        else:
            parts.append(F.substr(letters, v + 1, F.lit(1)))
    return F.when(pan.isNotNull(), F.concat(*parts))


def mask_email(email: Column, secret: str) -> Column:
    """tok(lower(trim(user))) @ lower(trim(domain)), split at the last '@'; NULL without one."""
    local = F.regexp_extract(email, r"^(.*)@([^@]*)$", 1)
    domain = F.regexp_extract(email, r"^(.*)@([^@]*)$", 2)
    return F.when(email.contains("@"),
                  F.concat(token(F.lower(trim_any(local)), secret), F.lit("@"), F.lower(trim_any(domain))))


def mask_phone(phone: Column) -> Column:
    """'XXXXXX' and the last four digits (a leading 91 dropped from 12-digit numbers)."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when((F.length(digits) == 12) & digits.startswith("91"), F.substring(digits, 3, 10)).otherwise(digits)
    return F.when(phone.isNotNull(), F.concat(F.lit("XXXXXX"), F.substring(national, -4, 4)))


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with identifiers and contacts replaced by keyed tokens or partial masks."""
    return customers.select(
        F.concat(F.lit("CUST_"), token(F.col("customer_id"), secret)).alias("customer_token"),
        mask_email(F.col("customer_email"), secret).alias("email_masked"),
        mask_phone(F.col("customer_phone")).alias("phone_masked"),
        pan_token(F.col("pan_number"), secret).alias("pan_masked"),
        F.when(F.col("account_number").isNotNull(),
               F.concat(F.lit("ACCT_"), token(trim_any("account_number"), secret))).alias("account_masked"),
        "kyc_status", "account_tier", "city", "is_active")


MASKING_SECRET = "k-test"


def build_mask_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return mask_customers(read_table(spark, root, "cust_profiles"), MASKING_SECRET)


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

# Text columns of the scanned tables.
_PII_TEXT_COLUMNS = {
    "cust_profiles": ("customer_id", "full_name", "customer_email", "customer_phone", "pan_number", "account_number",
                      "kyc_status", "account_tier", "city"),
    "employees": ("emp_code", "first_name", "last_name", "personal_email", "mobile_number", "gender", "pan_number",
                  "bank_account_number", "employment_type", "work_location", "grade_band"),
    "food_users": ("full_name", "registered_email", "mobile_number", "home_address", "device_id", "preferred_payment"),
    "outlets": ("outlet_name", "cuisine_type", "owner_email", "owner_mobile"),
    "merchant_dim": ("merchant_id", "merchant_name", "business_category", "merchant_city", "merchant_state", "gstin",
                     "contact_email"),
    "txn_raw": ("transaction_id", "merchant_id", "merchant_name", "customer_id", "amount", "currency", "txn_ts", "status",
                "transaction_type", "payment_method", "failure_reason", "device_id", "ip_address", "source_system",
                "source_file", "pipeline_run_id"),
}

_PII_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS value "
    f"FROM {t} WHERE {c} IS NOT NULL"
    for t, cols in _PII_TEXT_COLUMNS.items() for c in cols)

PII_SCAN_CLASSIFY_SQL = f"""
WITH v AS ({_PII_VALUES_SQL}),
c AS (SELECT table_name, column_name, count(*) AS n,
  {", ".join(f"count(*) FILTER (WHERE regexp_full_match(value, '{p}')) AS m{i}" for i, (_, p) in enumerate(PII_PATTERNS))}
  FROM v GROUP BY 1, 2),
r AS ({" UNION ALL ".join(f"SELECT table_name, column_name, '{name}' AS pattern, {i} AS ord, m{i} / n AS match_rate FROM c"
                          for i, (name, _) in enumerate(PII_PATTERNS))}),
f AS (SELECT *, CASE WHEN match_rate > 0.5 THEN 'HIGH' ELSE 'MEDIUM' END AS confidence,
        CASE WHEN pattern IN ('PAN', 'AADHAAR', 'ACCOUNT', 'CARD') THEN 'RESTRICTED'
             WHEN pattern IN ('PHONE', 'EMAIL', 'FULL_NAME') THEN 'CONFIDENTIAL' ELSE 'INTERNAL' END AS tier
      FROM r WHERE match_rate > 0.2)
SELECT table_name, column_name, pattern, match_rate, confidence, tier,
  row_number() OVER (PARTITION BY table_name, column_name ORDER BY match_rate DESC, ord) = 1 AS is_best,
  CASE max(CASE tier WHEN 'RESTRICTED' THEN 3 WHEN 'CONFIDENTIAL' THEN 2 ELSE 1 END) OVER (PARTITION BY table_name)
    WHEN 3 THEN 'RESTRICTED' WHEN 2 THEN 'CONFIDENTIAL' ELSE 'INTERNAL' END AS table_tier
FROM f"""


def _tok_sql(x: str) -> str:
    return f"substr(sha256('{MASKING_SECRET}|' || ({x})), 1, 16)"


_PAN_H = _tok_sql("upper(regexp_replace(pan_number, '^\\s+|\\s+$', '', 'g'))")


def _pan_char(pos: int) -> str:
    v = f"CAST(('0x' || substr({_PAN_H}, {pos}, 1)) AS INTEGER)"
    return f"CAST({v} % 10 AS VARCHAR)" if 6 <= pos <= 9 else f"chr(65 + {v})"


_DIGITS = "regexp_replace(customer_phone, '[^0-9]', '', 'g')"

MASK_PERSONAL_DATA_SQL = f"""
SELECT 'CUST_' || {_tok_sql('customer_id')} AS customer_token,
  CASE WHEN contains(customer_email, '@') THEN
    {_tok_sql("lower(regexp_replace(regexp_extract(customer_email, '^(.*)@([^@]*)$', 1), '^\\s+|\\s+$', '', 'g'))")}
    || '@' || lower(regexp_replace(regexp_extract(customer_email, '^(.*)@([^@]*)$', 2), '^\\s+|\\s+$', '', 'g')) END AS email_masked,
  CASE WHEN customer_phone IS NOT NULL THEN 'XXXXXX' || right(
    CASE WHEN length({_DIGITS}) = 12 AND starts_with({_DIGITS}, '91') THEN substr({_DIGITS}, 3) ELSE {_DIGITS} END, 4) END
    AS phone_masked,
  CASE WHEN pan_number IS NOT NULL THEN {" || ".join(_pan_char(p) for p in range(1, 11))} END AS pan_masked,
  CASE WHEN account_number IS NOT NULL THEN
    'ACCT_' || {_tok_sql("regexp_replace(account_number, '^\\s+|\\s+$', '', 'g')")} END AS account_masked,
  kyc_status, account_tier, city, is_active
FROM cust_profiles"""


def build_pii_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scanned table: classified columns by tier, the masking plan and whether loading is restricted."""
    return sensitivity_summary(build_pii_scan_classify(spark, root))


PII_TABLE_SUMMARY_SQL = f"""WITH s AS ({PII_SCAN_CLASSIFY_SQL})
SELECT table_name, count(*) FILTER (WHERE tier = 'INTERNAL') AS internal_columns,
  count(*) FILTER (WHERE tier = 'CONFIDENTIAL') AS confidential_columns,
  count(*) FILTER (WHERE tier = 'RESTRICTED') AS restricted_columns,
  map_from_entries(list((column_name, CASE pattern {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MASKING_PLAN.items())} END))) AS masking_plan,
  count(*) FILTER (WHERE tier = 'RESTRICTED') > 0 AS load_restricted
FROM s WHERE is_best GROUP BY table_name"""
