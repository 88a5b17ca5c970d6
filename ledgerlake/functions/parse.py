"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and never raise on bad input (ANSI mode is on, hence the ``try_*`` forms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Timestamp layouts the transaction feed uses, tried in this order; the first that fits wins.
FEED_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "dd-MM-yyyy HH:mm", "yyyy-MM-dd")

# Characters stripped from both ends of landed text: the ASCII whitespace set.
WHITESPACE = " \t\n\r\f\u000b"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_any(c: str | Column) -> Column:
    """Strip leading and trailing whitespace of any kind (plain ``trim`` only strips spaces)."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def clean_text(c: str | Column) -> Column:
    """Trimmed text, with empty or blank values as NULL."""
    t = trim_any(c)
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or whitespace-only text; never NULL itself."""
    return F.coalesce(trim_any(c) == "", F.lit(True))


def parse_amount(c: str | Column) -> Column:
    """Money text to DECIMAL(18,2): trimmed, thousands separators dropped, else NULL."""
    return F.regexp_replace(clean_text(c), ",", "").try_cast(MONEY)


def parse_feed_timestamp(c: str | Column, formats=FEED_TIMESTAMP_FORMATS) -> Column:
    """Event-time text in any of the feed's layouts to a UTC timestamp, else NULL."""
    text = clean_text(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_plain_number(c: str | Column) -> Column:
    """Trimmed text is an optional sign, digits and an optional fraction (no commas, no exponent)."""
    return F.coalesce(trim_any(col_(c)).rlike(_PLAIN_NUMBER), F.lit(False))


def plain_number(c: str | Column) -> Column:
    """The value of a plain number as DOUBLE, NULL for anything else."""
    return F.when(is_plain_number(c), trim_any(c).try_cast("double"))


def pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole rounded half-up, NULL on a zero or NULL whole."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.round(ratio, scale) if scale is not None else ratio


def money_double(c: Column) -> Column:
    """Exact decimal money returned as DOUBLE."""
    return c.cast("double")


def years_crossed(start: Column, end: Column) -> Column:
    """Calendar-year boundaries crossed between two dates (year(end) - year(start))."""
    return (F.year(end) - F.year(start)).cast("int")


def mean_half_up(c: Column, scale: int = 2) -> Column:
    """Mean of non-negative values that have at most ``scale`` decimals, rounded half-up to
    ``scale`` decimals exactly: the values are summed as integers of the last decimal place, so no
    floating-point sum can tip a ...5 case either way. An aggregate expression."""
    unit = 10 ** scale
    units = F.sum(F.round(c * unit).cast("long"))
    n = F.count(c)
    return (F.floor((units * 2 + n) / (n * 2)) / F.lit(float(unit))).cast("double")
