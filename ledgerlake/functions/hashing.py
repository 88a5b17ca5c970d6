"""Hashing and keyed tokens for identifiers; all built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parse import col_


def sha256_hex(c: str | Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, the salt appended first; NULL stays NULL."""
    value = col_(c)
    if salt:
        value = F.concat(value, F.lit(salt))
    return F.sha2(value, 256)


def token(c: str | Column, secret: str, length: int = 16) -> Column:
    """Keyed one-way token: the first ``length`` hex characters of SHA-256(secret | value)."""
    return F.substring(F.sha2(F.concat(F.lit(secret + "|"), col_(c)), 256), 1, length)


def md5_hex(c: str | Column) -> Column:
    return F.md5(col_(c))
