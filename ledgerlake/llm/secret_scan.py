"""Secrets in free text: patterns propose candidates, decoding confirms their structure.

Assignments to secret-like names, cloud access key ids and long hexadecimal strings are reported by
their pattern. Any other base64 or hexadecimal string is reported only if decoding shows what it is:
a private key in DER whose nested lengths add up, one in OpenSSH's own format, or a signed token whose header
names its algorithm. Public keys and certificates are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spans import SPANS, count_kind, digest, joined

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "key")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
# One line of base64, or several: in JSON their breaks are escaped, in YAML they are indented.
_BREAK = re.compile(r"(?:\r?\n|(?:\\++r)?\\++n)[ \t]*+")
_ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/=])(?!(?<=\\)[nrt])|(?<=\\[nrt]))"
                      r"[A-Za-z0-9+/]{40,}+(?:%s[A-Za-z0-9+/]++)*+={0,2}" % _BREAK.pattern)


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that fill ``data`` exactly, or None if their lengths don't add up."""
    at, found = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size]), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_der_key(data: bytes) -> bool:
    """A DER sequence that fills ``data`` and is built like a private key.

    Private keys start with a small version number; encrypted ones are an algorithm and a string of octets.
    Public keys, certificates and signatures have neither form.
    """
    whole = _elements(data) if len(data) >= 32 and data[0] == 0x30 else None
    parts = _elements(whole[0][1]) if whole and len(whole) == 1 else None
    if not parts or len(parts) < 2:
        return False
    tag, value = parts[0]
    return (tag == 0x02 and len(value) == 1 and value[0] <= 3) or [t for t, _ in parts] == [0x30, 0x04]


def is_signed_token(header: str) -> bool:
    """The first part of a signed token decodes to a JSON object that names an algorithm."""
    try:
        value = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def _is_key(candidate: str, decode) -> bool:
    try:
        data = decode(candidate)
    except (ValueError, binascii.Error):
        return False
    return data.startswith(b"openssh-key-v1\0") or is_private_der_key(data)


def _from_base64(text: str) -> bytes:
    text = text.rstrip("=")
    return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)


def _encoded_parts(encoded: str):
    """What may be a key at the start of lines of base64, without breaks, and where it ends.

    The lines of a key have one width, but for a shorter last one. Other words may follow on the next lines.
    """
    starts, ends = [0], []
    for m in _BREAK.finditer(encoded):
        ends.append(m.start())
        starts.append(m.end())
    ends.append(len(encoded))
    lines = [encoded[start:end] for start, end in zip(starts, ends)]
    full = next((i for i, line in enumerate(lines) if len(line) != len(lines[0])), len(lines))
    for n in dict.fromkeys((len(lines), min(full + 1, len(lines)), full, 1)):
        yield "".join(lines[:n]), ends[n - 1]


def _candidates(text: str):
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 12:
            yield "assign", *m.span(), 0.7
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 18:
            yield "access", *m.span(), 0.9
    for m in _HEX.finditer(text):
        yield "hex", *m.span(), 1.0 if _is_key(m[0], bytes.fromhex) else 0.5
    if "eyJ" in text:
        for m in _SIGNED.finditer(text):
            if is_signed_token(m[1]):
                yield "token", *m.span(), 1.0
    for m in _ENCODED.finditer(text):
        for candidate, end in _encoded_parts(m[0]):
            if _is_key(candidate, _from_base64):
                yield "key", m.start(), m.start() + end, 1.0
                break


def secret_spans(text: str | None) -> list[dict]:
    """Secrets in one text, by start, then by kind as listed in ``KINDS``."""
    found = sorted(_candidates(text if isinstance(text, str) else ""), key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": kind, "start": start, "end": end, "score": score} for kind, start, end, score in found]


def find_secrets(text: Column) -> Column:
    """Column of spans (kind, start, end, score) for a text column; null and empty texts have none."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(secret_spans)

    return scan(text)


def secrets_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the basic kinds, and all spans."""
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet"))
    found = documents.select("doc_id", find_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        digest(F.col("found"), BASE_KINDS).alias("base_sha256"), joined(F.col("found")).alias("spans"))
