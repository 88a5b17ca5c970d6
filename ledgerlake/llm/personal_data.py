"""Personal data in free text: patterns propose spans, checksums confirm them, context scores them.

Email addresses, IP addresses, payment cards and phone numbers are reported whenever their pattern
and check agree. Bank account numbers (IBAN) must also pass the mod-97 check, and social security
numbers, which have no checksum, need a context word nearby to reach the reporting score.
"""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spans import SPANS, count_kind, digest, joined

BASE_KINDS = ("email", "ip", "card", "phone")

#: Spans of the other kinds are reported from this score on.
REPORT_SCORE = 0.6
#: Characters before and after a span in which context words count.
CONTEXT = 48

# The local part of an address is found from the "@" backwards, so that a long run of letters
# without "@" isn't tried from each of its positions.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
# What follows the first four characters, in groups of four: for countries of known length, and for others.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_REST = {
    country: re.compile(r"(?: ?[A-Z0-9]{4}){%d}%s(?![A-Za-z0-9])" % (n // 4 - 1, " ?[A-Z0-9]{%d}" % (n % 4) if n % 4 else ""))
    for n, countries in _IBAN_LENGTHS.items() for country in countries.split()}
_ANY_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Prior score of a confirmed span, and the words that raise it.
_SCORES = {
    "email": (0.9, re.compile(r"mail|contact|write", re.I)),
    "ip": (0.6, re.compile(r"\bip\b|address|host|server|login", re.I)),
    "card": (0.8, re.compile(r"card|visa|master|credit|debit|pay", re.I)),
    "phone": (0.7, re.compile(r"phone|call|tel|mobile|fax|whatsapp", re.I)),
    "iban": (0.8, re.compile(r"iban|bank|account|konto|cuenta|compte", re.I)),
    "ssn": (0.4, re.compile(r"\bssn\b|social security", re.I)),
}


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Card numbers: every second digit from the right is doubled; the digit sum ends in 0."""
    total = sum(map(int, digits[-1::-2]))
    for d in digits[-2::-2]:
        total += sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """IBAN: with the first four characters at the end and letters as 10 to 35, the rest by 97 is 1."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _ibans(text: str):
    free = 0
    for m in _IBAN.finditer(text):
        rest = _IBAN_REST.get(m[0][:2], _ANY_IBAN_REST).match(text, m.end())
        if rest and m.start() >= free and passes_mod97(text[m.start():rest.end()]):
            free = rest.end()
            yield m.start(), free


def _candidates(text: str):
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()


def personal_spans(text: str | None) -> list[dict]:
    """Spans of personal data in one text, by kind as listed in the module, then by start."""
    text = text if isinstance(text, str) else ""
    found = []
    for kind, start, end in _candidates(text):
        score, context = _SCORES[kind]
        if context.search(text, max(0, start - CONTEXT), start) or context.search(text, end, end + CONTEXT):
            score = min(1.0, score + 0.25)
        if kind in BASE_KINDS or score >= REPORT_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def find_personal_data(text: Column) -> Column:
    """Column of spans (kind, start, end, score) for a text column; null and empty texts have none."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(personal_spans)

    return scan(text)


def personal_data_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the basic kinds, and all spans."""
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet"))
    found = documents.select("doc_id", find_personal_data(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        digest(F.col("found"), BASE_KINDS).alias("base_sha256"), joined(F.col("found")).alias("spans"))
