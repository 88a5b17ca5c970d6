"""Shared form of what text scanners find: kind, start and end of each span, in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the joined spans of the given kinds."""
    return F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)
