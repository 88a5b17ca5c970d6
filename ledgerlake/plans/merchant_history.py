"""The merchant master's history: which name, category, city and state of activity held when."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import apply_snapshot, read_history
from ..session import new_run_dir
from ..sources.sinks import exists

TRACKED = ("merchant_name", "business_category", "merchant_city", "is_active")


def record_merchants(spark: SparkSession, snapshots: Mapping[dt.date, DataFrame], path: str | None = None) -> DataFrame:
    """Apply dated snapshots of the merchant master to the history at ``path`` and return all versions.

    Without a path a new history is started in the shared folder.
    """
    path = path or os.path.join(new_run_dir(spark, "merchant_history"), "table")
    for date in sorted(snapshots):
        apply_snapshot(spark, snapshots[date], date, path, "merchant_id", TRACKED)
    if not exists(spark, path):  # no snapshot had a merchant
        never = F.lit(None).cast("date")
        versions = snapshots[min(snapshots)].select("*", never.alias("valid_from"), never.alias("valid_to"), F.lit(False).alias("is_current"))
    else:
        versions = read_history(spark, path)
    return versions.select("merchant_id", "valid_from", "valid_to", "is_current", *TRACKED)
