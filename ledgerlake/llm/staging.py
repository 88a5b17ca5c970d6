"""Intermediate results in the shared checkpoint folder, so that lost executors cost no long recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir

#: Rows of ids or keys that may be broadcast, some 30 MB.
MOST_BROADCAST = 1_000_000
#: Rows, and bytes of them, that a task reads or passes to Python at a time.
TEXTS_AT_ONCE = 1000
TEXT_BYTES_AT_ONCE = 4 << 20

_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": TEXTS_AT_ONCE,
                   "spark.sql.execution.arrow.maxRecordsPerBatch": TEXTS_AT_ONCE,
                   "spark.sql.execution.arrow.maxBytesPerBatch": TEXT_BYTES_AT_ONCE}


def hold_few_texts(spark: SparkSession) -> None:
    """Make this session's tasks hold few texts at a time; Spark's defaults suit rows of a few numbers."""
    for key, most in _BATCH_SETTINGS.items():
        spark.conf.set(key, str(most))


@contextmanager
def settings_restored(spark: SparkSession) -> Iterator[None]:
    """Give the session back the batch sizes that ``hold_few_texts`` changes meanwhile."""
    before = {key: spark.conf.get(key, None) for key in _BATCH_SETTINGS}
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the folder that ``spark.checkpoint.dir`` names."""
    shared_dir(df.sparkSession)  # gives a local session without that setting a folder of its own
    return df.checkpoint()


def broadcast_if_short(keys: DataFrame) -> DataFrame:
    """Saved rows of a few numbers each, to be broadcast in a join if they are few; else the join shuffles."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST else keys
