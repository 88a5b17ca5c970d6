"""Balanced shards: texts that are equal stay together, and shards are near equal in bytes.

Best-fit-decreasing packing takes indivisible items from the largest to the smallest and puts each
into the shard with the least room that still holds it. Large groups of equal texts are items of
their own. The others are dealt by a hash into bundles, so the number of items depends on the number of
shards alone, and packing them is a small task however large the corpus.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.staging import saved

SHARDS = 24
#: Bytes that a row needs besides its text.
ROW_BYTES = 8
#: Bundles per shard. A group larger than a bundle's share is packed by itself, so there are at most
#: twice as many items.
BUNDLES_PER_SHARD = 2000
#: Rows of a shard that are numbered together.
ROWS_PER_PART = 20_000


def best_fit_decreasing(sizes: list[int], capacity: float, shards: int | None = None) -> list[int]:
    """Shard number of each item, for shards of ``capacity``.

    Free room is kept in order, so the tightest fit is found by binary search. Without ``shards``,
    an item that fits nowhere opens a new shard. With it, there are that many from the start, and such an
    item goes where most room is left.
    """
    room = [(capacity, k) for k in range(shards or 0)]
    opened, placed = len(room), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, shard = room.pop(at)
        elif shards:
            left, shard = room.pop()
        else:
            left, shard = capacity, opened
            opened += 1
        placed[item] = shard
        insort(room, (left - sizes[item], shard))
    return placed


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put documents (doc_id, text) into shards 0 to ``shards - 1`` of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text and ``ROW_BYTES``), text_crc32, shard and slot, the
    row's place in its shard, without gaps from 0. A null text counts as empty. Equal texts share a
    shard, so a text with very many copies can make its shard larger than the others. Repeated rows
    each take a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(documents.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                  F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod("group", F.lit(bundles))
    large = F.col("size") > total / bundles
    items = (rows.groupBy("group").agg(F.sum("size").alias("size"))
             .groupBy(F.when(large, F.col("group")).alias("large_group"), F.when(~large, bundle).alias("bundle"))
             .agg(F.sum("size").alias("size")).orderBy("large_group", "bundle").collect())
    placed = best_fit_decreasing([item["size"] for item in items], total / shards, shards)
    pairs = list(zip(items, placed))
    spark = documents.sparkSession
    of_group = spark.createDataFrame([(i["large_group"], s) for i, s in pairs if i["large_group"] is not None],
                                     "group long, group_shard int")
    of_bundle = spark.createDataFrame([(i["bundle"], s) for i, s in pairs if i["bundle"] is not None],
                                      "bundle long, bundle_shard int")
    # At most 2 * bundles + 1 rows.
    assigned = (rows.withColumn("bundle", bundle).join(F.broadcast(of_group), "group", "left")
                .join(F.broadcast(of_bundle), "bundle", "left")
                .withColumn("shard", F.coalesce("group_shard", "bundle_shard"))
                .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1 + count // (shards * ROWS_PER_PART)))))

    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (assigned.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (assigned.withColumn("place", place).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def shard_report(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    assigned = assign_shards(spark.read.parquet(os.path.join(data_root, "documents.parquet")))
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
