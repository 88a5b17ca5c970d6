"""Benchmark decontamination: find benchmark passages in a corpus through a positional inverted index.

Each document's words are indexed as postings (document, position, term). Only postings that can be
part of a match are stored: runs of benchmark words at least as long as a match. Matching starts from
the rarest term of every benchmark window: its postings, less its offset in the item, give the places
where the item may lie, and the item's whole word list is then intersected with the postings there.

Passages with words changed, added or left out have no such runs. They are searched for in all words of a
document while it is indexed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.near_passages import Passages
from ledgerlake.llm.staging import saved
from ledgerlake.llm.words import ALPHANUMERIC_WORDS, text_slices, word_hashes

#: Consecutive words that make a match; a shorter item must occur as a whole.
WINDOW = 10
#: Benchmark words handled in one pass over the corpus. This bounds what is broadcast (about 30 MB);
#: a larger benchmark takes more passes.
WORDS_PER_PASS = 1_000_000

_FILTER_BITS = 22
_NEAR_COLUMNS = [("near_item", "string"), ("near_share", "double")]


def _item_words(items: DataFrame, window: int) -> DataFrame:
    """One row per benchmark word: item, its text form, the item's length, position and term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words, bounds = word_hashes(data, offsets, ALPHANUMERIC_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").slice(first, len(offsets) - 1),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))],
                    names=["item", "words"])

    # Items that repeat, id and text alike, count once.
    keyed = items.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    return (keyed.mapInArrow(split, "item string, words array<bigint>").where(F.size("words") > 0)
            .withColumn("length", F.size("words"))
            .withColumn("run", F.least("length", F.lit(window)))
            .withColumn("item_key", F.xxhash64("item", "words"))
            .select("item_key", "item", "length", "run", F.posexplode("words").alias("place", "term")))


def _passages(item_words: DataFrame, window: int) -> tuple[list[str], Passages] | None:
    """Ids and words of the items to search for with changes; shorter ones than a match must occur as a whole."""
    rows = (item_words.where(F.col("length") >= window).groupBy("item_key")
            .agg(F.first("item").alias("item"), F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("words"))
            .select("item", "words").toArrow())
    items = [np.array(words.values, dtype=np.int64).view(np.uint64) for words in rows.column("words")]
    return (rows.column("item").to_pylist(), Passages.of(items)) if items else None


def _index(documents: DataFrame, terms: dict[int, np.ndarray], passages: tuple[list[str], Passages] | None) -> DataFrame:
    """Per document row: its number of words, positions and terms of those that may match, and near matches.

    ``terms`` maps a match length to the words of the benchmark items that need such a match.
    """
    mask = np.uint64((1 << _FILTER_BITS) - 1)

    def known(words: np.ndarray, vocabulary: np.ndarray, quick: np.ndarray) -> np.ndarray:
        found = quick[words & mask]
        maybe = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(vocabulary, words[maybe]), len(vocabulary) - 1)
        found[maybe] = vocabulary[at] == words[maybe]
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quick = {}
        for run, vocabulary in terms.items():
            quick[run] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            quick[run][vocabulary & mask] = True
        if passages:
            names, near = passages
            quick_near = np.zeros(1 << _FILTER_BITS, dtype=bool)
            quick_near[near.vocabulary & mask] = True
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words, bounds = word_hashes(data, offsets, ALPHANUMERIC_WORDS)
                first_word = np.zeros(len(words) + 1, dtype=bool)
                first_word[bounds] = True
                keep = np.zeros(len(words), dtype=bool)
                for run, vocabulary in terms.items():
                    found = np.zeros(len(words) + 2, dtype=bool)
                    found[1:-1] = known(words, vocabulary, quick[run])
                    starts = np.flatnonzero(found[1:] & (~found[:-1] | first_word))
                    ends = np.flatnonzero(found[:-1] & (~found[1:] | first_word))
                    for i in np.flatnonzero(ends - starts >= run):
                        keep[starts[i]:ends[i]] = True
                at = np.flatnonzero(keep)
                kept = pa.array(np.searchsorted(at, bounds), pa.int32())
                rows = np.searchsorted(bounds, at, side="right") - 1
                near_matches = [[] for _ in range(len(offsets) - 1)]
                if passages:
                    for (row, item), share in near.find(words, bounds, known(words, near.vocabulary, quick_near)).items():
                        near_matches[row].append({"item": names[item], "share": share})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, len(offsets) - 1),
                     batch.column("doc_id").slice(first, len(offsets) - 1), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(kept, pa.array((at - bounds[rows]).astype(np.int32))),
                     pa.ListArray.from_arrays(kept, pa.array(words[at].view(np.int64))), pa.array(near_matches, near_type)],
                    names=["row", "doc_id", "n_words", "positions", "terms", "near"])

    near_type = pa.list_(pa.struct([("item", pa.string()), ("share", pa.float64())]))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return saved(documents.mapInArrow(
        scan, f"row bigint, doc_id {id_type}, n_words bigint, positions array<int>, terms array<bigint>, "
              "near array<struct<item:string,share:double>>"))


def _matches(index: DataFrame, item_words: DataFrame, window: int) -> DataFrame:
    """Matched words: document row, position, item; and the share of the item found in place there."""
    postings = (index.where(F.size("positions") > 0)
                .select("row", F.explode(F.arrays_zip("positions", "terms")).alias("p"))
                .select("row", F.col("p.positions").alias("position"), F.col("p.terms").alias("term")))
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))

    # The rarest term of every window of an item; a window with a term that the corpus lacks can't match.
    in_item = W.partitionBy("item_key").orderBy("place")
    window_ahead = in_item.rowsBetween(0, window - 1)
    rarest = (item_words.join(frequency, "term", "left")
              .withColumn("rare", F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term")).over(window_ahead))
              .where((F.col("place") <= F.col("length") - F.col("run")) & (F.col("rare.n") > 0))
              .select("item_key", "rare.place", "rare.term").distinct())

    # Where those terms occur, less their place in the item: where the item may start.
    starts = (postings.join(F.broadcast(rarest), "term")
              .select("row", "item_key", (F.col("position") - F.col("place")).alias("start")).distinct())
    expected = (starts.join(F.broadcast(item_words), "item_key")
                .withColumn("position", F.col("start") + F.col("place")))
    in_place = expected.join(postings, ["row", "position", "term"], "left_semi")

    # Places in a row form a run if place less rank is constant.
    item_there = W.partitionBy("row", "item_key", "start")
    runs = in_place.withColumn("island", F.col("place") - F.row_number().over(item_there.orderBy("place")))
    return (runs.withColumn("island_length", F.count("*").over(W.partitionBy("row", "item_key", "start", "island")))
            .withColumn("share", F.count("*").over(item_there) / F.col("length"))
            .where(F.col("island_length") >= F.col("run")).select("row", "position", "item", "share"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, near: bool = True) -> DataFrame:
    """Per document (doc_id, text): which benchmark items (item_id, text) it repeats, and how much of it that is.

    A document word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or
    of a whole item with fewer. Returns doc_id, n_words, n_hit, items (sorted, as strings) and
    best_share, the largest share of an item's words found in place around a match. With ``near``, near_items
    are the items of at least ``window`` words of which a stretch is there with up to a fifth of its words
    changed, and near_share is the largest share of an item's words in such stretches. Every input row
    gives one output row, repeated ids included. Null and empty texts have no words, and items
    without words match nothing.
    """
    item_words = saved(_item_words(benchmark, window))
    passes = 1 + item_words.count() // WORDS_PER_PASS
    matches = None
    documents = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    if passes > 1:
        documents = saved(documents)  # so that all passes number the rows alike
    for i in range(passes):
        part = item_words.where(F.pmod("item_key", F.lit(passes)) == i)
        terms = {run: np.unique(np.array(values, dtype=np.int64).view(np.uint64)) for run, values in
                 part.groupBy("run").agg(F.collect_set("term")).collect()}
        index = _index(documents, terms, _passages(part, window) if near else None)
        found = _matches(index, part, window).select("*", *[F.lit(None).cast(t).alias(c) for c, t in _NEAR_COLUMNS])
        if near:
            found = found.unionByName(index.select("row", F.explode("near").alias("near")).select(
                "row", F.col("near.item").alias("near_item"), F.col("near.share").alias("near_share")), allowMissingColumns=True)
        matches = found if matches is None else matches.unionByName(found)
    by_row = matches.groupBy("row").agg(
        F.size(F.collect_set("position")).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"), F.max("share").alias("best_share"),
        F.array_sort(F.collect_set("near_item")).alias("near_items"), F.max("near_share").alias("near_share"))
    near_columns = [F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
                    F.coalesce("near_share", F.lit(0.0)).alias("near_share")]
    return index.join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("best_share", F.lit(0.0)).alias("best_share"), *(near_columns if near else []))


def contamination_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Benchmark contamination of every document: words hit, items found, a digest of their ids, and near matches."""
    found = find_contamination(spark.read.parquet(os.path.join(data_root, "documents.parquet")),
                               spark.read.parquet(os.path.join(data_root, "benchmark.parquet")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "best_share",
                        F.size("near_items").cast("long").alias("n_near_items"), "near_share")
