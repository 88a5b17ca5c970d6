"""Ranked lexical search with bit-sliced document signatures.

Each document's terms are hashed into a Bloom signature. The signatures of a block of documents are stored by
slices: one bitmap over its documents for each signature bit. For a query term, the bitmaps of its
bits are intersected; what is left covers every document with the term, and a few more. So the terms'
weights summed over these bitmaps are upper bounds of the documents' scores. Texts are read again and scored
exactly only where the bound reaches the score that the best documents are known to have.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.staging import saved
from ledgerlake.llm.words import ALPHANUMERIC_WORDS, mix, text_slices, word_hashes
from ledgerlake.session import new_run_dir

BEST = 50
#: Query words, repeats within an item aside, that one search over the index handles; more take more searches.
WORDS_PER_PASS = 100_000
#: Pairs of a document and an item that may be broadcast, some 32 MB; more are joined by a shuffle.
MOST_BROADCAST_PAIRS = 4_000_000
#: A block holds at most so many documents of about the same number of terms.
BLOCK_DOCUMENTS = 1024
#: Signature bits per entry, slices per entry, and the longest signature.
BITS, HASHES, MOST_BITS = 12, 4, 1 << 22

#: A term with n occurrences has one entry for each of these that n reaches, so that bitmaps also bound n.
_LEVELS = np.array([1, 2, 3, 5, 9, 17, 33, 65, 129, 257])
_SEEDS = mix(np.arange(1, len(_LEVELS) * HASHES + 1, dtype=np.uint64)).reshape(len(_LEVELS), HASHES)

_INDEX = ("documents array<bigint>, lengths array<bigint>, width bigint, slices binary, "
          "terms array<bigint>, frequencies array<bigint>")


def _occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per row; and each row's distinct terms: row, term and number of occurrences."""
    words, bounds = word_hashes(data, offsets, ALPHANUMERIC_WORDS)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, rows))
    rows, words = rows[order], words[order]
    first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])))[:len(rows)])
    return np.diff(bounds), rows[first], words[first], np.diff(np.append(first, len(rows)))


def _places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices that hold an entry of each term: one row per hash."""
    return mix(terms[None, :] ^ _SEEDS[level][:, None]) % np.uint64(width)


def _block(keys: np.ndarray, lengths: np.ndarray, width: int, owners: np.ndarray, terms: np.ndarray,
           counts: np.ndarray) -> dict:
    """One block of the index; ``owners`` are places in ``keys``."""
    bits = np.zeros((width, -(-len(keys) // 8) * 8), bool)
    for level, least in enumerate(_LEVELS):
        reached = counts >= least
        for places in _places(terms[reached], level, width):
            bits[places, owners[reached]] = True
    distinct, frequencies = np.unique(terms, return_counts=True)
    return {"documents": keys, "lengths": lengths, "width": width, "slices": np.packbits(bits, axis=1).tobytes(),
            "terms": distinct.view(np.int64), "frequencies": frequencies}


def _blocks(keys: np.ndarray, lengths: np.ndarray, owners: np.ndarray, terms: np.ndarray,
            counts: np.ndarray) -> Iterator[dict]:
    """Blocks of documents whose number of entries has the same power of two, so that one width suits them."""
    entries = np.bincount(owners, np.searchsorted(_LEVELS, counts, side="right"), minlength=len(keys))
    powers = np.ceil(np.log2(np.maximum(entries, 1))).astype(int)
    for power in np.unique(powers[lengths > 0]):
        members = np.flatnonzero((powers == power) & (lengths > 0))
        place = np.full(len(keys), -1)
        place[members] = np.arange(len(members))
        own = place[owners] >= 0
        yield _block(keys[members], lengths[members], min(BITS << int(power), MOST_BITS), place[owners[own]],
                     terms[own], counts[own])


def _keyed(documents: DataFrame) -> DataFrame:
    # Rows with equal keys have the same text, or are scored once too often.
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def write_index(documents: DataFrame, folder: str) -> DataFrame:
    """Write the signatures of documents (doc_id, text) to a new folder and return them, one row per block.

    Documents without a term aren't in the index.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            parts = [np.concatenate(column) for column in zip(*held)]
            return pa.RecordBatch.from_pylist(list(_blocks(*parts)), schema=schema)

        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in text_slices(batch.column("text")):
                lengths, rows, terms, counts = _occurrences(data, offsets)
                for start in range(0, len(lengths), BLOCK_DOCUMENTS):
                    end = min(start + BLOCK_DOCUMENTS, len(lengths))
                    if n + end - start > BLOCK_DOCUMENTS:
                        yield flush()
                        held, n = [], 0
                    own = slice(*np.searchsorted(rows, [start, end]))
                    held.append((keys[first + start:first + end], lengths[start:end], rows[own] - start + n, terms[own], counts[own]))
                    n += end - start
        if held:
            yield flush()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("documents", longs), ("lengths", longs), ("width", pa.int64()), ("slices", pa.binary()),
                        ("terms", longs), ("frequencies", longs)])
    _keyed(documents).select("key", "text").mapInArrow(scan, _INDEX).write.parquet(folder)
    return documents.sparkSession.read.schema(_INDEX).parquet(folder)


def _stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks of the index as numpy arrays."""
    for batch in batches:
        for i in range(len(batch)):
            block = {name: batch.column(name)[i].values.to_numpy() for name in ("documents", "lengths", "terms")}
            yield block | {"width": batch.column("width")[i].as_py(),
                           "slices": np.frombuffer(batch.column("slices")[i].as_buffer(), np.uint8)}


@dataclass
class Queries:
    """Query items as lists of places in one vocabulary of terms, with what their scores depend on."""

    vocabulary: np.ndarray
    items: list[np.ndarray]
    weights: np.ndarray
    n_documents: int
    n_words: int

    def saturation(self, lengths: np.ndarray) -> np.ndarray:
        """How slowly occurrences count in documents of so many words."""
        return 50 + 50 * lengths * self.n_documents // self.n_words

    def bounds(self, block: dict) -> np.ndarray:
        """Upper bounds of the scores of a block's documents (columns) for each item."""
        lengths, terms = block["lengths"], block["terms"].view(np.uint64)
        slices = block["slices"].reshape(block["width"], -1)
        at = np.minimum(np.searchsorted(terms, self.vocabulary), len(terms) - 1)
        present = np.flatnonzero(terms[at] == self.vocabulary)
        saturation = self.saturation(lengths)
        most = np.append(_LEVELS[1:] - 1, np.iinfo(np.int32).max)[:, None]
        value = (1_000_000_000 * most) // (1000 * most + 20 * saturation)
        gain = np.diff(value, axis=0, prepend=0).astype(float)
        parts = np.zeros((len(present) + 1, len(lengths)))
        for level in range(len(_LEVELS)):
            found = np.bitwise_and.reduce(slices[_places(self.vocabulary[present], level, block["width"])], axis=0)
            some = np.flatnonzero(found.any(axis=1))
            parts[some] += np.unpackbits(found[some], axis=1, count=len(lengths)) * gain[level]
        parts[:-1] *= self.weights[present][:, None]
        place = np.full(len(self.vocabulary), len(present))  # the last row is that of absent terms
        place[present] = np.arange(len(present))
        sums = np.zeros((len(self.items), len(lengths)))
        for total, terms in zip(sums, self.items):
            own = place[terms]
            parts[own[own < len(present)]].sum(axis=0, out=total)
        return sums

    def scores(self, length: int, terms: np.ndarray, counts: np.ndarray, items: list[int]) -> list[int]:
        """Exact scores of one document, given its sorted terms and their occurrences, for some of the items."""
        at = np.minimum(np.searchsorted(terms, self.vocabulary), len(terms) - 1)
        counts = np.where(terms[at] == self.vocabulary, counts[at], 0)
        parts = self.weights * ((1_000_000_000 * counts) // (1000 * counts + 20 * self.saturation(length)))
        return [int(parts[self.items[item]].sum()) for item in items]


def _item_terms(items: DataFrame) -> DataFrame:
    """Items (item_id, text) with a number and their distinct terms; those without terms are left out."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                _, rows, terms, _ = _occurrences(data, offsets)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").slice(first, len(offsets) - 1),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms.view(np.int64)))],
                    names=["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return saved(items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, terms array<bigint>")
                 .where(F.size("terms") > 0).withColumn("number", F.monotonically_increasing_id()))


def _frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of a sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            terms = batch.column("terms").flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[at] == terms
            np.add.at(total, at[known], batch.column("frequencies").flatten().to_numpy()[known])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

    found = (index.select("terms", "frequencies").mapInArrow(count, "place bigint, n bigint")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(len(vocabulary), np.int64)
    total[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return total


def _most_promising(index: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The documents with the highest bounds for each item: item, key."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(queries.items), 0))
        keys = np.zeros(top.shape, np.int64)
        for block in _stored_blocks(batches):
            top = np.hstack((top, queries.bounds(block)))
            keys = np.hstack((keys, np.broadcast_to(block["documents"], (len(top), len(block["documents"])))))
            if top.shape[1] > best:
                chosen = np.argpartition(-top, best - 1, axis=1)[:, :best]
                top, keys = np.take_along_axis(top, chosen, axis=1), np.take_along_axis(keys, chosen, axis=1)
        item, place = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(keys[item, place]), pa.array(top[item, place])],
                                         names=["item", "key", "bound"])

    highest = W.partitionBy("item").orderBy(F.desc("bound"), "key")
    return (index.mapInArrow(scan, "item bigint, key bigint, bound double")
            .withColumn("place", F.row_number().over(highest)).where(F.col("place") <= best)
            .groupBy("key").agg(F.collect_set("item").alias("items")))


def _not_excluded(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """All documents whose bound reaches ``least`` for some items: key, items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _stored_blocks(batches):
            place, item = np.nonzero((queries.bounds(block) >= least[:, None]).T)
            documents, first = np.unique(place, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["documents"][documents]),
                 pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), pa.array(item))],
                names=["key", "items"])

    # Equal texts have equal signatures, so repeated rows name the same items.
    return index.mapInArrow(scan, "key bigint, items array<bigint>").dropDuplicates(["key"])


def _scored(documents: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above 0 of the candidates: item, doc_id, score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("items")
            for first, data, offsets in text_slices(batch.column("text")):
                lengths, rows, terms, counts = _occurrences(data, offsets)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                places, items, scores = [], [], []
                for row in range(len(lengths)):
                    own = slice(bounds[row], bounds[row + 1])
                    numbers = wanted[first + row].as_py()
                    items += numbers
                    scores += queries.scores(lengths[row], terms[own], counts[own], numbers)
                    places += [first + row] * len(numbers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.int64()), batch.column("doc_id").take(pa.array(places, pa.int64())),
                     pa.array(scores, pa.int64())], names=["item", "doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    candidates = saved(candidates)
    pairs = candidates.agg(F.sum(F.size("items"))).first()[0] or 0
    few = F.broadcast(candidates) if pairs <= MOST_BROADCAST_PAIRS else candidates
    return (_keyed(documents).join(few, "key").select("doc_id", "text", "items")
            .mapInArrow(score, f"item bigint, doc_id {kind}, score bigint").where("score > 0"))


def _ranked(scored: DataFrame, best: int) -> DataFrame:
    order = W.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(index: DataFrame, documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item (item_id, text): item_id, rank from 1, doc_id and score.

    ``index`` is what ``write_index`` made of the same documents. A term's weight falls with the
    number of documents that hold it; its occurrences count less the more there are and the longer the
    document is. Equal scores rank by doc_id, null last. Items that repeat are searched for as often;
    items and documents without terms, nulls included, give no rows.
    """
    found = None
    terms = _item_terms(items)
    n_documents, n_words = index.select(F.size("documents").alias("n"), F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("words")).agg(F.sum("n"), F.sum("words")).first()
    passes = 1 + (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // WORDS_PER_PASS
    for i in range(passes):
        part = terms.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == i).toArrow()
        if not len(part) or not n_documents:
            continue
        lists = [np.array(own.values, np.int64).view(np.uint64) for own in part.column("terms")]
        vocabulary = np.unique(np.concatenate(lists))
        holding = _frequencies(index, vocabulary)
        weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
        queries = Queries(vocabulary, [np.searchsorted(vocabulary, own) for own in lists], weights, n_documents, n_words)
        first = _ranked(_scored(documents, _most_promising(index, queries, best), queries), best)
        least = np.ones(len(lists))
        for item, score in first.where(F.col("rank") == best).select("item", "score").collect():
            least[item] = score
        numbers = documents.sparkSession.createDataFrame(
            pa.table([pa.array(range(len(lists)), pa.int64()), part.column("item_id")], names=["item", "item_id"]))
        ranked = _ranked(_scored(documents, _not_excluded(index, queries, least), queries), best)
        ranked = ranked.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = items.join(documents.select("doc_id"), F.lit(False)).select(
            "item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return found


def search_report(spark: SparkSession, data_root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet"))
    items = spark.read.parquet(os.path.join(data_root, "benchmark.parquet"))
    return search(write_index(documents, new_run_dir(spark, "lexical_index")), documents, items)


LEXICAL_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM documents),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_words FROM lengths),
queries AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
weights AS (
  SELECT term, floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM occurrences, totals GROUP BY term, n_documents),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_documents) // n_words))))::BIGINT AS score
  FROM queries JOIN weights USING (term) JOIN occurrences USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50"""
