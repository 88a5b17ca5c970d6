"""Near-duplicate documents: HyperMinHash sketches propose pairs, full shingle sets confirm them.

A sketch keeps, for each of 256 buckets of the hash space, the number of leading zeros and ten more
bits of the smallest shingle hash in it. Bands of six registers form keys; documents that share a key
are candidates. Texts with the same shingle set are one class from the start. In a small group of
candidates all are compared with each other. In a larger one, each is compared with the group's first
document and with its neighbour in a random order, which differs from band to band. That links most of a large
group at little cost. Whatever it leaves apart is then compared, in blocks, with all documents that share one of
its rarest shingles, as sets that are similar enough must.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.staging import broadcast_if_short, saved
from ledgerlake.llm.words import SPACED_WORDS, mix, shingle_hashes, text_slices, word_hashes

BUCKETS = 256
MANTISSA_BITS = 10
#: A pair with a similarity of 0.8 shares six given registers in 26% of bands, so all 42 miss it
#: about three times in a million.
BAND_SIZE = 6
BANDS = BUCKETS // BAND_SIZE
#: Groups of up to this many candidates are compared all with all.
SMALL_GROUP = 8
#: Larger groups are ordered in parts of about this many.
GROUP_PART = 32
#: Pairs compared at a time, which bounds the memory that their shingle sets take.
PAIRS_AT_ONCE = 128
#: Documents, and shingles of all of them, on each side of a block of a large group.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000

# For an empty register, the order in which the others are asked for a value.
_PROBES = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of 64-bit hashes; 0 is an empty register."""
    registers = np.zeros(BUCKETS, dtype=np.uint16)
    buckets = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    rest = shingles[first] << np.uint64(8)
    zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 56).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    registers[buckets[first]] = (zeros << np.uint64(MANTISSA_BITS)) + mantissa + np.uint64(1)
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Keys of the bands of each row of registers; empty registers borrow from others first."""
    filled = registers.copy()
    for probe in range(BUCKETS):
        rows, empty = np.nonzero(filled == 0)
        if not len(rows):
            break
        filled[rows, empty] = registers[rows, _PROBES[empty, probe]]
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(filled), axis=0)
    for k in range(BAND_SIZE):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + filled[:, k:BANDS * BAND_SIZE:BAND_SIZE].astype(np.uint64))
    return keys


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of row pairs of registers, corrected for chance collisions, and registers used.

    Registers of unrelated sets agree when zeros (one time in three) and mantissa do.
    """
    used = ((a != 0) | (b != 0)).sum(axis=1)
    same = ((a == b) & (a != 0)).sum(axis=1) / np.maximum(used, 1)
    chance = 1 / (3 << MANTISSA_BITS)
    return (same - chance) / (1 - chance), used


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        yield from shingle_hashes(*word_hashes(data, offsets, SPACED_WORDS), size)


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    """Per document: size and identity of its shingle set, registers and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                sets = list(shingle_hashes(*word_hashes(data, offsets, SPACED_WORDS), size))
                counts = np.array([len(s) for s in sets], dtype=np.int64)
                # Sum and sum of products of all hashes stand for the set.
                identity = np.array([int(mix(s).sum() ^ (s * s).sum()) for s in sets], dtype=np.uint64)
                registers = np.array([registers_of(s) for s in sets])
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)), pa.array(counts),
                     pa.array(identity.view(np.int64)), pa.array([r.tobytes() for r in registers], pa.binary()),
                     pa.ListArray.from_arrays(
                         pa.array(np.concatenate(([0], np.cumsum(counts > 0) * BANDS)), pa.int32()),
                         pa.array(band_keys(registers[some]).view(np.int64).ravel()))],
                    names=["doc_id", "n_shingles", "identity", "registers", "bands"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles bigint, identity bigint, registers binary, bands array<bigint>")


def _candidates(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of documents to compare: all of small groups, some of large ones."""
    order = F.xxhash64("doc_id", "band")
    part = (members.select("doc_id", "band").join(groups, "band")
            .withColumn("part", F.pmod(F.xxhash64("band", "doc_id"), F.ceil(F.col("n") / GROUP_PART))))
    near = W.partitionBy("band", "part").orderBy(order, "doc_id")
    others = [F.col("first"), F.lag("doc_id").over(near)]
    others += [F.when(F.col("n") <= SMALL_GROUP, F.lag("doc_id", k).over(near)) for k in range(2, SMALL_GROUP)]
    return (part.select("doc_id", F.array_compact(F.array(*others)).alias("others"))
            .select("doc_id", F.explode("others").alias("other"))
            .where(F.col("doc_id") != F.col("other"))
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches don't rule the similarity out: estimates err by five deviations at most."""

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), dtype=np.uint16).reshape(-1, BUCKETS) for x in (a, b))
        estimate, used = estimated_similarity(a, b)
        share = percent / 100
        return pd.Series(estimate >= share - 5 * np.sqrt(share * (1 - share) / np.maximum(used, 1)))

    known = sketches.select("doc_id", "registers")
    return (pairs.join(known.toDF("a", "registers_a"), "a").join(known.toDF("b", "registers_b"), "b")
            .where(may_link("registers_a", "registers_b")).select("a", "b"))


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text").join(broadcast_if_short(saved(ids.distinct())), "doc_id", "left_semi")


def _links(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), PAIRS_AT_ONCE):
                part = batch.slice(first, PAIRS_AT_ONCE)
                keep = []
                for x, y in zip(_shingle_sets(part.column("text_a"), size), _shingle_sets(part.column("text_b"), size)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    schema = pairs.schema
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(confirm, schema))


def _listed_shingles(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """One row for each document of ``ids`` and shingle of its text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own in enumerate(_shingle_sets(batch.column("text"), size)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.full(len(own), row))), pa.array(own.view(np.int64))],
                    names=["doc_id", "shingle"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return _texts_of(documents, ids).mapInArrow(listed, f"doc_id {id_type}, shingle bigint")


def _open_members(members: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """Documents (doc_id, n_shingles, component) of the large groups that links have not made one component."""
    large = groups.where(F.col("n") > SMALL_GROUP).select("band")
    placed = saved(members.join(broadcast_if_short(large), "band")
                   .join(components, F.col("doc_id") == F.col("node"), "left")
                   .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    still_open = (placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                  .where("least < most").select("band"))
    return saved(placed.join(still_open, "band").select("doc_id", "n_shingles", "component").distinct())


def _sharing_rare_shingles(placed: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups (first, doc_id, n_shingles, component) of documents that may still be linked.

    Order the shingles of every set from rare to frequent. From the first one that two sets share, each has only
    so many left (``left``), and no more can be common. That bounds the size of a partner (``most``): pages that
    differ from each other in a ninth of their shingles or more find none of their own size, however many
    pages share the rest. Documents meet under the shingles at which a partner of another component is possible.
    """
    listed = _listed_shingles(documents, placed.select("doc_id"), size)
    shared = listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    frequent_first = W.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("shingle"))
    postings = saved(listed.join(shared, "shingle").withColumn("left", F.dense_rank().over(frequent_first))
                     .join(placed, "doc_id").where(F.col("left") * 100 >= F.col("n_shingles") * percent)
                     .withColumn("most", F.expr(f"left * {100 + percent}L div {percent} - n_shingles")).drop("n", "left"))
    bounds = (postings.groupBy("shingle")
              .agg(F.min("n_shingles").alias("smallest"), F.max("most").alias("largest"),
                   F.min("component").alias("component_a"), F.max("component").alias("component_b"))
              .where("component_a < component_b and smallest <= largest").drop("component_a", "component_b"))
    possible = saved(postings.join(bounds, "shingle").where("most >= smallest and n_shingles <= largest")
                     .select("shingle", "doc_id", "n_shingles", "component"))
    firsts = (possible.groupBy("shingle").agg(F.min("doc_id").alias("first"), F.min("component").alias("component_a"),
                                              F.max("component").alias("component_b"))
              .where("component_a < component_b").select("shingle", "first"))
    return possible.join(firsts, "shingle").select("first", "doc_id", "n_shingles", "component").distinct()


def _blocks(placed: DataFrame) -> DataFrame:
    """Blocks in which the documents of a group meet those that no link connects them with yet.

    A group's largest component needs no comparison within itself: each block has a part of the others
    (``apart``) and a part of all.
    """
    size = F.struct(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), "component")

    def parts(n: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES))

    open_groups = (placed.groupBy("first", "component").agg(size.alias("size")).groupBy("first")
                   .agg(F.max("size").alias("top"), F.sum("size.n").alias("n"), F.sum("size.shingles").alias("shingles"))
                   .where(F.col("n") > F.col("top.n"))
                   .select("first", F.col("top.component").alias("top"), parts(F.col("n"), F.col("shingles")).alias("parts"),
                           parts(F.col("n") - F.col("top.n"), F.col("shingles") - F.col("top.shingles")).alias("parts_apart")))
    found = placed.join(open_groups, "first").withColumn("hash", F.xxhash64("doc_id", "first"))

    def side(rows: DataFrame, apart: bool, own: str, other: str) -> DataFrame:
        return (rows.withColumn(f"of_{own}", F.pmod("hash", own))
                .withColumn(f"of_{other}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("first", "of_parts", "of_parts_apart", F.lit(apart).alias("apart"), "doc_id", "component"))

    return side(found, False, "parts", "parts_apart").unionByName(
        side(found.where(F.col("component") != F.col("top")), True, "parts_apart", "parts"))


def common_shingles(a: list[np.ndarray], b: list[np.ndarray], columns: int = 1024) -> np.ndarray:
    """Numbers of values that each set of ``a`` shares with each set of ``b``."""
    values_a, values_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(values_a, values_b)

    def places(sets: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(shared, values)
        known = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == values)
        known = known[np.argsort(at[known], kind="stable")]
        return owner[known], at[known]

    common = np.zeros((len(a), len(b)), dtype=np.float32)
    if not len(shared):
        return common
    sides = [(len(sets), *places(sets, values)) for sets, values in ((a, values_a), (b, values_b))]
    for first in range(0, len(shared), columns):
        tables = []
        for n, owner, at in sides:
            some = slice(*np.searchsorted(at, (first, first + columns)))
            table = np.zeros((n, columns), dtype=np.float32)
            table[owner[some], at[some] - first] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    return common


def _links_in_blocks(blocks: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of different components that meet in a block."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own in enumerate(_shingle_sets(batch.column("text"), size)):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, 1), pa.array([own.tobytes()], pa.binary())],
                                                 names=["doc_id", "shingles"])

    id_type = documents.schema["doc_id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        apart = block.column("apart").to_numpy()
        sides = [block.filter(pa.array(chosen)) for chosen in (apart, ~apart)]
        ids = [side.column("doc_id").to_numpy() for side in sides]
        component = [side.column("component").to_numpy() for side in sides]
        sets = [[np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in side.column("shingles")] for side in sides]
        if not (sets[0] and sets[1]):
            return block.select(["doc_id", "component"]).rename_columns(["a", "b"]).slice(0, 0)
        common = common_shingles(*sets)
        n = [np.array([len(s) for s in own], dtype=np.float64) for own in sets]
        linked = (common > 0) & (100 * common.astype(np.float64) >= percent * (n[0][:, None] + n[1][None, :] - common))
        x, y = np.nonzero(linked & (component[0][:, None] != component[1][None, :]))
        return pa.table({"a": ids[0][x], "b": ids[1][y]})

    sets = (_texts_of(documents, blocks.select("doc_id"))
            .mapInArrow(shingle, f"doc_id {id_type}, shingles binary"))
    return (blocks.join(sets, "doc_id").groupBy("first", "of_parts", "of_parts_apart")
            .applyInArrow(compare, f"a {id_type}, b {id_type}"))


def find_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of word shingles have at least ``percent`` in common.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, the own one included) and kept (whether that is the own one). Null texts and texts without
    words have no shingles and link with nothing; a text with fewer words than a shingle has its whole
    sequence as its only one. Rows that repeat a doc_id are each grouped by their own text. A row without an id
    can't stand for a group: it joins the group of an equal text that has one, or else has no component and is kept.
    """
    sketches = saved(_sketches(documents, shingle_words))
    # Equal sets are one class, represented by its smallest document; empty sets stay alone.
    classes = (sketches.where("n_shingles > 0").groupBy("n_shingles", "identity")
               .agg(F.min("doc_id").alias("representative")))
    represented = saved(sketches.select("doc_id", "n_shingles", "identity")
                        .join(classes, ["n_shingles", "identity"], "left")
                        .select("doc_id", "n_shingles", F.coalesce("representative", "doc_id").alias("representative")))
    representatives = sketches.join(represented.where("doc_id = representative").select("doc_id").distinct(),
                                    "doc_id", "left_semi")

    members = representatives.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    groups = saved(members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1"))
    pairs = saved(_plausible(_candidates(members, groups), sketches, percent))
    components = connected_components(_links(pairs, documents, shingle_words, percent))
    candidates = saved(_sharing_rare_shingles(_open_members(members, groups, components), documents, shingle_words, percent))
    missed = saved(_links_in_blocks(saved(_blocks(candidates)), documents, shingle_words, percent))
    if not missed.isEmpty():
        components = connected_components(components.toDF("a", "b").unionByName(missed))
    component = F.coalesce("component", "representative")
    return (represented.join(components, F.col("representative") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def near_duplicate_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words and a similarity of 0.8."""
    return find_near_duplicates(spark.read.parquet(os.path.join(data_root, "documents.parquet")), shingle_words=4)
