"""Document fingerprints from closed syncmers.

A text's words are hashed, and every run of four words is a k-mer. It is chosen if the smallest hash of the
three word pairs in it is the first or the last pair. Whether a run is chosen depends on its own words
alone, so texts that share a passage choose the same runs in it, wherever it stands. The chosen runs with
their positions are a text's anchors: they tell how much two texts share, and where. A fingerprint
holds the smallest hashes of the anchors, as a short text of limited size.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.ordering import numbered

#: Hashes in a fingerprint.
FINGERPRINT_HASHES = 64
#: Characters after which a long run without white space is cut.
LONGEST_WORD = 12
#: Characters of scripts that put no spaces between words (Thai to Burmese, Khmer, kana and Han); each counts as a word.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"

#: Ids in a group of neighbouring documents, at least; each group also gets a copy of the text that follows it.
GROUP_IDS = 32
#: Groups at most, as each document's id is compared with the bounds of all of them.
MOST_GROUPS = 4096


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """All chosen runs of a text, as an array of (position, hash); null and white space give an empty one.

    The position is the number of words before the run. A text with fewer than four words has one anchor, of
    all its words.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D%s]{1,%d}|[%s]" % (UNSPACED, LONGEST_WORD, UNSPACED)), F.lit(0))

    def anchor(position: Column, value: Column) -> Column:
        return F.struct(position.alias("position"), value.alias("hash"))

    def chosen(pairs: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            inner, last = F.get(pairs, i + 1), F.get(pairs, i + 2)
            return F.when((inner >= first) | (inner >= last), anchor(i, F.xxhash64(first, last)))

        return F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - 2, F.lit(0))), run)

    def of_words(hashes: Column) -> Column:
        pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
                           F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
        short = F.when(F.size(hashes) > 0, F.array(anchor(F.lit(0), F.xxhash64(hashes)))).otherwise(nothing)
        return F.when(F.size(hashes) < 4, short).otherwise(_let(pairs, chosen))

    nothing = F.array().cast("array<struct<position:int,hash:bigint>>")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.coalesce(F.array_compact(_let(hashes, of_words)), nothing)


def distinct_hashes(found: Column) -> Column:
    """The set of hashes of a text's anchors."""
    return F.array_distinct(found["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct hashes that two texts have in common, 0 to 1; two empty sets are alike."""
    return _let(F.size(F.array_intersect(a, b)), lambda common: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        common / (F.size(a) + F.size(b) - common)))


def fingerprint(hashes: Column) -> Column:
    """The smallest hashes of a set, cut to 32 bits, as hexadecimal text with eight digits for each."""
    cut = F.array_distinct(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 32)))
    smallest = F.slice(F.sort_array(cut), 1, FINGERPRINT_HASHES)
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def with_next_text(texts: DataFrame) -> DataFrame:
    """Add next_text to texts (doc_id, text): the smallest text of the next doc_id in ascending order.

    The first id follows the last; rows without an id get an empty text. Neighbouring ids form groups, and the
    first id of each group is also sent to the group before, so each text is shuffled once, and few twice.
    """
    ids = numbered(texts.select("doc_id").where("doc_id is not null").distinct(), "doc_id")
    count = ids.count()
    size = max(GROUP_IDS, math.ceil(count / MOST_GROUPS))
    groups = max(1, math.ceil(count / size))
    before = F.pmod(F.col("group") - 1, F.lit(groups))
    bounds = (ids.groupBy(F.floor(F.col("number") / size).alias("group"))
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .select(F.inline(F.array(
                  F.struct("group", F.lit(False).alias("borrowed"), "first", "last"),
                  F.struct(before.alias("group"), F.lit(True).alias("borrowed"), "first", F.col("first").alias("last"))))))

    in_group = W.partitionBy("group").orderBy("borrowed", "doc_id", "text")
    of_id = (W.partitionBy("group", "borrowed", "doc_id").orderBy("text")
             .rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    followed = (texts.join(F.broadcast(bounds), F.col("doc_id").between(F.col("first"), F.col("last")))
                .select("group", "borrowed", "doc_id", "text")
                .withColumn("next_text", F.lead("text").over(in_group))
                .withColumn("next_text", F.last("next_text").over(of_id))
                .where(~F.col("borrowed")).select("doc_id", "text", "next_text"))
    return followed.unionByName(texts.where("doc_id is null").withColumn("next_text", F.lit("")))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint documents (doc_id, text), an edited version of each, and compare.

    The edit replaces the last half of a text's characters by the first as many, or all, of the next
    document in ascending doc_id; the first follows the last. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. Null texts count as empty. Rows that repeat
    a doc_id keep a row each; as a next document, the smallest text stands for its id. Rows without an id
    have no place in the order: an empty text follows them, and they follow nothing.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    compared = (with_next_text(texts).withColumn("edited", edited)
                .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        *[anchors(F.col(c)).alias(c) for c in ("text", "edited", "next_text")])
                .select("doc_id", "n_chars", "edited_sha256",
                        *[distinct_hashes(F.col(c)).alias(c) for c in ("text", "edited", "next_text")]))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next_text")).alias("near_next"))


def fingerprint_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_next(spark.read.parquet(os.path.join(data_root, "documents.parquet")))
