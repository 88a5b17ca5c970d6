"""Mix sources to target weights, by Pareto order sampling.

Every source gets a target share of all words. A source with a target above its size gives whole copies
of all its documents; the fraction that is left is sampled. Sampling works on classes of documents of
about equal length, from the longest to the shortest, with a fixed number from each class. A class that
can't be cut exactly passes its missing words on to the next, so a source's words come out close to
its target. In a class, documents are ranked by random odds divided by inclusion odds, and the first are taken.
Inclusion odds grow with a document's length, so of two in one class the longer is taken more often.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlake.llm.ordering import numbered
from ledgerlake.llm.staging import broadcast_if_short, saved

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
SEED = 17
#: Lengths in one class differ by this factor at most.
CLASS_WIDTH = 1.1
#: Documents of a class that are ranked together.
RANKED_TOGETHER = 2000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add target words to sources (name, words), nulls in name allowed.

    Sources in code point order, null last, weigh ``weights``, repeating. They share the total of all
    words; none gets more than ``most`` times its own, and the excess is shared again by weight.
    """
    choices = F.array(*map(F.lit, weights))
    weighed = saved(numbered(sizes, "name").withColumn("weight", F.get(choices, F.col("number") % len(weights))))
    limit, level, capped = F.col("words") * most, 0.0, None
    while True:
        # Capped sources stay capped, as the level only rises.
        over = limit < F.col("weight") * level
        total, fixed, open_weight, n = weighed.agg(
            F.sum("words"), F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if n == capped or not open_weight:
            break
        capped, level = n, (total - fixed) / open_weight
    return weighed.select("name", "words", F.least(limit, F.col("weight") * level).cast("double").alias("target"))


def _numbers_to_take(classes: DataFrame) -> DataFrame:
    """How many documents to take from each class of a source, besides its whole copies."""
    ordered = F.sort_array(F.collect_list(F.struct("_class", "n", "class_words")), asc=False)

    def step(state: Column, c: Column) -> Column:
        wanted = state["carry"] + c["class_words"] * F.col("fraction")
        mean = c["class_words"] / c["n"]
        number = F.least(c["n"], F.greatest(F.lit(0), F.round(wanted / mean))).cast("long")
        return F.struct((wanted - number * mean).alias("carry"),
                        F.concat(state["taken"], F.array(F.struct(c["_class"].alias("_class"), number.alias("number"),
                                                                  c["n"].alias("n")))).alias("taken"))

    start = F.struct(F.lit(0.0).alias("carry"),
                     F.array().cast("array<struct<_class:int,number:bigint,n:bigint>>").alias("taken"))
    return (classes.groupBy("_source", "fraction").agg(ordered.alias("classes"))
            .withColumn("taken", F.explode(F.aggregate("classes", start, step, lambda state: state["taken"])))
            .select("_source", "taken.*"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add source_size, target and copies to documents (doc_id, source, size); these three are replaced.

    ``copies``, 0 to 3, is how often the mix takes the document; ``size`` is its number of words, and
    source_size and target are those of its source. Null is a source too. Documents of size 0 are taken as
    often as their source is copied whole. The choice depends on ids, sources and sizes alone, so
    reruns agree; rows that repeat a doc_id and size are taken or left together.
    """
    length = F.greatest("size", F.lit(1))
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + 0.5) / 2**53
    # Odds over those of the class's shortest length: what all inclusion odds of a class share doesn't change ranks.
    odds = random / (1 - random) / (length / F.pow(F.lit(CLASS_WIDTH), F.col("_class")))
    sized = (documents.withColumn("_source", F.struct(F.col("source").alias("name")))
             .withColumn("_class", F.floor(F.log(length) / F.log(F.lit(CLASS_WIDTH))).cast("int"))
             .withColumn("_rank", odds / (1 + odds)))
    slim = saved(sized.select("_source", "_class", "_rank", "size"))
    classes = slim.groupBy("_source", "_class").agg(F.count("*").alias("n"), F.sum("size").alias("class_words"))
    sizes = classes.groupBy("_source").agg(F.sum("class_words").alias("words"))
    targets = source_targets(sizes.select("_source.name", "words"), weights)
    ratio = F.when(F.col("words") > 0, F.least(F.col("target") / F.col("words"), F.lit(float(MOST_COPIES)))).otherwise(0.0)
    shares = targets.select(F.struct("name").alias("_source"), F.col("words").alias("source_words"), "target",
                            F.floor(ratio).alias("copies"), (ratio - F.floor(ratio)).alias("fraction"))
    to_take = saved(_numbers_to_take(classes.where("class_words > 0").join(shares, "_source")))

    # Ranks lie between 0 and 1, almost evenly. Slices of them keep a large class apart.
    ranked = (slim.where("size > 0").join(to_take.where("number > 0 and number < n"), ["_source", "_class"])
              .withColumn("slice", F.floor(F.col("_rank") * F.ceil(F.col("n") / RANKED_TOGETHER)))
              .select("_source", "_class", "number", "slice", "_rank"))
    before = W.partitionBy("_source", "_class").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    offsets = (ranked.groupBy("_source", "_class", "slice").agg(F.count("*").alias("in_slice"))
               .withColumn("offset", F.coalesce(F.sum("in_slice").over(before), F.lit(0))))
    last = (ranked.join(offsets, ["_source", "_class", "slice"]).where("offset < number and offset + in_slice >= number")
            .withColumn("place", F.col("offset") + F.row_number().over(
                W.partitionBy("_source", "_class", "slice").orderBy("_rank")))
            .where("place = number").select("_source", "_class", F.col("_rank").alias("last_rank")))
    limits = (to_take.where("number > 0").join(last, ["_source", "_class"], "left")
              .select("_source", "_class", F.coalesce("last_rank", F.lit(1.0)).alias("last_rank")))
    # One row per source and class, so that a large source's documents don't meet under one key.
    decisions = saved(
        classes.select("_source", "_class").join(shares, "_source").join(limits, ["_source", "_class"], "left")
        .select("_source", "_class", F.col("source_words").alias("source_size"), "target", "copies", "last_rank"))

    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("source_size", "target", "copies")]
    sampled = F.coalesce((F.col("size") > 0) & (F.col("_rank") <= F.col("last_rank")), F.lit(False))
    return (sized.select(*own, "_source", "_class", "_rank")
            .join(broadcast_if_short(decisions), ["_source", "_class"])
            .select(*own, "source_size", "target", (F.col("copies") + sampled.cast("long")).alias("copies")))


def mixture_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet"))
    sized = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken")))
