"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the session, the documents that its predecessor kept and the folder of the input tables,
and returns a DataFrame. ``run`` writes every stage's result to the shared folder as Parquet and
reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.contamination import find_contamination
from ledgerlake.llm.language_id import UNDETERMINED, identify_language, train_language_model
from ledgerlake.llm.mixture import mix_sources, word_count
from ledgerlake.llm.near_duplicates import find_near_duplicates
from ledgerlake.llm.staging import broadcast_if_short, hold_few_texts, saved, settings_restored
from ledgerlake.llm.token_files import encode_documents
from ledgerlake.session import new_run_dir

#: Column with the number of a document's row, within a stage.
ROW = "_document_row"
#: Columns that the stages read or change.
USED = ("doc_id", "text", "lang", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """Rename all columns that no stage uses, so that an operator's own columns can't take their place."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in USED})


def _brought_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(f"`{c}`" if c in USED else f"`_own_{c}`").alias(c) for c in columns])


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and name the language of those that lack one.

    If no document is labelled, there is nothing to learn languages from, and they stay null.
    """
    hold_few_texts(spark)
    identified = identify_language(_set_aside(docs), train_language_model(docs))
    known = F.col("lang_pred") != UNDETERMINED
    kept = (identified.where(known | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))))
    return _brought_back(kept, docs.columns)


def _numbered_rows(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, as ids may be null, repeat or stand for several texts.

    They are saved, so that every later reading finds the same numbers.
    """
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _texts_by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_short(saved(dropped)), ROW, "left_anti").drop(ROW)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of each repeated row."""
    hold_few_texts(spark)
    rows = _numbered_rows(docs)
    found = find_near_duplicates(_texts_by_row(rows)).withColumnRenamed("doc_id", ROW)
    # Texts without words are near duplicates of nothing; they repeat if id and text are the same.
    wordless = F.col("n_shingles") == 0
    members = saved(found.join(rows.select(ROW, "doc_id", F.xxhash64("text").alias("text_hash")), ROW).select(
        ROW, "doc_id", F.when(~wordless, F.col("component_id")).alias("component"),
        F.when(wordless, F.struct("doc_id", "text_hash")).alias("alone")))
    kept = (members.groupBy("component", "alone")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW)).alias("first")).select(f"first.{ROW}"))
    return _without(rows, members.select(ROW).join(kept, ROW, "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, or ten or more consecutive words of it, also with a few words changed."""
    hold_few_texts(spark)
    rows = _numbered_rows(docs)
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    found = find_contamination(_texts_by_row(rows), benchmark)
    return _without(rows, found.where((F.col("n_hit") > 0) | (F.size("near_items") > 0)).select(F.col("doc_id").alias(ROW)))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents so that each source has its target share of the words."""
    hold_few_texts(spark)
    mixed = mix_sources(_set_aside(docs).withColumn("size", word_count(F.col("text"))))
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return _brought_back(repeated, docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in random order, which sets repeats of a document apart, and return where each document lies."""
    hold_few_texts(spark)
    return encode_documents(spark, docs, order=F.xxhash64(F.monotonically_increasing_id()))


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_to_target_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the result of the last."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = new_run_dir(spark, "corpus_pipeline")
    with settings_restored(spark):
        for name, stage in STAGES:
            path = os.path.join(folder, name)
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs
