"""Remove lines that repeat across many sites: licences, menus, notices.

The spread of a line is the number of distinct sites that have it. A HyperLogLog sketch per line, merged
by aggregation, estimates it. Lines whose estimate lies near the threshold are counted exactly, so the
decision never rests on a sketch's error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import broadcast_if_short, saved

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: Relative standard deviation of a sketch; estimates within four of these of the threshold are checked.
SKETCH_ERROR = 0.1


def _bare(line):
    """A line without outer white space."""
    return F.trim(line, F.lit(" \t\r\x0b\x0c"))


def _line_key(line):
    return F.xxhash64(_bare(line))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines (line, site) found on at least ``min_sites`` distinct sites; a null site doesn't count.

    The few lines that may be widespread go to where the others lie, so a very common line is never gathered in one task.
    """
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
    margin = 4 * SKETCH_ERROR * min_sites
    possible = saved(spread.where(F.col("sites") >= min_sites - margin))
    clear = possible.where(F.col("sites") > min_sites + margin).select("line")
    near = possible.where(F.col("sites") <= min_sites + margin).select("line")
    counted = (lines.join(broadcast_if_short(near), "line", "left_semi").where(F.col("site").isNotNull()).distinct()
               .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites).select("line"))
    return saved(clear.unionByName(counted))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Drop widespread lines from documents (doc_id, text, source as the site).

    Returns doc_id, text, n_lines and n_removed for every row. Lines are compared without outer white
    space; blank lines stay, as they only set paragraphs apart. Null texts stay null and have no lines; a text of
    boilerplate alone becomes empty. Rows without an id are cleaned too. Copies of a whole document on many sites
    spread its lines too, so remove duplicate documents first to keep one.
    """
    lines = F.split("text", "\n")
    keys = F.transform(F.filter(lines, lambda line: _bare(line) != ""), _line_key)
    placed = documents.select("doc_id", F.col("source").alias("site"), F.explode(keys).alias("line"))
    widespread = widespread_lines(placed.select("line", "site"), min_sites)
    own = (placed.select("doc_id", "line").join(broadcast_if_short(widespread), "line", "left_semi")
           .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", _line_key(line)))
    # Rows without an id share one set of lines to drop, which is right for each of them: all its lines are widespread.
    own = own.withColumnRenamed("doc_id", "own_id")
    return (documents.select("doc_id", "text").join(own, F.col("doc_id").eqNullSafe(F.col("own_id")), "left")
            .withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
            .select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed")))


def boilerplate_report(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_boilerplate(spark.read.parquet(os.path.join(data_root, "documents.parquet")))
