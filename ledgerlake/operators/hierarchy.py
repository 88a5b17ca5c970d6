"""Totals over hierarchies of any depth, in a number of joins that grows with the logarithm of the depth.

Every step doubles the distance that a node sees: from its parent to its grandparent, then four and eight levels
up. A node hands its total so far to the ancestor at exactly that distance, so each descendant counts once.
Rows never outnumber the nodes, however long the lines are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _saved(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # gives a local session without a checkpoint folder one of its own
    return df.checkpoint()


def _loops(parents: DataFrame) -> DataFrame:
    """Nodes (node, loop) that following ``parents`` (node, up) leads back to; ``loop`` is the smallest node of theirs."""
    jumps, before = parents, None
    while True:
        # Only nodes of loops still have someone above them after enough steps, and then they all do.
        reached = jumps.select("up").distinct().count()
        if reached in (0, before):
            break
        before = reached
        jumps = _saved(jumps.join(jumps.toDF("up", "next"), "up").select("node", F.col("next").alias("up")))
    members = jumps.select(F.col("up").alias("node")).distinct()
    state = _saved(parents.join(members, "node").select("node", "up", F.col("node").alias("loop")))
    while reached:
        ahead = state.toDF("up", "next", "other")
        state = _saved(state.join(ahead, "up").select("node", F.col("next").alias("up"), F.least("loop", "other").alias("loop"),
                                                      (F.col("other") < F.col("loop")).alias("changed")))
        reached = state.where("changed").count()
        state = state.drop("changed")
    return state.select("node", "loop")


def roll_up(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """For each row of ``nodes`` (node, parent and the measures), the sums of the measures over all other nodes below it.

    Returns node, the sums under the measures' names, in_loop (whether the line from the node leads back to it) and
    levels_to_top (steps to a node without a known parent; null if a loop prevents it). All nodes of a loop, and all
    below them, are below each other. Nodes must be distinct and not null; unknown parents count as none. Measures
    are decimals or integers; nulls count as 0.
    """
    types = {m: "decimal(28,2)" if "decimal" in nodes.schema[m].dataType.simpleString() else "bigint" for m in measures}
    nodes = _saved(nodes.select("node", "parent", *[F.coalesce(m, F.lit(0)).cast(types[m]).alias(m) for m in measures]))
    parents = _saved(nodes.select("node", F.col("parent").alias("up")).join(nodes.select(F.col("node").alias("up")), "up", "left_semi"))
    loops = _saved(_loops(parents.select("node", "up")))
    open_lines = parents.join(loops, "node", "left_anti")
    state = _saved(nodes.drop("parent").join(open_lines, "node", "left")
                   .withColumn("top", F.coalesce("up", "node")).withColumn("levels", F.col("up").isNotNull().cast("int")))
    while not state.where("up IS NOT NULL").isEmpty():
        from_below = (state.where("up IS NOT NULL").groupBy("up").agg(*[F.sum(m).alias(f"more_{m}") for m in measures])
                      .withColumnRenamed("up", "node"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next_up"), F.col("top").alias("next_top"),
                             F.col("levels").alias("next_levels"))
        state = _saved(state.join(above, "up", "left").join(from_below, "node", "left").select(
            "node", F.col("next_up").alias("up"), F.coalesce("next_top", "top").alias("top"),
            (F.col("levels") + F.coalesce("next_levels", F.lit(0))).alias("levels"),
            *[(F.col(m) + F.coalesce(f"more_{m}", F.lit(0))).cast(types[m]).alias(m) for m in measures]))
    in_loops = state.join(loops, "node")
    whole = in_loops.groupBy("loop").agg(*[F.sum(m).cast(types[m]).alias(f"all_{m}") for m in measures])
    looped = loops.join(whole, "loop").drop("loop")
    own = nodes.select("node", *[F.col(m).alias(f"own_{m}") for m in measures])
    below_loop = loops.select(F.col("node").alias("top"), F.lit(True).alias("no_top"))
    return (state.join(own, "node").join(looped.withColumn("in_loop", F.lit(True)), "node", "left").join(below_loop, "top", "left")
            .select("node", *[(F.coalesce(f"all_{m}", m) - F.col(f"own_{m}")).cast(types[m]).alias(m) for m in measures],
                    F.coalesce("in_loop", F.lit(False)).alias("in_loop"), F.when(F.col("no_top").isNull(), F.col("levels")).alias("levels_to_top")))
