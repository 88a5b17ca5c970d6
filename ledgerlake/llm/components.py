"""Connected components of a graph of links, by alternating star contractions.

Each step replaces a node's links by links to the smallest node it knows. Only minima are gathered
per node, so a node with very many links needs no list of them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (node, other) with the smallest node among itself and its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return links.join(smallest.select("node", F.least("node", "smallest").alias("smallest")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links (a, b): each node with the smallest node it can reach.

    Returns node, component. Nodes that are the smallest of their component don't appear, nor do
    nodes without a link to another node; repeated links and links of a node to itself are ignored.
    """
    # Each link runs from the larger node to the smaller.
    stars = saved(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outer = (_to_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        inner = _to_smallest(outer)
        stars = saved(inner.select("node", F.col("smallest").alias("other"))
                      .unionByName(inner.where(F.col("other") != F.col("smallest"))
                                   .select(F.col("other").alias("node"), F.col("smallest").alias("other"))).distinct())
        before, state = state, stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("component"))
