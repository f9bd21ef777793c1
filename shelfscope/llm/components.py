"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import checkpointed


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("root"))
    moved = (links.join(smallest, "node").where("other != root")
             .select(F.col("other").alias("node"), F.col("root").alias("other")))
    return moved.unionByName(smallest.withColumnRenamed("root", "other")).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(smallest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has two columns ``node`` and ``other`` of one orderable type, in
    any direction; links of a node to itself and links with a null are
    ignored. Returns ``node`` and ``root``, one row per linked node, roots
    included. Alternates two contractions that replace links by shorter ones
    until every node links straight to its root, so the number of rounds grows
    with the logarithm of the longest chain, and no node's links are gathered
    in one place.
    """
    current = checkpointed(
        links.where("node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct())
    state = None
    while True:
        measured = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if measured == state:
            break
        state = measured
        current = checkpointed(_towards_smallest(_larger_to_smallest(current)))
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return current.select("node", F.col("other").alias("root")).unionByName(roots)
