"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest member of its neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
    return both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("_m"))
    moved = edges.join(lowest.hint("merge"), "u").where("v > _m").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("_m").alias("v"))).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that a link joins to a smaller one.

    ``links`` has the ids ``a`` and ``b`` in its columns. Alternating large and
    small stars shrink every component to links from its nodes to its smallest
    id in a logarithmic number of rounds, whatever its diameter, and the loop
    ends only when a round changes nothing. Every step is a grouped minimum
    joined back to its rows by sorting, so neither a task nor the driver holds the
    neighbours of a hub or a table of nodes in memory. Each round is
    checkpointed. Nodes that are absent from the result are the smallest of
    their component.
    """
    edges = checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        size, content = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        ).first()
        if (size, content) == before or size == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = (size, content)
        edges = checkpoint(_small_star(_large_star(edges)))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each row of ``nodes``."""
    labels = component_labels(links)
    return nodes.select("node").join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
