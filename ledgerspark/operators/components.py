"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it can reach: (node, component).

    Each round points every node at its smallest neighbour, follows the pointer twice and
    contracts the graph, so the links left shrink fast whatever the shape of the graph.
    Both tables are written to the shared folder each round, which keeps plans short and
    lets the job survive lost executors.
    """
    links = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "links")
    labels = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")) \
            .select("node", F.least("node", "near").alias("to"))
        above = parent.select(F.col("node").alias("to"), F.col("to").alias("top"))
        parent = staged(parent.join(above, "to").select("node", "top"), "parents")
        if labels is None:
            labels = parent.select("node", F.col("top").alias("component"))
        else:
            moved = parent.select(F.col("node").alias("component"), "top")
            labels = staged(labels.join(moved, "component", "left")
                            .select("node", F.coalesce("top", "component").alias("component")), "labels")
        ends = links.join(parent.select(F.col("node").alias("a"), F.col("top").alias("x")), "a") \
            .join(parent.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
        links = staged(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
