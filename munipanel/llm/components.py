"""Connected components of a link table, found with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by one of its nodes.

    Each round points every node to the smallest of itself and its neighbours and
    keeps the links between different targets, so the graph shrinks until none
    is left. Stars, as near-duplicate groups give them, take two rounds.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not rounds or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("parent")),
            "parents",
        )
        rounds.append(parents)
        of_a, of_b = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"p{x}")) for x in "ab")
        edges = stored(
            edges.join(of_a, "a").join(of_b, "b").filter("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(),
            "links",
        )
    labels = rounds.pop().withColumnRenamed("parent", "component")
    for parents in reversed(rounds):
        later = labels.select(F.col("node").alias("parent"), "component")
        labels = parents.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return labels
