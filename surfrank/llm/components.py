"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with its component's smallest node.

    Each round gives a node the smallest label among its neighbours and then
    follows that label one step further, so long chains shorten by doubling.
    Rounds go on until no label changes.  Returns ``node``, ``component``.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("n"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, F.col("node") == F.col("n")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        lower = cut_lineage(lower)
        roots = lower.select(F.col("node").alias("root"), F.col("component").alias("further"))
        jumped = lower.join(roots, F.col("component") == F.col("root")).select("node", "old", F.col("further").alias("component"))
        jumped = cut_lineage(jumped)
        changed = jumped.filter(F.col("component") < F.col("old")).limit(1).count()
        labels = jumped.select("node", "component")
        if not changed:
            return labels
