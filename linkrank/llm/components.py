"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (``a``, ``b``); a component is its smallest node.

    Each round takes the smallest label among a node's neighbours, then the label
    of that label, so the rounds grow with the logarithm of the longest chain.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "near").alias("lower")
        )
        lower = staged(lower, "labels")
        target = lower.select(F.col("node").alias("lower"), F.col("lower").alias("lowest"))
        after = staged(lower.join(target, "lower").select("node", "component", "lowest"), "labels")
        changed = after.where("component <> lowest").limit(1).count()
        labels = after.select("node", F.col("lowest").alias("component"))
        if not changed:
            return labels
