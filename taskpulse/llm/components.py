"""Connected components of a table of links, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of ``links (a, b)``; a component is named by its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the rounds grow with the logarithm of the longest
    chain.  Labels are stored after every round.
    """
    ends = links.where("a != b").select("a", "b")
    both = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        hop = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("hop"))
        jump = labels.select(F.col("node").alias("hop"), F.col("label").alias("far"))
        moved = stored(hop.join(jump, "hop").select("node", "old", F.least("hop", "far").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component")
