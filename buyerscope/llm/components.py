"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.scratch import Scratch


def connected_components(links: DataFrame, store: Scratch) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    ``links`` has integer columns a and b. Each round every node takes the smallest
    label among its neighbours, and then that label's own label, so paths shrink by
    half. A node with very many neighbours costs one row for each task.
    """
    ways = store(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    labels = store(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
    while True:
        near = ways.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        lower = store(lower)
        further = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = store(lower.join(further, "component").select("node", F.col("further").alias("component"), "before"))
        labels = jumped.select("node", "component")
        store.drop(lower)
        if jumped.where("component <> before").isEmpty():
            store.drop(ways)
            return labels
