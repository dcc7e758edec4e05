"""Connected components of a large graph by repeated label exchange between written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b), where component is the smallest node reachable.

    Each round gives every node the smallest label among itself and its
    neighbours, then the label of that label, so long chains shrink quickly.
    Labels stay in written tables; only the count of changes reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = written(both, "edges")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        # A label is itself a node, so its own label is at least as small.
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        after = lower.join(jump, "label", "left").select("node", F.least("label", F.coalesce("further", "label")).alias("component"), "before")
        after = written(after, "labels")
        labels = after.select("node", "component")
        if after.where(F.col("component") != F.col("before")).isEmpty():
            return labels
