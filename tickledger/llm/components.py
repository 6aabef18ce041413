"""Connected components of a graph that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of the edges (a, b); root is the component's smallest node.

    Each round takes the smallest root among neighbours and then that root's own
    root, so long chains shrink fast. Rounds are checkpointed to the shared folder.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        hop = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = hop.join(onward, "root").select("node", "old", F.least("root", "next").alias("root")).checkpoint()
        roots = new.select("node", "root")
        if new.where(F.col("root") < F.col("old")).isEmpty():
            return roots
