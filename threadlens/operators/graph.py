"""Connected components over an edge table, in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import written


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow (node, root) pointers to their ends, doubling the distance covered each pass."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("_above"))
        jumped = written(parents.join(above, "root", "left").select(
            "node", F.coalesce("_above", "root").alias("root"), (F.col("_above") < F.col("root")).alias("_moved")), "roots")
        parents = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return parents


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component: (node, root).

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (undirected; rows with a
    NULL end are ignored). Each pass points every node at its smallest neighbour, follows the
    pointers to their ends, and joins each finished tree into one node of a smaller graph, so
    a chain of any length needs few passes. A node with very many neighbours is only ever
    aggregated, never gathered.
    """
    rest = edges.where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst").select("src", "dst")
    labels = None
    while True:
        both = rest.unionByName(rest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = written(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_low")).select(
            "node", F.least("node", "_low").alias("root")), "nearest")
        if nearest.isEmpty():
            break
        roots = _to_roots(nearest)
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("_onward"))
            labels = written(labels.join(onward, "root", "left").select(
                "node", F.coalesce("_onward", "root").alias("root")), "labels")
        ends = roots.select(F.col("node").alias("src"), F.col("root").alias("_src"))
        rest = rest.join(ends, "src").select(F.col("_src").alias("src"), "dst")
        rest = rest.join(ends.toDF("dst", "_dst"), "dst").select("src", F.col("_dst").alias("dst"))
        rest = written(rest.where("src <> dst").distinct(), "edges")
    if labels is None:
        return nodes.select("node", F.col("node").alias("root")).distinct()
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
