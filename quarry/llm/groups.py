"""Connected groups of an undirected graph, found by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_rdd_checkpoint_dir


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b: bigint); a group's label is its smallest node.

    Each round takes the smallest label among a node's neighbours, then the label of that label,
    so long chains shrink quickly. It ends when no label changes, however many rounds that takes.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    both = (edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where("a <> b").distinct().persist())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("label")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        stepped = (lower.join(up, F.col("label") == F.col("via"))
                   .select("node", "old", F.least("label", "further").alias("label")).checkpoint())
        labels = stepped.select("node", "label")
        if stepped.where("label <> old").isEmpty():
            both.unpersist()
            return labels
