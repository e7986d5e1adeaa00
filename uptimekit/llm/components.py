"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b): (node, component).

    Every node first joins its smallest neighbour, its head. Links inside one
    head's group are then settled and dropped, so the later passes see few
    links even where thousands of nodes are densely linked.
    """
    links = reliable_checkpoint(links.select("a", "b").distinct())
    both = links.union(links.select("b", "a"))
    heads = reliable_checkpoint(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("head"))
    )
    for end in ("a", "b"):
        links = links.join(heads.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("head", f"head_{end}")
    between = links.where("head_a != head_b").select(F.col("head_a").alias("a"), F.col("head_b").alias("b"))
    settled = _spread_labels(between).withColumnRenamed("node", "head")
    return heads.join(settled, "head", "left").select("node", F.coalesce("component", "head").alias("component"))


def _spread_labels(links: DataFrame) -> DataFrame:
    """Components by passing the smallest label along links until none changes.

    Every pass takes the smallest label among a node's neighbours and then the
    label of that label, which halves the distance left, so long chains need
    few passes. Neighbours are reduced before the shuffle, so a node with very
    many links costs no more than others.
    """
    both = reliable_checkpoint(links.union(links.select("b", "a")).distinct())
    labels = reliable_checkpoint(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = reliable_checkpoint(
            stepped.join(target, "next").select("node", "old", F.least("next", "beyond").alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
