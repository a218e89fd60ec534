"""Connected components of a graph of any size, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.workspace import cut_lineage


def spanning_pairs(edges: DataFrame) -> DataFrame:
    """At most one pair ``a, b`` per node ``a``, with a smaller ``b``, that connect the same nodes as ``edges``.

    In each round a node keeps its smallest neighbour and hands that on to its other smaller ones. Many nodes that
    share several neighbours then name the same few pairs. It ends when no node has two smaller neighbours.
    """
    pairs = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    own = Window.partitionBy("a")
    while not pairs.groupBy("a").count().where("count > 1").isEmpty():
        near = pairs.withColumn("least", F.min("b").over(own))
        kept = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        pairs = cut_lineage(near.select(F.explode(F.array_distinct(F.array("a", kept))).alias("a"), F.col("least").alias("b")).distinct())
    return pairs


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b``: the smallest node that it is linked to by any path.

    In each round a node takes the smallest component among its neighbours, and then that component's own.
    The second step doubles the distance covered, so long chains need few rounds. It ends when nothing changes.
    """
    edges = spanning_pairs(edges)
    both = cut_lineage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        own = labels.select(F.col("node").alias("root"), F.col("component").alias("of_root"))
        new = cut_lineage(nearer.join(own, F.col("component") == F.col("root")).select("node", F.least("component", "of_root").alias("component"), "old"))
        labels = new.select("node", "component")
        if new.filter("component != old").isEmpty():
            return labels
