"""Connected components of an edge table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.staging import stage


def _hang(edges: DataFrame, whole: bool) -> DataFrame:
    """Hang each node's neighbours under the smallest node beside it.

    With ``whole`` all neighbours are looked at and the larger ones moved;
    without, only smaller neighbours and the node itself.
    """
    seen = edges.union(edges.select("parent", "node")).toDF("node", "near") if whole else edges.toDF("node", "near")
    least = seen.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = seen.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("parent"), F.col("node").alias("from"))
    moved = moved.where(F.col("node") > F.col("from")).drop("from") if whole else moved.drop("from").union(least.toDF("node", "parent"))
    return moved.where("node > parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, parent`` with the smallest node of its component for every other node.

    ``edges`` has two integer columns.  Two kinds of step alternate until nothing
    moves: all neighbours of a node, then only smaller ones, are hung under the
    smallest node in sight.  The number of steps grows with the logarithm of the
    nodes, and no task holds a component.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("node > parent").distinct()
    state, pairs = None, stage(pairs, "links")
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.hash("node", "parent").cast("long")), F.sum(F.xxhash64("parent", "node") % 1_000_003)).first()
        if seen == state:
            return pairs
        state, pairs = seen, stage(_hang(_hang(pairs, True), False), "links")
