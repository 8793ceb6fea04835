"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import stored


def _contract(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on the smallest node around them; edges go from larger to smaller nodes.

    ``both_ways`` looks at all neighbours of a node and moves the larger ones, otherwise only the
    smaller ones are looked at and moved.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if both_ways:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = around.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = around.join(least, "node")
    if both_ways:
        found = moved.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        found = moved.select(F.col("near").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return found.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its
    smallest node.

    Each round stores its edges in the checkpoint folder. The rounds end when nothing moves, which
    takes about the logarithm of the longest path. A node with very many neighbours is combined
    before the shuffle and its join can be split.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = stored(_contract(_contract(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return ends.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
