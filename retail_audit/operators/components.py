"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit.session import materialize


def component_roots(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """(node, root) for every node of `edges` (a, b) but the roots; a root is its component's smallest node.

    Each round hangs a node's larger neighbours on its smallest neighbour, then
    its smaller ones as well.  The trees flatten to stars in a number of rounds
    that grows with the logarithm of the graph.  Minima are combined before the
    shuffle, and the joins have one row per node on one side, so that a hub's
    edges can be split.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), spark, "stars")
    before = None
    while True:
        both = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).union(stars.select("root", "node"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v").distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(least, "u").filter("v > m").select(F.col("v").alias("node"), F.col("m").alias("root"))
        stars = materialize(moved.union(least.select("u", "m")).distinct(), spark, "stars")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root").cast("long"))).first()
        if state == before:
            return stars
        before = state
