"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotune.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Large-star and small-star rounds: each round hangs a node's neighbours under
    the smallest node next to it, until every node hangs under its component's
    smallest. Rounds grow with the logarithm of a component's diameter. The
    smallest neighbours are stored before they are joined back, so that Spark can
    split the join where a node has very many neighbours.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select("a").union(edges.select("b")).distinct()
    edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
        large = (both.join(least, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter(F.col("a") != F.col("b")).distinct().checkpoint())
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        edges = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b")))
                 .filter(F.col("a") != F.col("b")).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges.select(F.col("a").alias("node"), "b"), nodes["a"] == F.col("node"), "left").select(
        nodes["a"].alias("node"), F.coalesce("b", nodes["a"]).alias("component"))
