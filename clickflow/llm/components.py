"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, scratch: str) -> DataFrame:
    """``links`` (a, b: long) to (node, component), where component is the smallest node in reach.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both are joins and minima, so a node with very
    many links is no burden for one task. Nodes without links to others are left out.
    ``scratch`` is a new folder that all executors share.
    """
    spark = links.sparkSession
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller.union(least).distinct().write.parquet(f"{scratch}/{step}")
        edges = spark.read.parquet(f"{scratch}/{step}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = now, step + 1
