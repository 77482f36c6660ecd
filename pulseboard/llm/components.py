"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each node from rows (a, b) of long ids.

    Returns (node, component) with the smallest id of the component, for nodes
    that have a link.  Every round links each node's larger neighbours to its
    smallest one, then each node and its smaller neighbours to the smallest of
    them (large-star and small-star); the number of rounds grows with the
    logarithm of a component's width.  Only minima are aggregated, so a node
    with very many neighbours is not gathered anywhere.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Every edge now points from the larger node to a smaller one.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = staged(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        state = now
