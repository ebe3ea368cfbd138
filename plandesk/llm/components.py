"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandesk.llm.frames import kept

#: So many links share a partition; fewer would leave many tiny files after every step.
LINKS = 5_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternating large-star and small-star steps hang nodes on ever smaller
    neighbours until each component is one star; the number of steps grows with
    the logarithm of the graph.  Neighbours are only ever reduced to their
    minimum, so a node may have any number of them.
    """
    edges = kept(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    # No step makes more links than there are.
    parts = edges.count() // LINKS + 1
    edges = edges.coalesce(parts)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.coalesce(parts)
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select("b", "least").union(smallest.select("a", "least"))
        edges = kept(small.toDF("a", "b").where("a <> b").coalesce(parts).distinct().coalesce(parts))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.toDF("node", "component").union(roots)
