"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a, b): node, component.

    Alternates two kinds of rounds until the links no longer change.  In a
    large-star round every node links its larger neighbours to the smallest
    node around it; in a small-star round its smaller ones.  The number of
    links never grows and the rounds are about the logarithm of the longest
    path.  A node's neighbours are reduced to their minimum before the join,
    so no task holds the neighbourhood of a hub.
    """
    edges = reliable_checkpoint(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            joined.select("a", F.col("low").alias("b"))
        )
        after = reliable_checkpoint(small.filter("a <> b").distinct())
        counts = [
            tuple(x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
            for x in (edges, after)
        ]
        edges = after
        if counts[0] == counts[1]:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
