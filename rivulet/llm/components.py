"""Connected components of a table of links, without holding links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node reachable from it.

    ``links`` has bigint columns ``a`` and ``b``; direction and repeats don't matter. Returns
    ``node`` and ``component``. Every round links each node's neighbours, and the node itself, to
    the smallest of them, first for larger neighbours, then for smaller ones; the table never has
    more links than before, and ends as one star per component after a few rounds even for long
    chains. An empty table gives an empty result.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # every node with its smaller neighbours: all of them, and the node, now point to the smallest
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
