"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.sources.workspace import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b).

    Returns (node, component) for all nodes but those that are their component's
    smallest.  Rounds of star contractions, as in Kiveris et al. (2014), hook
    every neighbour to the smallest one nearby until all links point to a
    component's smallest node.  Links with a null end or equal ends don't count.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
