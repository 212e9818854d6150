"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.storage import saved


def _toward_smallest(links: DataFrame, own: str, other: str) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy(own).agg(F.least(F.min(other), F.col(own)).alias("least"))
    return links.join(least, own).select(F.explode(F.array(own, other)).alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b``; a component is called by its smallest node.

    Each round links neighbours first to the smallest larger neighbourhood and then to the smallest lower
    neighbour, which halves long chains.  Only minima are gathered per node, so nodes with any number of
    links are fine, and each round's links are written to the shared folder.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(large, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = saved(_toward_smallest(up, "a", "b").filter("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    smallest = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
