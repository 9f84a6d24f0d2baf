"""Connected components of a table of links, found in the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.sources.workdir import stored


def _nearest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the least of it and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the least node it is connected to: node, component.

    Each round ties every node to the least node near it, first among larger neighbours, then among
    smaller ones, until only stars are left. The number of rounds grows with the logarithm of the
    longest path. Links are stored after each round; none are collected.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = stored(large.where("a > b").distinct(), "components")
        small = down.join(_nearest(down), "a")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a > b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
        before = state
