"""Connected components of a graph of links, by alternating star contraction.

Every round points each node at the smallest neighbour it knows, first for larger neighbours, then
for smaller ones. The links shrink to stars around the smallest node of each component within
about a logarithmic number of rounds. All rounds are joins and aggregates that combine partially
before the shuffle, so a node with very many links is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import stage


def smallest_near(links: DataFrame) -> DataFrame:
    """For each node ``a`` the smallest of itself and its neighbours."""
    return links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (a long, b long): node, component, its smallest node.

    Links may repeat, point either way or loop; rows with a null end are ignored. A node without
    links isn't listed."""
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: a node's larger neighbours go to the smallest node it knows.
        large = (both.join(smallest_near(both), F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Small star: a node and its smaller neighbours go to the smallest of them.
        near = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(near, F.col("a") == F.col("node"))
        links = stage(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                      .unionByName(near.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
