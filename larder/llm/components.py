"""Connected components of a graph whose edges lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.storage import shared_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    With ``larger`` the neighbours above the node are moved, else those below
    it and the node itself. Both keep the components as they are.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    near = both.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with.

    ``edges`` has one row per link, in columns ``a`` and ``b``, in any order;
    nodes without links are not returned. Alternating star operations shrink
    every component to a star around its smallest node, in a number of rounds
    that grows with the logarithm of its diameter. Each round is checkpointed
    in the shared folder, so lost executors cost one round at most.
    """
    shared_root(edges.sparkSession)
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = edges.filter(F.col("a") != F.col("b")).select(a.alias("a"), b.alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
