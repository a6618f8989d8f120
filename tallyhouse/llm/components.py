"""Connected components of links that no machine has to hold whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``; a component is named by its smallest node.

    Links are rewired step by step, first all larger neighbours of a node to
    its smallest one, then all smaller neighbours, until every node hangs on
    the smallest of its component.  Each step keeps at most as many links as
    before.  Self-links and empty input give no rows.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        edges = materialize(_to_smallest(_larger_to_smallest(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    rest = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(low.select("a", "low")).distinct()
