"""Connected components of an undirected graph held as an edge DataFrame.

Implements the alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a grouped minimum plus a join,
and the number of rounds grows with the logarithm of the component size, not its diameter.
Each step is stored in the shared folder, so that both sides of a join are plain tables and
adaptive execution can split the rows of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    m = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "nearest")
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them. Every edge has v < u."""
    m = store(edges.groupBy("u").agg(F.min("v").alias("m")), "nearest")
    linked = edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(m.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Row count and order-free hashes of an edge set, equal for equal sets."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 16))).first())


def components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node of its component.

    edges: columns u, v (same comparable type). Returns (node, root).
    """
    smaller_first = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    e = store(smaller_first.where("u != v").distinct(), "edges")
    before, now = None, _digest(e)
    while now != before:
        e = store(_small_star(store(_large_star(e), "edges")), "edges")
        before, now = now, _digest(e)
    # After convergence every edge points a node at its component's smallest node.
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
