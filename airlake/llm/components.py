"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import discard, materialized


def _towards_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    ``edges`` run from ``a`` down to ``b``.  With ``upwards`` a node's larger
    neighbours move to the smallest node next to it; otherwise its smaller
    neighbours and itself do.
    """
    if upwards:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("node", "least").alias("least"))
    near = both.join(least, F.col("a") == F.col("node"))
    if upwards:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b"))


def _stars(edges: DataFrame) -> bool:
    """Whether each component is a star around its smallest node.

    ``edges`` run from ``a`` down to ``b``, without repeats; they form stars
    if no node with an edge downwards has another edge.
    """
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(edges.select("b", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("n"))
    return not ends.where((F.col("down") > 0) & (F.col("n") > 1)).agg(F.count("*")).first()[0]


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops don't matter, and edges with a null end count for
    nothing.  Returns ``node`` and ``component``; a node whose only edges are
    loops isn't listed.

    Two steps alternate, each an aggregate and a join: larger neighbours move
    to a node's smallest neighbour, then smaller ones do.  Every component
    shrinks to a star in a number of rounds that grows with the logarithm of
    its size.  A node with very many neighbours is only ever reduced to its
    minimum, never gathered.  Each round is written to the shared checkpoint
    folder, so a lost executor costs one round at most.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialized(edges.distinct())
    while not _stars(edges):
        before = edges
        edges = materialized(_towards_smallest(_towards_smallest(before, upwards=True), upwards=False).distinct())
        discard(before)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
