"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def _pointed(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them and it.

    Smallest neighbours are aggregated before they are joined back, so a node
    with very many edges is spread over tasks like any skewed join.
    """
    near = edges if not both_ways else edges.union(edges.select("b", "a"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    moved = joined.where("b > a" if both_ways else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.union(least)
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``, of one type that
    has an order); ``root`` is the smallest node that can be reached.

    Steps that point neighbours at their smallest alternate until nothing
    changes, which takes a number of rounds that grows with the logarithm of the
    graph.  Edges with a null end or from a node to itself are left out.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    now, before = materialize(ordered.distinct(), "edges"), None
    while (mark := now.agg(state).first()[0]) != before and mark[0]:
        before = mark
        now = materialize(_pointed(_pointed(now, True), False), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
