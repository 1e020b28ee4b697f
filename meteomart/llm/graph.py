"""Connected components of a large graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.common import join_counted, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node it reaches, of every node of ``edges`` (``a``, ``b``).

    Alternates two steps until no edge changes: each node links its larger
    neighbours to the smallest one, then each node links all its smaller
    neighbours to the smallest one. Both keep what is connected and make
    the graph a set of stars in a number of rounds that grows with the
    logarithm of the longest path. Only minima are gathered for a node,
    never its neighbours. Edges with a null end and self-links are ignored.
    """
    edges = written(_tidy(edges), "edges")
    state = _state(edges)
    while True:
        for larger in (True, False):
            edges = written(_to_smallest(edges, larger, edges.count()), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _to_smallest(edges: DataFrame, larger: bool, total: int) -> DataFrame:
    """One step: ``larger`` moves a node's larger neighbours, else its smaller ones and itself.

    ``total`` is the number of edges. One node may be the centre of most of them.
    """
    if larger:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("rows"))
        moved = join_counted(both.where("b > a"), least, "a", "rows", 2 * total).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("rows"))
        moved = join_counted(edges, least, "a", "rows", total).select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return _tidy(moved)
