"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node among them and itself.

    The large star moves the neighbours above the node, the small star those
    below it.  Minima are aggregated before the join, so a node with very many
    neighbours costs no task more than the join splits.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    )
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(lowest, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    """A count and checksum that tell whether the edges have changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the edges ``a, b``; a component is named by its smallest node.

    Each pass is stored, and the passes end when the edges no longer change:
    then every node points at the smallest node it can reach.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a != b").distinct(), "edges")
    seen, state = None, _state(edges)
    while state[0] and state != seen:
        edges = stored(_star(_star(edges, large=True), large=False), "edges")
        seen, state = state, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
