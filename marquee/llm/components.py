"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import save


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is the smallest node reached.

    ``links`` has two columns of comparable ids.  Self-links and nulls say nothing and are
    ignored; an empty table gives an empty table.  Alternating star contractions hang every
    node below the smallest neighbour known so far, until no link changes.  A node with very
    many links costs one row per link and is never gathered in one place.
    """
    a, b = links.columns[:2]
    edges = save(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                 .where(F.col("hi") != F.col("lo")).distinct(), "links")
    state = _state(edges)
    while True:
        edges = save(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
                .union(edges.select("lo", "lo").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links: equal before and after a step that changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where(F.col("lo") != F.col("least")).select("lo", "least")
    return moved.union(least).toDF("hi", "lo").distinct()
