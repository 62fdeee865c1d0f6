"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-hangs links on the smallest neighbour (``a`` > ``b`` in and out).

    The large star moves each node's larger neighbours to the smallest node it
    knows, the small star its smaller ones.  Minima are partial aggregates and
    the join can be split, so a node with very many links is no bottleneck.
    """
    if larger:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        moved = joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; the component is its smallest node.

    ``edges`` has the columns ``a`` and ``b`` in any order; loops and repeats
    do no harm.  Alternating star steps need about log(nodes) turns; each is
    checkpointed, and only its row count and checksum reach Spark's driver.
    """
    state = lambda e: tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = state(edges)
    while before[0]:
        edges = materialize(_star(_star(edges, True), False))
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
