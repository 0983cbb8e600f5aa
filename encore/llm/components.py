"""Connected components of a graph held in a DataFrame.

Alternating large-star and small-star steps: every step replaces each edge by
one to the smallest neighbour, until all members of a component point at its
smallest node. Minima are aggregates (reduced before the shuffle) joined back
to the edges, so a node with very many edges is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import materialise


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``a``, ``b``) to the smallest node
    of its component.

    Returns (node, component) for every node but the smallest of its
    component. Loops, NULL ends and repeated edges are ignored.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges = materialise(edges, "components")
    before = None
    while True:
        around = _both_ways(edges)
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        edges = materialise(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.withColumnRenamed("m", "b")).where("a <> b").distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
