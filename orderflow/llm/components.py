"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import stored_copy


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a`` and ``b``).

    Large and small stars in turn: each node hands its neighbours the smallest node it knows, until all edges point at a component's
    smallest node.  That takes a number of rounds that grows with the logarithm of the longest path.  A node's edges are never gathered in
    one place, and each round's edges are a table in the shared work folder, so no loss of an executor repeats earlier rounds.
    """
    down = lambda pairs: pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored_copy(down(edges), "edges"), None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select("b", "m").toDF("a", "b").union(smallest.toDF("a", "b"))
        edges = stored_copy(down(small), "edges")
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
