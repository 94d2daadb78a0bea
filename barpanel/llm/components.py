"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.config import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the least node of its component.

    Returns ``node`` and ``root``. Edges are rewired round by round: every node
    first hangs its greater neighbours, then its smaller ones and itself, on
    its least neighbour, until only stars around the roots are left. That takes
    a logarithmic number of rounds even for long chains. Each round is
    checkpointed in the shared folder, so a lost executor repeats one round.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs, before = pairs.checkpoint(), None
    while (state := _state(pairs)) != before:
        before = state
        both = pairs.union(pairs.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").selectExpr("b AS a", "m AS b").union(least.selectExpr("a", "m AS b"))
        pairs = down.where("a <> b").distinct().checkpoint()
    roots = pairs.select("b").distinct()
    return pairs.union(roots.selectExpr("b AS a", "b")).toDF("node", "root")


def _state(pairs: DataFrame) -> tuple:
    """Count and order-free digest of the edges."""
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
