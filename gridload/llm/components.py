"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``a``-``b`` edges.

    Each round hangs the larger neighbours of every node, and then its smaller
    ones, on the smallest node near it, until every component is a star.  The
    edges of a node are never gathered: each is rewritten by a join with the
    node's minimum.  Edges with a null end and loops are ignored.
    """
    star = _tidy(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")))
    star = materialise(star, "component-edges")
    for _ in range(MAX_ROUNDS):
        if _is_settled(star):
            roots = star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, F.col("b") > F.col("a"))
        star = materialise(_hang(large, F.lit(True)), "component-edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _is_settled(star: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    hanging = star.select(F.col("a").alias("b"))
    deeper = star.join(hanging, "b", "left_semi").select("a")
    torn = star.groupBy("a").count().where("count > 1").select("a")
    return deeper.union(torn).isEmpty()


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return (
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _hang(edges: DataFrame, moved) -> DataFrame:
    """Replace each chosen edge a-b by one from b to the smallest node among a and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    rewritten = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return _tidy(rewritten.union(own))
