"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, around: DataFrame) -> DataFrame:
    """Ties every neighbour in ``edges`` (a, b) to the smallest id known around a."""
    return edges.join(around, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every id in ``edges`` (a, b): root is the smallest id of its component.

    Rounds of large and small stars: neighbours above an id move to the smallest id around it, then
    those below it do. The rounds grow with the logarithm of the number of ids, and no step gathers
    the neighbours of an id. Each round is checkpointed.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        mark = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
        before = mark
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        large = _star(both.where("b > a"), around).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("root"))
        edges = _star(large, below).union(below.select("a", F.col("root").alias("b"))).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
