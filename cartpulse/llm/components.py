"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settle


def all_stars(pairs: DataFrame) -> bool:
    """Whether every node of ``pairs`` either points to one other node or is
    only pointed to."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        pairs.select("b", F.lit(0), F.lit(1)))
    most = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("ways")).agg(F.max("ways")).first()[0]
    return (most or 0) < 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: longs) with the smallest node of its
    component: node, root.

    Alternates two steps until every component is a star around its smallest
    node: every node hands its larger neighbours, then its smaller ones, to the
    smallest it knows.  Edges never grow in number and a node's neighbours are
    never gathered, so long chains and large hubs are both fine.  Equal and
    looped edges are allowed; nodes with loops only are left out.
    """
    pairs = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not all_stars(pairs):
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("least").alias("b"))
        pairs = settle(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
