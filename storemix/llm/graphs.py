"""Connected components of undirected links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.llm.staging import staged


def dealt(df: DataFrame) -> DataFrame:
    """``df``, which a join then deals over the tasks instead of copying it whole to each.

    Spark copies tables that look small, and every copy passes through the
    driver.  A search for components makes dozens of such tables.
    """
    return df.hint("merge")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) of every linked node; the component is its smallest node.

    ``links`` has the long columns ``a`` and ``b``.  Each round hangs the
    neighbours of every node on their smallest one, first the larger
    neighbours, then the smaller, which halves the paths that are left.  Links
    stay in shared storage between rounds and are never collected.
    """
    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = both.where("b > a") if larger else both.union(both.select("a", "a"))
        return near.join(dealt(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")

    pairs = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while _unfinished(pairs):
        pairs = staged(stars(stars(pairs, larger=True), larger=False).distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def _unfinished(pairs: DataFrame) -> int:
    """Number of nodes that have two smaller neighbours, or smaller and larger ones."""
    ends = pairs.selectExpr("a as node", "1 as smaller", "0 as larger").union(pairs.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg((F.sum("smaller") + F.max("larger")).alias("sides")).where("sides > 1").count()
