"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import staged


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest id it is linked to.

    Roots themselves are left out. Works by alternating two steps until nothing changes:
    every node hands its larger neighbours to its smallest one, then its smaller ones. The
    number of rounds grows with the logarithm of the longest chain, and each round is
    stored, so no lineage builds up.
    """
    links = staged(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node > root").distinct(), "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(lowest, "node")
                   .select(F.explode(F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                                             F.struct("node", F.col("low").alias("root")))).alias("x"))
                   .select("x.*").where("node > root").distinct())
        links = staged(smaller, "links")
    return links
