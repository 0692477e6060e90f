"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm import tables


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on the smallest it knows."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (both.join(least, "node").where("other > node")
             .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
    least = large.groupBy("node").agg(F.min("other").alias("least"))
    small = large.join(least, "node").select(F.explode(F.array(
        F.struct(F.col("node").alias("high"), F.col("least").alias("low")),
        F.struct(F.col("other").alias("high"), F.col("least").alias("low")))).alias("link")).select("link.*")
    return small.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node except each component's smallest, its name.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter.  Links are rewired until each node points straight at the smallest
    node it can reach.  That takes a number of rounds that grows with the
    logarithm of the longest chain, and every round is stored, so that a lost
    executor costs one round at most.
    """
    a, b = links.columns
    links = tables.stored(links.where(F.col(a) != F.col(b))
                          .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.toDF("node", "component")
        state, links = now, tables.stored(_stars(links), "links")
