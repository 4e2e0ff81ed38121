"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.common import join_each, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  Each step keeps
    components whole and at most as many links, and long chains shrink by about
    half each time.  Every step's links are written to shared storage.  A node with very
    many links, the centre of a large component, spreads over all tasks.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select("a", "b").where("a < b"), "links")
    before, now = None, state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a")).withColumnRenamed("a", "node")
        least = stored(both.groupBy("node").agg(F.min("b").alias("low"), F.count("*").alias("n")), "least-neighbours")
        larger = join_each(both, least, "node").where("b > node").select(F.least("node", "low").alias("a"), F.col("b").alias("node"))
        larger = stored(larger.where("a < node").distinct(), "links")
        least = stored(larger.groupBy("node").agg(F.min("a").alias("low"), F.count("*").alias("n")), "least-neighbours")
        smaller = join_each(larger, least, "node")
        hand_over = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("a").alias("b")),
                                      F.struct(F.col("low").alias("a"), F.col("node").alias("b"))))
        edges = stored(smaller.select(hand_over.alias("e")).select("e.*").where("a < b").distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())
