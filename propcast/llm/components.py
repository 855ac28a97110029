"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propcast.llm.stored import kept


def connected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for each node of an edge.

    In every round each group of nodes joins the neighbouring group that comes
    first in a random order, and links inside a group are dropped.  The number of
    groups with links falls by a constant factor per round, for chains as well as
    for nodes with very many links.
    """
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("a"), F.col(b).alias("b"))
    links = kept(ends.distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    links = links.where("a != b")
    turn = 0
    while links.take(1):
        turn += 1
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
        order = lambda c: F.struct(F.xxhash64(F.col(c) + F.col("turn")), F.col(c).alias("id"))
        moves = kept(
            both.withColumn("turn", F.lit(turn)).groupBy("a", "turn").agg(F.min(order("b")).alias("next")).select("a", F.least("next", order("a"))["id"].alias("to"))
        )
        nodes = kept(nodes.join(moves.toDF("group", "to"), "group", "left").select("node", F.coalesce("to", "group").alias("group")))
        links = kept(
            links.join(moves.toDF("a", "to_a"), "a")
            .join(moves.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    smallest = nodes.groupBy("group").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "group").select("node", "component")
