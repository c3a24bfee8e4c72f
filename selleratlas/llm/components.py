"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Each round gives nodes a hashed rank. A node looks at its neighbour of least
    rank and at that one's own such neighbour, and merges into the lower of the
    two. A star or a clique is one node after a single round, a chain shrinks by
    a constant factor, and a node with many links costs a partial minimum, never
    a collected list.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owner, turn = ends.select("node", F.col("node").alias("at")), 0

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("node"))

    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.min(ranked("b"))["node"].alias("b")), "lowest-neighbours")
        second = lowest.select(F.col("a").alias("b"), F.col("b").alias("c"))
        merged = stored(lowest.join(second, "b").select(F.col("a").alias("old"), F.least(ranked("b"), ranked("c"))["node"].alias("new")), "contraction")
        owner = owner.join(merged, owner["at"] == merged["old"], "left").select("node", F.coalesce("new", "at").alias("at"))
        links = links.join(merged.toDF("a", "x"), "a").join(merged.toDF("b", "y"), "b").where("x <> y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    owner = stored(owner, "owners")
    least = owner.groupBy("at").agg(F.min("node").alias("component_id"))
    return owner.join(least, "at").select("node", "component_id")
