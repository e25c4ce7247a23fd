"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component's id is its smallest node.

    Each pass ties a node's larger neighbours, then its smaller ones, to the smallest node around it.
    Long chains halve, so a few passes do even for large groups, and no group is ever held in one task.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct(), "links")
    known = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).selectExpr("~a as key", "least(a, least) as least")
        large = (
            both.withColumn("key", F.bitwise_not("a")).join(least, "key").where("b > a").selectExpr("b as a", "least as b")
        ).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least")).selectExpr("~a as key", "least")
        tied = large.withColumn("key", F.bitwise_not("a")).join(least, "key")
        edges = stored(
            tied.selectExpr("a", "least as b").union(tied.where("b != least").selectExpr("b as a", "least as b")).distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == known:
            break
        known = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
