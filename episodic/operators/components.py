"""Connected components over a whole cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.operators.timeline import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of the undirected ``links`` (a, b): its smallest
    reachable node.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Both are an
    aggregation with partial sums and an equi-join, so no task holds the
    neighbours of one node.  Every pass is written to the shared folder.
    Returns (node, component), one row for each node that has a link."""
    links = keep(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = keep(
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x"))
            .select(F.col("x.b").alias("a"), F.col("x.low").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        mark = now
