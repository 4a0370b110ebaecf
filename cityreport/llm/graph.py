"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreport.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node with a link to a smaller one.

    Takes pairs a and b of longs. Each pass hooks every node's neighbours to the
    smallest of them, first those above the node, then those below; the links left
    in the end lead straight to each component's smallest node. A node's neighbours
    are never gathered: passes only take minima and join them back.
    """

    def hooked(pairs: DataFrame) -> DataFrame:
        """For pairs (u, v): (v, least neighbour of u or u itself)."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
        return pairs.join(least, F.col("u") == F.col("of"))

    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    mark = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = hooked(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        ends = hooked(down)
        down = ends.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
        down = saved(down.select("p.*").where("u > v").distinct())
        now = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == mark:
            return down.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
