"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import stage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest id reachable from every linked id, as ``id`` and ``component_id``.

    Ids are whole numbers; links with a null end or to itself are ignored. Links are
    moved towards the smallest neighbour in alternating rounds until nothing changes,
    which takes about as many rounds as the logarithm of the longest path. Every
    round's table is written to the shared folder, so lost executors cost little.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where((a != b) & a.isNotNull() & b.isNotNull()).distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        # every node hands its larger neighbours to the smallest one
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # and its smaller neighbours, with itself, too
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct())
        after = stage(small, "links")
        same = [e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first() for e in (edges, after)]
        edges = after
        if same[0] == same[1]:
            break
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return stars.union(edges.select("v", "v").distinct())
