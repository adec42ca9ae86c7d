"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ledgerlink.session import written



def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it can reach, for every node with a link.

    ``links`` holds two integer columns in any order and direction; links of a
    node to itself and nulls are ignored. Alternating star contractions
    link each node to the smallest neighbour until every component is one star,
    which takes about as many passes as the logarithm of its longest path. The
    minimum of a node's neighbours is combined before the shuffle, so a node
    with very many links does not burden one task.
    """
    a, b = links.columns
    stars = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                    .where("node != component").distinct(), "links")
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return stars
        state = seen
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        outward = (both.where("component > node").join(least, "node")
                   .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = outward.groupBy("node").agg(F.min("component").alias("least"))
        inward = outward.join(least, "node").select(
            F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(F.col("component")).alias("node"),
            F.col("least").alias("component"))
        stars = written(inward.union(least).where("node != component").distinct(), "links")
