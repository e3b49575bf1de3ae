"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (``node``, ``component``).

    ``links`` has two columns of node ids. Rounds of two steps re-hang links on ever
    smaller nodes until every component is a star: each node first passes its
    smallest neighbour to the larger ones, then to the smaller ones. The number of
    rounds grows with the logarithm of the longest path. Links stay distributed, and
    every round is checkpointed.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    stars, state = cut_lineage(pairs), None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != state:
        state = now
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        rest = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(smallest.select("u", F.col("m").alias("v")).union(rest).distinct())
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
