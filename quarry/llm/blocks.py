"""All pairs within groups of any size, dealt out to tasks as pairs of blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, keys: list[str], item: str, block: int) -> DataFrame:
    """``rows`` with ``work`` and ``side``, such that any two rows of a group meet in one piece of work.

    A group, the rows with equal ``keys``, is cut by a hash of ``item`` into blocks of about
    ``block`` rows. Each block meets itself (``side`` 0) and every other one (1 and 2). A row of
    a small group comes once, one of a large group once for each block. Groups of one are left out.
    """
    sizes = rows.groupBy(keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2)
    return met.select(*rows.columns, F.xxhash64(*keys, low, high).alias("work"), side.alias("side"))
