"""Items that occur together: a sparse table of groups and items times its own transpose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k
from quarry.session import cut_lineage

#: Items of a group that meet in one task; a larger group is cut into blocks.
BLOCK = 256
#: Most frequent items, among which the first pairs are counted.
LEADERS = 64


def shared_groups(cells: DataFrame, block: int = BLOCK) -> DataFrame:
    """In how many groups each two items occur together: (``item_a``, ``item_b``, ``groups``) with ``item_a`` < ``item_b``.

    ``cells`` has distinct rows (``group``, ``item``). The items of a large group are dealt out to
    blocks, and each two blocks meet in a task of their own.
    """
    sizes = cells.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = cells.join(sizes, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("item"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    met = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "item")
    a, b = (met.withColumnsRenamed({"item": f"item_{side}", "block": f"block_{side}"}) for side in "ab")
    both = a.join(b, ["group", "low", "high"]).where("item_a < item_b AND (low = high OR block_a <> block_b)")
    return both.groupBy("item_a", "item_b").agg(F.count("*").alias("groups"))


def top_pairs(rows: DataFrame, group: Column, item: Column, k: int) -> DataFrame:
    """The ``k`` pairs of items that share most groups, ties in the order of the items.

    Returns (``rank``, ``item_a``, ``item_b``, ``groups``, ``groups_a``, ``groups_b``, ``all_groups``). Repeated rows count once, NULLs not at all.

    A pair can't share more groups than its rarer item has. So pairs of the most frequent items
    are counted first, and the k-th best of them tells which other items can still matter.
    The result is exact: items as frequent as that pair stay in.
    """
    cells = rows.select(group.alias("group"), item.alias("item")).dropna().distinct()
    cells = cut_lineage(cells)
    items = cells.groupBy("item").agg(F.count("*").alias("n"))
    leaders = items.orderBy(F.desc("n"), "item").limit(LEADERS).select("item")
    first = shared_groups(cells.join(F.broadcast(leaders), "item")).orderBy(F.desc("groups")).limit(k).agg(F.count("*"), F.min("groups")).first()
    least = first[1] if first[0] == k else 1
    often = items.where(F.col("n") >= least)
    pairs = shared_groups(cells.join(often.select("item"), "item"))
    best = top_k(pairs, [F.desc("groups"), F.asc("item_a"), F.asc("item_b")], k)
    for side in "ab":  # k rows
        best = best.join(often.withColumnsRenamed({"item": f"item_{side}", "n": f"groups_{side}"}), f"item_{side}")
    return best.crossJoin(cells.agg(F.count_distinct("group").alias("all_groups"))).select("rank", "item_a", "item_b", "groups", "groups_a", "groups_b", "all_groups")
