"""Exact quantiles and modes of groups, from value counts.

Quantiles of whole columns are found by :mod:`quarry.operators.selection`. For groups, rows are first reduced to distinct values with their counts, so each value crosses
the shuffle once. A distributed running count then places every value, and the order
statistics around each quantile are picked with a plain aggregate. No task ever holds
the values of a whole column or group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_cumsum
from quarry.operators.selection import quantiles_of


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """``by...``, ``column_name`` and ``q``: quantiles by linear interpolation at ``(n - 1)p``.

    NULLs do not count; a column without values in a group has no row there. NULL keys
    form a group. A row stands for as many as the column ``times`` says, by default one.
    """
    keys = [f"__b{i}" for i in range(len(by))] + ["column_name"]
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("double").alias("__v")) for c in cols]))
    weight = (_c(times) if times else F.lit(1)).cast("bigint").alias("__w")
    stacked = df.select(*[_c(b).alias(f"__b{i}") for i, b in enumerate(by)], weight, each.alias("__s")).select(*keys[:-1], "__w", "__s.*")
    counts = stacked.filter(F.col("__v").isNotNull()).groupBy(*keys, "__v").agg(F.sum("__w").alias("__n"))
    placed = global_cumsum(counts, [*keys, "__v"], "__n", "__cum")
    totals = placed.groupBy(*keys).agg(F.sum("__n").alias("__total"), F.min(F.col("__cum") - F.col("__n")).alias("__before"))
    totals = totals.select(*[F.col(k).alias(f"t{k}") for k in keys], "__total", "__before")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"t{k}")) for k in keys])
    last = F.col("__cum") - F.col("__before")
    at = lambda rank: F.max(F.when((rank <= last) & (rank > last - F.col("__n")), F.col("__v")))
    target = lambda p: (F.col("__total") - 1) * F.lit(float(p))
    picks = [f(target(p)) + 1 for p in probs for f in (F.floor, F.ceil)]
    found = placed.join(totals, same).groupBy(*keys).agg(F.first("__total").alias("__total"), *[at(rank).alias(f"__r{i}") for i, rank in enumerate(picks)])
    low, high = (lambda i: F.col(f"__r{2 * i}")), (lambda i: F.col(f"__r{2 * i + 1}"))
    q = F.array(*[low(i) + (high(i) - low(i)) * (target(p) - F.floor(target(p))) for i, p in enumerate(probs)])
    return found.select(*[F.col(f"__b{i}").alias(b) for i, b in enumerate(by)], "column_name", q.alias("q"))


def quantile_row(df: DataFrame, cols: Sequence[str], probs: Sequence[float], prefix: str = "__q") -> DataFrame:
    """One row with an array of quantiles for each column, NULL for a column without values.

    They are found when this is called, by the few scans of :mod:`quarry.operators.selection`.
    """
    found = quantiles_of(df, cols, probs)
    value = lambda qs: F.array(*map(F.lit, qs)) if qs else F.lit(None).cast("array<double>")
    return df.sparkSession.range(0, 1, 1, 1).select(*[value(qs).alias(f"{prefix}{i}") for i, qs in enumerate(found)])


def modes(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "mode", times: str | None = None) -> DataFrame:
    """The most frequent non-NULL value of each group, the smallest on ties; NULL without values.

    A row stands for as many as the column ``times`` says, by default one.
    """
    number = F.sum(F.when(_c(col).isNotNull(), _c(times) if times else 1))
    counts = df.groupBy(*[_c(b) for b in by], _c(col).alias("__v")).agg(number.alias("__n"))
    best = F.min_by(F.col("__v"), F.when(F.col("__v").isNotNull(), F.struct(-F.col("__n"), F.col("__v"))))
    return counts.groupBy(*[_c(b) for b in by]).agg(best.alias(name))


def text_modes(df: DataFrame, cols: Sequence[str], prefix: str = "__m") -> DataFrame:
    """One row with the mode of each text column, all from one table of value counts."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), _c(c).alias("value")) for i, c in enumerate(cols)]))
    counts = df.select(each.alias("s")).select("s.*").dropna().groupBy("column", "value").agg(F.count("*").alias("n"))
    best = counts.groupBy("column").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("mode"))
    return best.agg(*[F.max(F.when(F.col("column") == i, F.col("mode"))).alias(f"{prefix}{i}") for i in range(len(cols))])


def null_safe_join(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``by`` with NULL keys equal, keeping the keys of ``left`` once."""
    if not by:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[_c(b).alias(f"__j{i}") for i, b in enumerate(by)], *[_c(c) for c in right.columns if c not in by])
    same = reduce(lambda a, b: a & b, [_c(b).eqNullSafe(F.col(f"__j{i}")) for i, b in enumerate(by)])
    return left.join(renamed, same, how).drop(*[f"__j{i}" for i in range(len(by))])
