"""Reshaping: pivot tables, crosstabs and melt.

A wide table's columns are part of its schema, so callers pass the levels. Where
the levels depend on the data, ``crosstab_long`` and ``pair_grid`` give the same
figures in long form, with any number of levels and any names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

def _c(name: str) -> Column:
    return F.col(f"`{name}`")


_AGGS = {"mean": F.avg, "sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str | None,
    agg: str = "mean",
    fill=None,
    levels: Sequence = (),
) -> DataFrame:
    """Long to wide: one row per ``index`` key, one column per level of ``column``."""
    g = df.filter(_c(column).isNotNull()).groupBy(*[_c(i) for i in index]).pivot(column, list(levels))
    if agg == "count" and value is None:
        wide = g.count()
    else:
        wide = g.agg(_AGGS[agg](_c(value)))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(lv) for lv in levels])
    return wide


def pivot_multi(df: DataFrame, index: Sequence[str], column: str, values: dict[str, str], levels: Sequence) -> DataFrame:
    """Several aggregated value columns per level: columns named ``level_alias``."""
    aggs = [_AGGS[fn](_c(v)).alias(f"{v}_{fn}") for v, fn in values.items()]
    wide = df.groupBy(*[_c(i) for i in index]).pivot(column, list(levels)).agg(*aggs)
    if len(values) > 1:
        return wide
    (value, fn), = values.items()  # Spark leaves the alias out when there is one
    return wide.toDF(*index, *[f"{level}_{value}_{fn}" for level in levels])


def crosstab(df: DataFrame, row: str, column: str, levels: Sequence) -> DataFrame:
    """Contingency counts, zero where a pair never occurs; NULLs are left out."""
    base = df.filter(_c(row).isNotNull() & _c(column).isNotNull())
    return pivot_table(base, [row], column, None, agg="count", fill=0, levels=levels)


def pair_grid(pairs: DataFrame, row: str, column: str, value: str, fill) -> DataFrame:
    """One row for every ``row`` with every ``column`` that occurs, ``fill`` where they never meet.

    ``pairs`` has one row for each pair that does. Only the distinct keys are crossed, which
    makes exactly the rows of the result.
    """
    known = cut_lineage(pairs)
    keys = [known.select(_c(name)).distinct() for name in (row, column)]
    return keys[0].crossJoin(keys[1]).join(known, [row, column], "left").select(_c(row), _c(column), F.coalesce(_c(value), F.lit(fill)).alias(value))


def crosstab_long(df: DataFrame, row: str, column: str, normalize: str | None = None, digits: int | None = None) -> DataFrame:
    """Crosstab in long form (row, column, value) over every pair of values that occur.

    ``normalize='index'`` divides by the row total (shares of each row), and
    ``digits`` rounds half to even. Rows with a NULL in either column are left out.
    """
    if normalize not in (None, "index"):
        raise ValueError("normalize must be None or 'index'")
    counts = df.filter(_c(row).isNotNull() & _c(column).isNotNull()).groupBy(_c(row), _c(column)).agg(F.count(F.lit(1)).alias("count"))
    if normalize is None:
        return pair_grid(counts, row, column, "count", 0)
    share = F.col("count") / F.sum("count").over(Window.partitionBy(_c(row)))
    out = pair_grid(counts.select(_c(row), _c(column), share.alias("share")), row, column, "share", 0.0)
    return out if digits is None else out.withColumn("share", F.bround("share", digits))


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "variable", val: str = "value") -> DataFrame:
    """Wide to long; NULL values are kept as rows. Values are cast to one type first."""
    return df.unpivot(list(ids), list(values), var, val)
