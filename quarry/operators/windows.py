"""Window functions within groups.

Groups go through Spark's Window operator, which sorts each of them inside one task
(spilling to disk when large). For groups that may hold a large share of all rows,
use :mod:`quarry.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.order_stats import null_safe_join
from quarry.operators.ranking import global_cumsum, with_rows_before


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def partition_total(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """Group total on every row (a grouped sum joined back; hot groups are pre-summed)."""
    totals = df.groupBy(*[_c(b) for b in by]).agg(F.sum(_c(col)).alias(name))
    return df.join(totals, list(by), "left")


def lag_within(df: DataFrame, col: str, by: Sequence[str], order: Sequence[Column], n: int = 1, name: str | None = None) -> DataFrame:
    w = Window.partitionBy(*[_c(b) for b in by]).orderBy(*order)
    return df.withColumn(name or f"{col}_lag{n}", F.lag(_c(col), n).over(w))


def running_total(df: DataFrame, col: str, order: Sequence[str], by: Sequence[str] = (), name: str = "running_total") -> DataFrame:
    """Cumulative sum in ``order``; rows with equal order keys share the value.

    Without ``by``, the sums of each key are added up over distributed ranges.
    """
    if not by:
        sums = global_cumsum(df.groupBy(*map(_c, order)).agg(F.sum(_c(col)).alias("__sum")), [_c(o) for o in order], "__sum", name)
        return null_safe_join(df, sums.drop("__sum"), order)
    w = Window.partitionBy(*[_c(b) for b in by]).orderBy(*map(_c, order)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(_c(col)).over(w))


def moving_average(df: DataFrame, col: str, order: Sequence[str], n: int = 3, by: Sequence[str] = (), name: str = "moving_avg") -> DataFrame:
    """Mean of this row and the ``n - 1`` rows before it (rows, not days); without ``by`` over distributed ranges."""
    mean = lambda w: F.avg(_c(col)).over(w.rowsBetween(-(n - 1), Window.currentRow))
    if not by:
        return with_rows_before(df, [_c(o) for o in order], max(n - 1, 1), lambda w: {name: mean(w)})
    return df.withColumn(name, mean(Window.partitionBy(*[_c(b) for b in by]).orderBy(*map(_c, order))))
