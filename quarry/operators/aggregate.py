"""Grouped and whole-table aggregates with flat, descriptive output names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FNS = {
    "count": F.count, "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max,
    "median": F.median, "std": F.stddev_samp, "var": F.var_samp, "nunique": F.count_distinct,
}


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def agg_multi(df: DataFrame, keys: Sequence[str], spec: dict[str, Sequence[str]]) -> DataFrame:
    """Several functions on several columns in one aggregate: ``{col: [fn, ...]}``.

    Output columns are named ``col_fn``.
    """
    aggs = [_FNS[fn](_c(col)).alias(f"{col}_{fn}") for col, fns in spec.items() for fn in fns]
    return df.groupBy(*[_c(k) for k in keys]).agg(*aggs)


def group_size(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    return df.groupBy(*[_c(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def group_count_non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*[_c(k) for k in keys]).agg(*[F.count(_c(c)).alias(c) for c in others])


def value_counts(df: DataFrame, cols: Sequence[str], normalize: bool = False, dropna: bool = True,
                 count: str = "count", share: str = "share") -> DataFrame:
    """Frequency of each value (tuple) and optionally its share of counted rows.

    The total is a one-row aggregate of the small counts table, broadcast back.
    """
    base = df
    if dropna:
        for c in cols:
            base = base.filter(_c(c).isNotNull())
    counts = base.groupBy(*[_c(c) for c in cols]).agg(F.count(F.lit(1)).alias(count))
    if not normalize:
        return counts
    total = counts.agg(F.sum(count).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).withColumn(
        share, F.try_divide(F.col(count).cast("double"), F.col("__total").cast("double"))
    ).drop("__total")


def share_of_total(df: DataFrame, col: str, name: str = "pct", scale: float = 100.0) -> DataFrame:
    """Each row's ``col`` as a percentage of the table's total."""
    total = df.agg(F.sum(_c(col)).alias("__total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        name, F.try_divide(_c(col).cast("double") * scale, F.col("__total").cast("double"))
    ).drop("__total")


def agg_ratio(df: DataFrame, keys: Sequence[str], num: Column, den: Column, name: str = "ratio") -> DataFrame:
    """Ratio of two aggregates per group; NULL when the denominator is 0 or NULL."""
    g = df.groupBy(*[_c(k) for k in keys]).agg(num.alias("__num"), den.alias("__den"))
    return g.withColumn(name, F.try_divide(F.col("__num").cast("double"), F.col("__den").cast("double")))


def aggregate_twice(df: DataFrame, keys: Sequence[str], inner: Column, outer_fn=F.avg, name: str = "value") -> DataFrame:
    """Aggregate a derived table: e.g. the mean of per-key totals."""
    return df.groupBy(*[_c(k) for k in keys]).agg(inner.alias("__inner")).agg(outer_fn("__inner").alias(name))


def sales_trend(df: DataFrame, ts: str, measure: str, grain: str = "month", by: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Totals per day, month or year (a DATE period), optionally per category."""
    from quarry.functions.dates import date_truncate

    return df.groupBy(date_truncate(_c(ts), grain).alias("period"), *[_c(b) for b in by]).agg(
        F.sum(_c(measure)).alias(name), F.count(F.lit(1)).alias("rows")
    )


def calendar_profile(df: DataFrame, ts: str, measure: str, part: str = "month") -> DataFrame:
    """Totals by month of year, weekday name or part of the day."""
    from quarry.functions.dates import day_part, weekday_name

    parts = {"month": F.month(_c(ts)), "weekday": weekday_name(_c(ts)), "day_part": day_part(_c(ts)), "hour": F.hour(_c(ts))}
    return df.groupBy(parts[part].alias(part)).agg(
        F.sum(_c(measure)).alias("total"), F.avg(_c(measure)).alias("mean"), F.count(F.lit(1)).alias("rows")
    )
