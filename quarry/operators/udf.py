"""Escape hatches for a user's own Python logic, all Arrow-batched.

Prefer the built-in operators: these run Python workers. Grouped forms hold a
whole group in one task's memory, so use them only where groups are bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_scalar(col: Column, fn: Callable[[pd.Series], pd.Series], return_type: str) -> Column:
    """One value to one value, vectorized over Arrow batches."""
    def per_batch(values: pd.Series) -> pd.Series:
        return fn(values)

    return F.pandas_udf(per_batch, return_type)(col)


def apply_aggregate(df: DataFrame, by: Sequence[str], col: str, fn: Callable[[pd.Series], object], return_type: str, name: str) -> DataFrame:
    """One group to one value (grouped-aggregate pandas UDF)."""
    def reduce_group(values: pd.Series) -> float:
        return fn(values)

    udf = F.pandas_udf(reduce_group, return_type)
    return df.groupBy(*by).agg(udf(F.col(col)).alias(name))


def apply_group(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One group to any number of rows (``applyInPandas``)."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Batch-wise row logic over each partition (``mapInPandas``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)
