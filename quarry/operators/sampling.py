"""Repeatable sampling and splitting.

Rows are ordered by a seeded 64-bit hash of their key columns, which depends
only on the row's own values: the same seed picks the same rows however the
data is partitioned. The hash of the last chosen row is found by counting, so rows are
neither sorted nor moved to be chosen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.profile import describe_numeric
from quarry.operators.selection import values_at_ranks


def seeded_hash(seed: int, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(f"`{k}`") for k in keys])


def slovin_size(n: int, error: float) -> int:
    """Sample size ceil(N / (1 + N e²))."""
    return int(math.ceil(n / (1.0 + n * error * error)))


def _chosen(df: DataFrame, size: Callable[[int], int], key: Sequence[str], seed: int) -> Column:
    """A condition that holds for the first ``size(rows)`` rows in the order of their hash, then of ``key``."""
    order = [seeded_hash(seed, key), *[F.col(f"`{k}`") for k in key]]
    short = F.shiftright(order[0], 11)  # as much of the hash as a double holds exactly
    last = values_at_ranks(df, [short], lambda n: [min(size(n), n) - 1] if size(n) > 0 else [])[0]
    if not last.values:
        return F.lit(False)
    # Rows that share the last short hash, nearly always one, are told apart by the rest of the order.
    tied = df.select(*[c.alias(f"o{i}") for i, c in enumerate(order)], short.alias("short")).where(F.col("short") == int(last.values[0])).drop("short")
    left = min(size(last.count), last.count) - last.smaller[0]
    limit = tied.orderBy(*tied.columns).limit(left).orderBy(*[F.desc(c) for c in tied.columns]).first()
    return F.struct(*order) <= F.struct(*[F.lit(value).cast(field.dataType) for value, field in zip(limit, tied.schema)])


def sample_n(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by ``seed``. ``key`` must identify rows."""
    return df.filter(_chosen(df, lambda rows: n, key, seed))


def sample_slovin(df: DataFrame, error: float, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Sample sized by Slovin's formula. ``key`` must identify rows."""
    return df.filter(_chosen(df, lambda rows: slovin_size(rows, error), key, seed))


def train_test_split(df: DataFrame, test_size: float, key: Sequence[str], seed: int = 42, name: str = "split") -> DataFrame:
    """Label exactly ceil(N × test_size) rows 'test' and the rest 'train', whatever the partitioning. ``key`` must identify rows."""
    test = _chosen(df, lambda rows: int(math.ceil(rows * test_size)), key, seed)
    return df.withColumn(name, F.when(test, "test").otherwise("train"))


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly min(n, group size) rows per group, chosen by ``seed``.

    A row_number filter per group; it is planned with a group limit that also
    runs before the shuffle, so a hot group sends at most ``n`` rows per map
    partition.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*[F.col(f"`{b}`") for b in by]).orderBy(seeded_hash(seed, key), *[F.col(f"`{k}`") for k in key])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def compare_sample(sample: DataFrame, population: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numeric summaries side by side, one row for each column: ``all_*`` of the population and ``sample_*``."""
    sides = []
    for prefix, df in (("all", population), ("sample", sample)):
        described = describe_numeric(df, cols)
        sides.append(described.select("column_name", *[F.col(c).alias(f"{prefix}_{c}") for c in described.columns if c != "column_name"]))
    return sides[0].join(sides[1], "column_name")
