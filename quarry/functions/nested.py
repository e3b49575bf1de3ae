"""Array, map and struct expressions (positions are zero-based in this API)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_get(col: Column, pos: int) -> Column:
    """Element at zero-based ``pos``; negative counts from the end; NULL if absent."""
    idx = pos + 1 if pos >= 0 else pos
    return F.try_element_at(col, F.lit(idx))


def array_slice(col: Column, start: int, stop: int | None = None) -> Column:
    """Python-style ``a[start:stop]`` for non-negative bounds."""
    n = F.size(col)
    stop_c = n if stop is None else F.least(F.lit(stop), n)
    length = F.greatest(stop_c - F.lit(start), F.lit(0))
    return F.slice(col, F.lit(start + 1), length)


def array_insert_at(col: Column, pos: int, value: Column) -> Column:
    return F.array_insert(col, F.lit(pos + 1), value)


def array_remove_first(col: Column, value: Column) -> Column:
    """Drop only the first element equal to ``value`` (``array_remove`` drops all)."""
    first = F.array_position(col, value)
    return F.filter(col, lambda x, i: (first == 0) | (i != first - 1))


def array_index_of(col: Column, value: Column) -> Column:
    """Zero-based first position, or -1 when absent."""
    return F.array_position(col, value) - 1


def array_count(col: Column, value: Column) -> Column:
    return F.size(F.filter(col, lambda x: x == value))


def array_sum(col: Column) -> Column:
    return F.aggregate(col, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))


def array_mean(col: Column) -> Column:
    return F.try_divide(array_sum(col), F.size(F.filter(col, lambda x: x.isNotNull())).cast("double"))


def array_sum_where(col: Column, pred) -> Column:
    return array_sum(F.filter(col, pred))


def array_symmetric_difference(a: Column, b: Column) -> Column:
    return F.array_union(F.array_except(a, b), F.array_except(b, a))


def vector_add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def vector_scale(a: Column, k) -> Column:
    return F.transform(a, lambda x: x * F.lit(k))


def map_upsert(col: Column, other: Column) -> Column:
    """Entries of ``other`` replace or add to those of ``col`` (no duplicate-key error)."""
    keep = F.map_filter(col, lambda k, v: ~F.array_contains(F.map_keys(other), k))
    return F.map_concat(keep, other)


def map_remove(col: Column, keys: list) -> Column:
    ks = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(col, lambda k, v: ~F.array_contains(ks, k))


def matrix_transpose(m):
    """Transpose a matrix stored as an (i, j, value) table."""
    from pyspark.sql import functions as G

    return m.select(G.col("j").alias("i"), G.col("i").alias("j"), "value")


def matrix_product(left, right):
    """Product of two (i, j, value) tables: join on the inner index, sum per cell.

    Sparse cells simply have no row; the join and grouped sum are ordinary
    shuffles, so the matrices need not fit in one task.
    """
    from pyspark.sql import functions as G

    a = left.select(G.col("i"), G.col("j").alias("k"), G.col("value").alias("a"))
    b = right.select(G.col("i").alias("k"), G.col("j"), G.col("value").alias("b"))
    return a.join(b, "k").groupBy("i", "j").agg(G.sum(G.col("a") * G.col("b")).alias("value"))
