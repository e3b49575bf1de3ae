"""Values at given ranks of whole columns, found by narrowing instead of sorting.

Each pass counts the values in a fixed number of equal steps between two bounds and
keeps the steps that hold a wanted rank, with the smallest and the largest value in
them as new bounds. A pass is one scan with a small grouped count, so nothing is
sorted or written, and the driver receives a bounded number of counts. A few passes
reach single values, however many rows there are.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps between two bounds.
STEPS = 512
INFINITY = float("inf")


class _Span(NamedTuple):
    """The values from ``low`` to ``high`` of a column, and how many values come before them.

    In a ``crowded`` one, most values lie close together: it is cut by their orders of magnitude.
    """

    low: float
    high: float
    before: int
    crowded: bool = False


class Ranked(NamedTuple):
    """Number of non-NULL values of a column, its values at the wanted ranks, and how many values are smaller than each of these."""

    count: int
    values: list[float]
    smaller: list[int]


def _magnitude(value: float) -> float:
    """A number between -2200 and 2200 that grows with the logarithm of ``value``."""
    return math.copysign(math.log2(abs(value)) + 1100, value) if value else 0.0


def _step(value: Column, span: _Span) -> Column:
    """Which step of ``span`` a value is in; it never decreases with the value."""
    if span.crowded:
        low, high = _magnitude(span.low), _magnitude(span.high)
        value = F.when(value == 0, 0.0).otherwise(F.signum(value) * (F.log2(F.abs(value)) + 1100))
    else:
        low, high, value = span.low / 2, span.high / 2, value / 2  # halves keep the width finite
    if low == high:  # neighbouring numbers
        return F.when(value > low, 1).otherwise(0)
    return F.least(F.greatest(F.floor((value - low) / (high - low) * STEPS), F.lit(0)), F.lit(STEPS - 1)).cast("int")


def _number(value: float) -> Column:
    return F.lit(float(value))


def values_at_ranks(df: DataFrame, columns: Sequence[Column], ranks: Callable[[int], Sequence[int]]) -> list[Ranked]:
    """For each column its number of values n and the values at ``ranks(n)``, counted from 0 in ascending order.

    NULLs do not count, NaN comes after all other numbers. A rank outside 0 to n - 1 is an
    error; ``ranks`` isn't asked for a column without values.
    """
    values = df.select(*[c.cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    finite = [F.when(~F.isnan(v) & (F.abs(v) < INFINITY), v) for v in (F.col(f"v{i}") for i in range(len(columns)))]
    sums = []
    for i, v in enumerate(finite):
        sums += [F.count(f"v{i}"), F.count_if(F.col(f"v{i}") == -INFINITY), F.count(v), F.count_if(F.col(f"v{i}") == INFINITY), F.min(v), F.max(v)]
    row = list(values.agg(*sums).first())

    found: list[dict[int, tuple[float, int]]] = [{} for _ in columns]
    wanted: list[list[int]] = []
    open_: dict[tuple[int, _Span], list[int]] = {}
    counts = []
    for i in range(len(columns)):
        n, lowest, middle, highest, low, high = row[6 * i : 6 * i + 6]
        counts.append(n)
        wanted.append(list(ranks(n)) if n else [])
        for rank in wanted[i]:
            if not 0 <= rank < n:
                raise ValueError(f"rank {rank} of {n} values")
            if rank < lowest:
                found[i][rank] = -INFINITY, 0
            elif rank >= lowest + middle:
                most = lowest + middle + highest
                found[i][rank] = (INFINITY, lowest + middle) if rank < most else (float("nan"), most)
            else:
                open_.setdefault((i, _Span(low, high, lowest)), []).append(rank)

    while True:
        for (i, span), inside in list(open_.items()):
            if span.low == span.high:
                found[i].update(dict.fromkeys(inside, (span.low, span.before)))
                del open_[i, span]
        if not open_:
            return [Ranked(n, *([found[i][rank][part] for rank in wanted[i]] for part in (0, 1))) for i, n in enumerate(counts)]
        spans = list(open_)
        places = []
        for i in sorted({i for i, _ in spans}):
            value, place = F.col(f"v{i}"), F.lit(None).cast("int")
            for number, (of, span) in enumerate(spans):
                if of == i:
                    place = F.when(value.between(_number(span.low), _number(span.high)), _step(value, span) + number * STEPS).otherwise(place)
            places.append(F.struct(place.alias("place"), value.alias("value")))
        stacked = values.select(F.explode(F.array(*places)).alias("x")).select("x.*").where("place IS NOT NULL")
        steps = stacked.groupBy("place").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        narrower: dict[tuple[int, _Span], list[int]] = {}
        for number, (i, span) in enumerate(spans):
            own = sorted(step for step in steps if step.place // STEPS == number)
            before = list(accumulate((step.n for step in own), initial=span.before))
            for rank in open_[i, span]:
                at = bisect_right(before, rank) - 1
                crowded = not span.crowded and 2 * own[at].n > before[-1] - span.before
                narrower.setdefault((i, _Span(own[at].low, own[at].high, before[at], crowded)), []).append(rank)
        open_ = narrower


def quantiles_of(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> list[list[float] | None]:
    """Quantiles of each column by linear interpolation at ``(n - 1)p``; None for a column without values."""

    def ranks(n: int) -> list[int]:
        return [rank for p in probs for rank in (int((n - 1) * p), min(int((n - 1) * p) + 1, n - 1))]

    out: list[list[float] | None] = []
    for n, values, _ in values_at_ranks(df, [F.col(f"`{c}`") for c in cols], ranks):
        parts = [(n - 1) * p - int((n - 1) * p) for p in probs]
        between = lambda low, high, part: low + (high - low) * part if part else low
        out.append([between(*pair, part) for *pair, part in zip(values[::2], values[1::2], parts)] if n else None)
    return out
