"""Whitening of embeddings: directions without correlation, each scaled to variance one.

The directions are fitted on every distinct vector of the whole table. Each task reduces its
centred vectors to a triangular factor by QR, factors are stacked and reduced again in a
tree, and one factor of dimension x dimension remains. It holds the covariance's
eigenvectors without the covariance itself being formed, which would square all errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bidiagonal import right_singular_vectors
from quarry.session import new_output_dir

#: Steps between neighbouring whole numbers: entries are rounded down to such a part of one.
STEPS = 256
#: Entries of vectors that a task works on at once.
MOST_ENTRIES = 1 << 20
#: Factors that are stacked at once.
FAN_IN = 16
LONG = 2**63

Batches = Iterable[pa.RecordBatch]


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def _matrices(batches: Batches, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of batches with their vectors ``x`` as rows; a shorter vector is filled up with zeros."""
    rows = max(1, MOST_ENTRIES // dimension)
    for batch in batches:
        for start in range(0, len(batch), rows):
            piece = batch.slice(start, rows)
            lengths = piece["x"].value_lengths().to_numpy(zero_copy_only=False)
            matrix = np.zeros((len(piece), dimension), np.int64)
            matrix[np.arange(dimension) < lengths[:, None]] = piece["x"].flatten().to_numpy(zero_copy_only=False)
            yield piece, matrix


def _totals(vectors: DataFrame, dimension: int, part: Callable[[np.ndarray], list], kind: str) -> list:
    """The sum over all vectors of the numbers that ``part`` gives for some of them, each of type ``kind``."""

    def sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(batches, dimension):
            values = part(x)
            yield pa.record_batch({"place": pa.array(range(len(values)), pa.int32()), "total": pa.array(values, pa.decimal128(38) if kind.startswith("decimal") else pa.float64())})

    partial = vectors.mapInArrow(sums, f"place int, total {kind}")
    return [row["total"] for row in partial.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def _exact_sums(x: np.ndarray) -> list[Decimal]:
    high, low = (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)  # neither half can overflow
    return [Decimal((int(h) << 32) + int(l)) for h, l in zip(high, low)]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums without rounding: as longs where their squares add up to a long, else as Python's whole numbers."""
    largest = n * max(abs(int(x.min(initial=0))), int(x.max(initial=0))) + max(map(abs, sums))
    kind = np.int64 if largest**2 * len(sums) < LONG else object
    return x.astype(kind) * n - np.array(sums, kind)


def _triangle(vectors: DataFrame, dimension: int, n: int, sums: list[int]) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""

    def row(factor: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"factor": pa.array([factor.ravel()], pa.list_(pa.float64()))})

    def reduce(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = None
        for matrix in matrices:
            factor = np.linalg.qr(matrix if factor is None else np.vstack([factor, matrix]), mode="r")
        if factor is not None:
            yield row(factor)

    def blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from reduce((_deviations(x, n, sums) / n).astype(float) for _, x in _matrices(batches, dimension))

    def stacked(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from reduce(np.array(factor.as_py()).reshape(-1, dimension) for batch in batches for factor in batch["factor"])

    factors, parts = vectors.mapInArrow(blocks, "factor array<double>"), vectors.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        factors = factors.repartition(parts).mapInArrow(stacked, "factor array<double>")
    found = np.array(factors.first()["factor"]).reshape(-1, dimension)
    return np.vstack([found, np.zeros((dimension - len(found), dimension))])  # fewer vectors than dimensions


def whiten(vectors: DataFrame, components: int = 4, folder: str | None = None, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector along the first ``components`` directions of the covariance, largest variance first.

    Entries c become floor(256 c), the vector x. The mean and the covariance are those of the
    distinct x, n of them. One row for each vector and component: (``vec_id``, ``component``, ``n``,
    ``deviation``, ``whitened``, ``explained``, ``identity_error``). ``deviation`` is the sum of (n x - sum of all x)²
    over the dimensions, exact, or NULL where it exceeds a long. ``explained`` is the
    component's share of the variance. ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity at most, measured over all of them.

    Vectors that are NULL or hold a NULL or non-finite entry are left out. A shorter vector
    counts as having zeros in the missing places. Repeated rows come out as often as they
    are there. A direction without variance gives no rows, so a table with fewer than two
    distinct vectors gives none. Distinct vectors are written to ``folder``, by default a new one
    among the session's checkpoints. Other columns play no part.
    """
    spark = vectors.sparkSession
    folder = folder or new_output_dir(spark, "whitening")
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v")).where(_usable(F.col("v")))
    rounded = usable.select("vec_id", F.transform("v", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    rounded.select("x").distinct().write.parquet(folder)
    fitted = spark.read.schema("x array<bigint>").parquet(folder)
    n, dimension = fitted.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()

    scaled, shares, error = np.zeros((dimension, 0)), np.zeros(0), 0.0
    if n and dimension:
        sums = list(map(int, _totals(fitted, dimension, _exact_sums, "decimal(38,0)")))
        squares, directions = right_singular_vectors(_triangle(fitted, dimension, n, sums), components)
        kept = directions.shape[1]
        scaled = directions / np.sqrt(squares[:kept] / n)
        shares = squares[:kept] / (squares.sum() or 1)

        def products(x: np.ndarray) -> list[float]:
            white = (_deviations(x, n, sums) / n).astype(float) @ scaled
            return (white.T @ white).ravel().tolist()

        if kept:
            covariance = np.array(_totals(fitted, dimension, products, "double")).reshape(kept, kept) / n
            error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Batches) -> Iterator[pa.RecordBatch]:
        kept = len(shares)
        for piece, x in _matrices(batches if kept else (), max(dimension, 1)):
            away = _deviations(x, n, sums)
            far = [int(d) if d < LONG else None for d in (away * away).sum(1)]
            rows = np.repeat(np.arange(len(piece)), kept)
            yield pa.record_batch(
                {
                    "vec_id": piece["vec_id"].take(pa.array(rows)),
                    "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(piece))),
                    "deviation": pa.array(far, pa.int64()).take(pa.array(rows)),
                    "whitened": ((away / n).astype(float) @ scaled).ravel(),
                    "explained": np.tile(shares, len(piece)),
                }
            )

    kind = rounded.schema["vec_id"].dataType.simpleString()
    rows = rounded.mapInArrow(project, f"vec_id {kind}, component int, deviation bigint, whitened double, explained double")
    return rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
