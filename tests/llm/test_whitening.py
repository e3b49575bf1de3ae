"""Whitening agrees with a dense eigenvalue solver, and its own solver with a dense one."""

import numpy as np
import pytest

from quarry.llm.bidiagonal import right_singular_vectors
from quarry.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def _random(kind):
    r = np.random.default_rng(7)
    if kind == "graded":
        return r.normal(size=(50, 20)) * np.logspace(0, -12, 20)
    if kind == "graded the other way":
        return r.normal(size=(50, 20)) * np.logspace(-12, 0, 20)
    if kind == "equal values":
        return np.diag([5.0] * 4 + [3.0] * 6 + [1.0] * 10) @ np.linalg.qr(r.normal(size=(20, 20)))[0]
    if kind == "lower rank":
        return r.normal(size=(50, 3)) @ r.normal(size=(3, 20))
    if kind == "close pairs":
        size = 21
        tridiagonal = np.diag(np.abs(np.arange(size) - 10.0) + 2) + np.diag(np.ones(size - 1), 1) + np.diag(np.ones(size - 1), -1)
        return np.linalg.cholesky(tridiagonal).T
    return {"identity": np.eye(6), "zero": np.zeros((4, 4)), "number": np.array([[3.0]])}[kind]


@pytest.mark.parametrize("kind", ["graded", "graded the other way", "equal values", "lower rank", "close pairs", "identity", "zero", "number"])
def test_singular_vectors(kind):
    matrix = np.linalg.qr(_random(kind), mode="r")
    values, vectors = right_singular_vectors(matrix, 12)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = expected[0] or 1
    assert np.abs(values - expected).max() <= 1e-13 * scale
    rank = (expected > 1e-25 * scale).sum()
    assert vectors.shape[1] == min(12, rank)
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max(initial=0) < 1e-13
    assert np.abs(matrix.T @ matrix @ vectors - vectors * values[: vectors.shape[1]]).max(initial=0) < 1e-13 * scale


def test_same_as_dense_solver(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    twice = vectors.union(vectors.where("vec_id % 3 = 0"))  # repeated vectors count once in the fit
    got = whiten(twice.repartition(40)).toPandas().sort_values(["vec_id", "component"]).drop_duplicates(["vec_id", "component"])
    rows = vectors.orderBy("vec_id").toPandas()
    x = np.floor(256 * np.array(rows.embedding.tolist(), float))
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    white = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.allclose(got.explained[:4], values[:-5:-1] / values.sum(), rtol=1e-10)
    n, sums = len(distinct), distinct.astype(int).sum(0)
    assert (got.deviation.to_numpy()[::4] == ((n * x.astype(int) - sums) ** 2).sum(1)).all()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-10


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [])], []),
        ([(1, [1.0, 2.0])], []),  # a single vector has no direction
        ([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0])], [(1, 65536, 1.0), (1, 65536, 1.0), (2, 65536, 1.0)]),
        ([(None, [3e38, 1.0]), (2, [0.0, 1.0])], [(None, None, 1.0), (2, None, 1.0)]),
    ],
)
def test_odd_rows(spark, rows, expected):
    found = whiten(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS component", "2 AS x")).collect()
    assert sorted(((row.vec_id, row.deviation, round(abs(row.whitened), 9)) for row in found), key=str) == sorted(expected, key=str)
