"""Range joins and kernel densities against plain sums and comparisons."""

import datetime
import math
import random

import numpy as np
import pytest

from quarry.operators.chartdata import kde

R = random.Random(2)


@pytest.mark.parametrize("far", [0.0, 1e3, 1e9])
def test_density_is_the_sum_over_all_values(spark, far):
    values = np.array([R.gauss(5, 2) for _ in range(400)] + [1.0] * 50 + [far])
    got = kde(spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double"), "v", 60).orderBy("point").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 60)
    expected = np.exp(-0.5 * ((grid[:, None] - values) / h) ** 2).sum(1) / math.sqrt(2 * math.pi) / len(values) / h
    assert np.allclose([r.x for r in got], grid, rtol=1e-12) and np.allclose([r.density for r in got], expected, rtol=1e-9, atol=1e-300)


def test_density_without_spread(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert {r.density for r in kde(df, "v").collect()} == {None} and kde(df.limit(0), "v").count() == 0
