"""Windows over whole tables and co-moments against plain Python."""

import random

import pandas as pd
import pytest

from quarry.operators import ranking, stats, windows

R = random.Random(11)
ROWS = [(i, R.choice([None, 1, 1, 1, 2, 3]), R.randrange(40), R.choice([None, 1.0, 2.5, 4.0])) for i in range(900)]
SCHEMA = "i int, g int, t int, v double"


def _expected_lag(n):
    groups: dict = {}
    for i, g, t, v in sorted(ROWS, key=lambda row: (row[2], row[0])):
        groups.setdefault(g, []).append((i, v))
    return {i: rows[at - n][1] if at >= n else None for rows in groups.values() for at, (i, _) in enumerate(rows)}


@pytest.mark.parametrize("partitions", ["1", "8", "300"])  # 300: ranges are shorter than the reach
def test_windows_over_ranges(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(ROWS, SCHEMA)
        lagged = ranking.lag_in_group(df, ["g"], ["t", "i"], "v", [1, 5], ["one", "five"]).collect()
        assert {r.i: r.one for r in lagged} == _expected_lag(1) and {r.i: r.five for r in lagged} == _expected_lag(5)
        table = pd.DataFrame(ROWS, columns=["i", "g", "t", "v"]).sort_values(["t", "i"])
        means = windows.moving_average(df, "t", ["t", "i"], 4).toPandas().set_index("i").moving_avg
        assert (means.sort_index() - table.set_index("i").t.rolling(4, min_periods=1).mean().sort_index()).abs().max() < 1e-9
        totals = windows.running_total(df, "i", ["t"]).toPandas()
        sums = table.groupby("t").i.sum().cumsum()
        assert len(totals) == len(ROWS) and (totals.running_total == totals.t.map(sums)).all()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pairs_of_columns_over_rows_that_have_both(spark):
    pick = lambda *values: R.choice([None, *values])
    rows = [(1e6 + R.gauss(0, 1), pick(1.0, 5.0), 0.1 + 0.2, pick(3.3), R.randrange(9) if i % 2 else None, 1.0 if i % 2 else 2.0) for i in range(500)]
    names = ["a", "b", "constant", "constant or null", "odd rows", "constant on odd rows"]
    table = pd.DataFrame(rows, columns=names).astype(float)
    got = stats.pair_matrix(spark.createDataFrame(rows, ", ".join(f"`{n}` {'int' if n == 'odd rows' else 'double'}" for n in names)), names, True, True).collect()
    assert len(got) == len(names) ** 2
    for row in got:
        both = table[[row.x, row.y]].dropna()
        x, y = both.iloc[:, 0], both.iloc[:, 1]
        assert row.cov == pytest.approx(((x - x.mean()) * (y - y.mean())).sum() / (len(x) - 1), rel=1e-9, abs=1e-12)
        varies = x.nunique() > 1 and y.nunique() > 1
        assert row.r == (pytest.approx(x.corr(y) if row.x != row.y else 1.0, rel=1e-9, abs=1e-12) if varies else None)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [row.r for row in stats.correlation_matrix(empty, ["i", "v"]).collect()] == [None] * 4
