"""Ranks by narrowing, scores, pairs of items and CSV files against plain Python."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators.features import rank_scores
from quarry.operators.pairs import shared_groups, top_pairs
from quarry.operators.sampling import sample_n
from quarry.operators.selection import quantiles_of, values_at_ranks
from quarry.sources.files import scan_csv, sink_csv

INF = math.inf
R = random.Random(5)
COLUMNS = {
    "normal": [R.gauss(0, 1) for _ in range(3000)],
    "ties and far values": [R.choice([1.0, 2.0, 3.0, 1e300, -1e300]) for _ in range(3000)],
    "all magnitudes": [R.choice([1, -1]) * 10 ** R.uniform(-300, 300) for _ in range(3000)],
    "smallest numbers": [5e-324 * R.randrange(9) for _ in range(300)],
    "not finite": [R.choice([INF, -INF, 0.1, None]) for _ in range(300)],
    "one": [7.0],
}


@pytest.mark.parametrize("kind", COLUMNS)
def test_values_at_ranks(spark, kind):
    values = sorted(x for x in COLUMNS[kind] if x is not None)
    df = spark.createDataFrame([(x,) for x in COLUMNS[kind]], "x double")
    ranks = sorted({0, len(values) // 7, len(values) // 2, len(values) - 1})
    found = values_at_ranks(df, [F.col("x"), -F.col("x")], lambda n: ranks)
    assert found[0] == (len(values), [values[r] for r in ranks], [values.index(values[r]) for r in ranks])
    assert found[1].values == [-values[-1 - r] for r in ranks]


def test_quantiles_without_values_and_with_nan(spark):
    df = spark.createDataFrame([(None, math.nan), (None, 1.0)], "a double, b double")
    none, some = quantiles_of(df, ["a", "b"], [0.0, 1.0])
    assert none is None and some[0] == 1.0 and math.isnan(some[1])


@pytest.mark.parametrize("n", [1, 4, 5, 23, 200])
def test_rank_scores(spark, n):
    rows = [(i, R.choice([None, 1.0, 2.0, 2.5, 9.0])) for i in range(n)]
    got = {r.i: r.s for r in rank_scores(spark.createDataFrame(rows, "i int, x double"), {"s": F.col("x")}).collect()}
    value = lambda x: -INF if x is None else x
    assert got == {i: 1 + 5 * sum(value(y) < value(x) for _, y in rows) // n for i, x in rows}


def test_sample_is_exact_when_hashes_are_cut_short(spark):
    rows = spark.range(500).selectExpr("id", "CAST(id % 3 AS string) AS part")
    for n in (0, 1, 250, 499, 500, 600):
        assert sample_n(rows, n, ["part", "id"]).count() == min(n, 500)


def test_pairs_of_a_very_long_group_and_of_many_short_ones(spark):
    groups = {0: range(700), 1: range(100, 900)} | {g: R.sample(range(900), R.randrange(9)) for g in range(2, 400)}
    rows = [(g, f"p{i:03}") for g, items in groups.items() for i in items]
    counts = Counter(pair for items in groups.values() for pair in combinations(sorted(f"p{i:03}" for i in items), 2))
    df = spark.createDataFrame(rows + rows[:50] + [(None, "p001"), (1, None)], "g int, i string")
    cells = df.dropna().distinct().select(F.col("g").alias("group"), F.col("i").alias("item"))
    assert {(r.item_a, r.item_b): r.groups for r in shared_groups(cells).collect()} == counts
    best = top_pairs(df, F.col("g"), F.col("i"), 20).orderBy("rank").collect()
    assert [((r.item_a, r.item_b), r.groups) for r in best] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]
    sizes = Counter(item for _, item in rows)
    assert all((r.groups_a, r.groups_b, r.all_groups) == (sizes[r.item_a], sizes[r.item_b], len({g for g, _ in rows})) for r in best)


def test_fewer_pairs_than_wanted(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "g int, i string")
    assert [(r.item_a, r.item_b) for r in top_pairs(df, F.col("g"), F.col("i"), 20).collect()] == [("a", "b")]
    assert top_pairs(df.limit(0), F.col("g"), F.col("i"), 20).collect() == []


# Made up for the test: texts that CSV readers often change.
TEXTS = [
    None, "", " ", " a ", "a,b", '"', 'say "hi"', '""', "\\", '\\"', "a\\", "a\nb", "a\r\nb", "a\rb", "\n", "\t", "#N/A", "# a", "NA", "NA ", "xNULL", "é漢字😀",
    "'", ";", '",\n"', "\\n", "null,", "﻿x", "1e5",
]


@pytest.mark.parametrize("missing", [(), ("", "NA", "#N/A")])
def test_csv_keeps_every_value(spark, tmp_path, missing):
    numbers = [0.1, -0.0, 1e-300, 123456789.123456789, INF, None, 5e-324, 2.0]
    rows = [(i, text, numbers[i % 8], TEXTS[-i]) for i, text in enumerate(TEXTS)] + [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "i long, `a text` string, x double, b string")
    sink_csv(df, f"{tmp_path}/csv", rows_per_file=5)
    read = scan_csv(spark, f"{tmp_path}/csv", df.schema, missing)
    gone = lambda text: None if text in missing else text
    assert read.schema == df.schema
    assert Counter(map(tuple, read.collect())) == Counter((i, gone(a), x, gone(b)) for i, a, x, b in rows)


def test_scores_five_and_one_have_different_segments(spark, sf001):
    from quarry.plans.retail import retail_customer_segments

    rows = retail_customer_segments(spark, sf001).collect()
    segments = {(r.r_score, r.f_score, r.m_score): set() for r in rows}
    for r in rows:
        segments[r.r_score, r.f_score, r.m_score].add(r.segment)
    assert all(len(labels) == 1 for labels in segments.values())
    assert segments.get((5, 5, 5), {"best"}).isdisjoint(segments.get((1, 1, 1), {"worst"}))


def test_corrections_twice_change_nothing(spark):
    from quarry.plans.retail import correct_lines

    # Made up for the test: lines with NULLs in each column that a correction looks at.
    rows = [("POST", 1.0, "X"), ("post", 1.0, "Unspecified"), (None, 2.0, None), ("A", 0.0, "X"), ("A", None, "unspecified"), ("A", None, "unspecified")]
    once = correct_lines(spark.createDataFrame(rows, "stock_code string, unit_price double, country string"))
    expected = [("post", 1.0, None), (None, 2.0, None), ("A", None, "unspecified"), ("A", None, "unspecified")]
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, correct_lines(once).collect())) == Counter(expected)
