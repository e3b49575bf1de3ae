"""Edge cases in which rounding, names, time zones or ties could change a result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import dates, mathx
from quarry.operators import chartdata, clean, order_stats, profile, reshape, sampling


def test_crosstab_keeps_values_that_differ_in_case_or_hold_a_dot(spark):
    pairs = [("card", "delivered")] * 3 + [("card", "Delivered"), ("slip", "in.transit"), ("slip", None), (None, "delivered")]
    found = reshape.crosstab_long(spark.createDataFrame(pairs, "t string, s string"), "t", "s", normalize="index", digits=2).collect()
    assert {(r.t, r.s): r.share for r in found} == {
        ("card", "delivered"): 0.75, ("card", "Delivered"): 0.25, ("card", "in.transit"): 0.0,
        ("slip", "delivered"): 0.0, ("slip", "Delivered"): 0.0, ("slip", "in.transit"): 1.0,
    }


def test_pivot_of_one_value_names_its_columns(spark):
    wide = reshape.pivot_multi(spark.createDataFrame([(1, "a", 2.0), (1, "b", 4.0)], "i int, c string, v double"), ["i"], "c", {"v": "mean"}, ["a", "b"])
    assert wide.columns == ["i", "a_v_mean", "b_v_mean"]


def test_elapsed_days_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [("2021-03-13 12:00:00", "2021-03-14 12:00:00", 1), ("2021-03-13 12:00:00", "2021-03-14 11:59:59", 0), ("2021-03-15 12:00:00", "2021-03-13 13:00:00", -1)]
        frame = spark.createDataFrame(times, "a string, b string, n int").select(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"), "n")
        assert all(r.d == r.n for r in frame.select(dates.elapsed_days(F.col("b"), F.col("a")).alias("d"), "n").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_recent_filter_has_no_upper_bound(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 5, 1),), (dt.date(2030, 1, 1),)], "d date")
    assert days.filter(dates.filter_recent(F.col("d"), 3, F.lit(dt.date(2024, 6, 1)))).count() == 2


def test_floor_division_of_large_numbers(spark):
    pairs = [(9007199254740993, 1), (-7, 2), (7, -2), (1, 0), (1999999, 2000000)]
    found = spark.createDataFrame(pairs, "a long, b long").select("a", "b", mathx.floor_div(F.col("a"), F.col("b")).alias("q")).collect()
    assert all(r.q == (r.a // r.b if r.b else None) for r in found)


def test_text_columns_of_nulls_are_described(spark):
    found = {r.column_name: r for r in profile.describe_categorical(spark.createDataFrame([("a", None), ("a", None)], "x string, y string")).collect()}
    assert (found["y"]["count"], found["y"].unique, found["y"].top) == (0, 0, None) and found["x"].freq == 2


def test_whole_number_columns_stay_inside_the_fences(spark):
    frame = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 4, 100, None]], "x int")
    fence = clean.iqr_bounds(frame, ["x"]).first()
    assert all(fence.lower <= r.x <= fence.upper for r in clean.replace_outliers(frame, "x").collect() if r.x is not None)
    assert [r.x for r in clean.impute_median(spark.createDataFrame([(1,), (2,), (None,)], "x int"), ["x"]).collect()] == [1, 2, 2]


def test_density_of_equal_values_is_null(spark):
    assert {r.density for r in chartdata.kde(spark.createDataFrame([(3.0,)] * 5, "x double"), "x", 5).collect()} == {None}


@pytest.mark.parametrize("by", [[], ["g"]])
def test_order_statistics_with_a_value_on_half_of_the_rows(spark, by):
    rows = [(k % 2 or None, 5.0 if k % 4 < 2 else float(k % 97)) for k in range(1000)] + [(3, None)]
    frame = spark.createDataFrame(rows, "g int, x double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    want = {tuple(r[:-1]): r.q for r in frame.groupBy(*by).agg(F.percentile("x", probs).alias("q")).collect() if r.q}
    got = {tuple(r[b] for b in by): r.q for r in order_stats.column_quantiles(frame, ["x"], probs, by).collect()}
    assert got.keys() == want.keys() and all(a == pytest.approx(b) for k in want for a, b in zip(got[k], want[k]))
    modes = {tuple(r[:-1]): r.mode for r in order_stats.modes(frame, "x", by).collect()}
    assert modes == {tuple(r[:-1]): r.m for r in frame.groupBy(*by).agg(F.mode("x", True).alias("m")).collect()}


def test_sample_has_the_exact_size_at_any_size(spark):
    rows = spark.range(5000)
    assert [sampling.sample_n(rows, n, ["id"]).distinct().count() for n in (0, 7, 4999, 9000)] == [0, 7, 4999, 5000]
