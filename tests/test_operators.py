"""Operators on small tables built here, including odd rows (NULLs, ties, repeats)."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions import dates, mathx, nested, text
from quarry.operators import clean, features, profile, ranking, reshape, sampling, stats


@pytest.fixture()
def values(spark):
    return spark.createDataFrame([(float(v),) for v in [8, 2, 5, 3, 5, 7, 7, 9, 2, 9, 8]], "x double")


def test_quantiles_and_dispersion(values):
    q = {r.p: r.value for r in stats.quantiles(values, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: 4.0, 0.5: 7.0, 0.75: 8.0}
    d = stats.dispersion(values, "x").collect()[0]
    assert math.isclose(d.var_pop, 6.446281, rel_tol=1e-6) and math.isclose(d.var_samp, 7.090909, rel_tol=1e-6)
    c = stats.central_tendency(values, "x").collect()[0]
    assert math.isclose(c.mean, 5.909091, rel_tol=1e-6) and c.median == 7.0 and c.mode == 2.0 and c.skew_direction == "left"


def test_normal_probabilities(spark):
    df = spark.createDataFrame([(100.0, 15.0)], "m double, s double")
    r = df.select(
        stats.normal_probability(F.lit(100.0), F.lit(115.0), F.col("m"), F.col("s")).alias("a"),
        stats.normal_probability(F.lit(120.0), F.lit(140.0), F.col("m"), F.col("s")).alias("b"),
        stats.normal_probability(F.lit(3.0), None, F.lit(0.0), F.lit(1.0)).alias("c"),
    ).collect()[0]
    assert round(r.a, 6) == 0.341345 and round(r.b, 6) == 0.087381 and round(r.c, 6) == 0.001350
    assert round(mathx.normal_critical(0.05, 2), 6) == 1.959964


def test_normal_ppf_matches_reference(spark):
    ps = [1e-10, 1e-4, 0.02, 0.3, 0.5, 0.8, 0.99, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    for r in df.select("p", mathx.normal_ppf(F.col("p")).alias("z")).collect():
        assert math.isclose(r.z, NormalDist().inv_cdf(r.p), rel_tol=1e-12, abs_tol=1e-12)


def test_t_and_f_closed_forms(spark):
    df = spark.createDataFrame([(1.7, 1), (-2.3, 2)], "t double, df int")
    for r in df.select("t", "df", mathx.t_two_sided_p(F.col("t"), F.col("df")).alias("p")).collect():
        want = 1 - (2 / math.pi) * math.atan(abs(r.t)) if r.df == 1 else 1 - abs(r.t) / math.sqrt(r.t ** 2 + 2)
        assert math.isclose(r.p, want, rel_tol=1e-10)


def test_expected_value_and_slovin(spark):
    df = spark.createDataFrame([(0.0, 0.6), (50000.0, 0.3), (100000.0, 0.1)], "v double, w double")
    assert math.isclose(stats.expected_value(df, "v", "w").collect()[0].expected, 25000.0)
    assert [sampling.slovin_size(1000, e) for e in (0.05, 0.025, 0.01)] == [286, 616, 910]


def test_bin_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 0.0, 16.0, 32.0, 33.0]], "x double")
    got = [r.b for r in df.select(features.bin_edges(F.col("x"), [-5, 0, 16, 27, 32], ["b0", "b1", "b2", "b3"]).alias("b")).collect()]
    assert got == [None, "b0", "b1", "b3", None]


def test_bin_thresholds_cover_every_value(spark):
    df = spark.createDataFrame([(v,) for v in [None, 19.0, 20.0, 21.0]], "x double")
    got = [r.b for r in df.select(features.bin_thresholds(F.col("x"), [20], ["young", "adult"], missing="unknown").alias("b")).collect()]
    assert got == ["unknown", "young", "adult", "adult"]


@pytest.fixture()
def tied(spark):
    # Made-up scores with ties, NULL groups and one group holding most rows.
    rows = [(i, "hot" if i % 3 else ("g%d" % (i % 5) if i % 7 else None), float(i % 11)) for i in range(400)]
    return spark.createDataFrame(rows, "id int, g string, score double")


def test_global_rank_matches_window(tied):
    got = ranking.global_rank(tied.repartition(5), [("score", False)], tie_break=["id"])
    w = Window.orderBy(F.col("score").desc())
    want = tied.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
                       F.row_number().over(Window.orderBy(F.col("score").desc(), "id")).alias("n"))
    joined = got.join(want, "id")
    assert joined.filter((F.col("rnk") != F.col("r")) | (F.col("dense_rnk") != F.col("d")) | (F.col("row_num") != F.col("n"))).count() == 0
    assert joined.count() == 400


def test_lag_and_sequence_match_window(tied):
    w = Window.partitionBy("g").orderBy("score", "id")
    want = tied.select("id", F.lag("score", 1).over(w).alias("l1"), F.lag("score", 2).over(w).alias("l2"),
                       F.row_number().over(w).alias("s"))
    lag = ranking.lag_in_group(tied.repartition(7), ["g"], ["score", "id"], "score", [1, 2], ["p1", "p2"])
    seq = ranking.sequence_in_group(tied.repartition(3), ["g"], ["score", "id"], "seq")
    j = lag.join(seq.select("id", "seq"), "id").join(want, "id")
    bad = j.filter(~F.col("p1").eqNullSafe(F.col("l1")) | ~F.col("p2").eqNullSafe(F.col("l2")) | (F.col("seq") != F.col("s")))
    assert bad.count() == 0 and j.count() == 400


def test_global_cumsum(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(1, 301)], "k int, v int")
    out = ranking.global_cumsum(df.repartition(6), ["k"], "v", "c").orderBy("k").collect()
    run = 0
    for r in out:
        run += r.v
        assert r.c == run


def test_top_k_per_group_and_sample(tied):
    top = ranking.top_k_per_group(tied, ["g"], [F.col("score").desc(), F.col("id")], 2)
    assert top.groupBy("g").count().filter(F.col("count") > 2).count() == 0
    s1 = sorted(r.id for r in sampling.sample_n(tied, 37, ["id"], 7).collect())
    s2 = sorted(r.id for r in sampling.sample_n(tied.repartition(9), 37, ["id"], 7).collect())
    assert s1 == s2 and len(s1) == 37


def test_keep_first_and_mark_duplicates(spark):
    # Made-up lines: the same key entered three times, one NULL key entered twice.
    rows = [(1, "a", 3), (2, "a", 1), (3, "a", 2), (4, None, 5), (5, None, 4), (6, "b", 1)]
    df = spark.createDataFrame(rows, "id int, k string, o int")
    first = {r.k: r.id for r in clean.keep_first(df, ["k"], [F.col("o")]).collect()}
    assert first == {"a": 2, None: 5, "b": 6}
    marks = {r.id: r.copy_no for r in clean.mark_duplicates(df, ["k"], [F.col("o")]).collect()}
    assert marks == {2: 1, 3: 2, 1: 3, 5: 1, 4: 2, 6: 1}


def test_impute_and_fences(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (None, "y", None), (3, "x", 100.0), (4, None, 3.0)], "i int, s string, d double")
    filled = clean.impute_by_type(df).collect()
    assert all(v is not None for r in filled for v in r)
    assert [r.i for r in filled][1] == 3 and [r.s for r in filled][3] == "x"
    kept = clean.iqr_filter(spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "x double"), ["x"])
    assert sorted(r.x for r in kept.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_profiles(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("a", 1.0)], "s string, d double")
    miss = {r.column_name: r.missing for r in profile.profile_missing(df).collect()}
    assert miss == {"s": 0, "d": 1}
    cat = profile.describe_categorical(df).collect()[0]
    assert (cat["count"], cat["unique"], cat.top, cat.freq) == (4, 2, "a", 3)
    dup = profile.profile_duplicates(df).collect()[0]
    assert (dup.rows, dup.distinct_rows, dup.surplus_copies) == (4, 3, 1)
    kinds = {r.column_name: r.kind for r in profile.classify_columns(df).collect()}
    assert kinds == {"s": "nominal", "d": "continuous"}


def test_reshape_round_trip(spark):
    df = spark.createDataFrame([("r1", "c1"), ("r1", "c2"), ("r2", "c1"), ("r1", "c1")], "r string, c string")
    long = {(r.r, r.c): r.share for r in reshape.crosstab_long(df, "r", "c", normalize="index", digits=2).collect()}
    assert long == {("r1", "c1"): 0.67, ("r1", "c2"): 0.33, ("r2", "c1"): 1.0, ("r2", "c2"): 0.0}
    wide = spark.createDataFrame([(1, 1.0, None)], "id int, a double, b double")
    assert reshape.melt(wide, ["id"], ["a", "b"]).count() == 2


def test_scalar_functions(spark):
    df = spark.createDataFrame([("  Hello World \t", -7, 2, "7/4/2021 9:05", "2/30/2021")], "s string, a int, b int, t string, d string")
    r = df.select(
        text.normalize_text(F.col("s")).alias("n"), mathx.floor_div(F.col("a"), F.col("b")).alias("q"),
        mathx.floor_mod(F.col("a"), F.col("b")).alias("m"), dates.parse_mdy_hm(F.col("t")).alias("ts"),
        dates.parse_mdy(F.col("d")).alias("bad"), text.str_left(F.lit("abcdef"), -2).alias("l"),
        mathx.clip(F.lit(None).cast("double"), 0, 1).alias("c"),
    ).collect()[0]
    assert (r.n, r.q, r.m, r.bad, r.l, r.c) == ("hello world", -4, 1, None, "abcd", None)
    assert str(r.ts) == "2021-07-04 09:05:00"


def test_nested_helpers(spark):
    df = spark.createDataFrame([([3, 1, 3, 2],)], "a array<int>")
    r = df.select(
        nested.array_get(F.col("a"), -1).alias("last"), nested.array_slice(F.col("a"), 1, 3).alias("sl"),
        nested.array_remove_first(F.col("a"), F.lit(3)).alias("rm"), nested.array_count(F.col("a"), F.lit(3)).alias("n3"),
        nested.array_index_of(F.col("a"), F.lit(9)).alias("none"),
    ).collect()[0]
    assert (r.last, r.sl, r.rm, r.n3, r.none) == (2, [1, 3], [1, 3, 2], 2, -1)


def test_histogram_and_kde_laws(spark):
    df = spark.createDataFrame([(float(v),) for v in range(100)], "x double")
    histogram = __import__("quarry.operators.chartdata", fromlist=["histogram"]).histogram(df, ["x"], 7).collect()
    assert len(histogram) == 7 and sum(r["count"] for r in histogram) == 100
    k = __import__("quarry.operators.chartdata", fromlist=["kde"]).kde(df, "x", 200).orderBy("point").collect()
    step = k[1].x - k[0].x
    assert abs(sum(r.density for r in k) * step - 1.0) < 0.01


def test_matrix_product_and_transpose(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)], "i int, j int, value double")
    from quarry.functions.nested import matrix_product, matrix_transpose

    got = {(r.i, r.j): r.value for r in matrix_product(a, matrix_transpose(a)).collect()}
    assert got == {(0, 0): 5.0, (0, 1): 11.0, (1, 0): 11.0, (1, 1): 25.0}


def test_empirical_distribution_and_describe_all(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (2, None), (None, "b")], "v int, s string")
    d = {r.value: (r["count"], r.pmf, r.cdf) for r in stats.empirical_distribution(df, "v").collect()}
    assert d == {1: (1, 1 / 3, 1 / 3), 2: (2, 2 / 3, 1.0)}
    assert {r.column_name for r in profile.describe_all(df).collect()} == {"v", "s"}


def test_trend_and_calendar(spark):
    from quarry.operators.aggregate import calendar_profile, sales_trend

    df = spark.sql("SELECT TIMESTAMP_NTZ'2021-01-04 09:00:00' AS ts, 2.0 AS x UNION ALL SELECT TIMESTAMP_NTZ'2021-01-31 20:00:00', 3.0")
    assert [r.total for r in sales_trend(df, "ts", "x", "month").collect()] == [5.0]
    parts = {r.day_part: r.total for r in calendar_profile(df, "ts", "x", "day_part").collect()}
    assert parts == {"Pagi": 2.0, "Malam": 3.0}


def test_pandas_udf_escape_hatches(spark):
    from quarry.operators import udf

    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0)], "g int, x double")
    doubled = df.select(udf.apply_scalar(F.col("x"), lambda s: s * 2, "double").alias("y")).collect()
    assert sorted(r.y for r in doubled) == [2.0, 6.0, 10.0]
    med = {r.g: r.m for r in udf.apply_aggregate(df, ["g"], "x", lambda s: float(s.median()), "double", "m").collect()}
    assert med == {1: 2.0, 2: 5.0}
    rows = udf.apply_rows(df, lambda p: p.assign(x=p.x + 1), "g int, x double").collect()
    assert sorted(r.x for r in rows) == [2.0, 4.0, 6.0]


def test_quantiles_match_percentile(tied):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in stats.quantiles(tied.repartition(6), ["score"], probs, ["g"]).collect()}
    want = {(r.g, p): v for r in tied.groupBy("g").agg(F.percentile("score", probs).alias("q")).collect() for p, v in zip(probs, r.q)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12, abs_tol=1e-12) for k in want)


def test_qq_points_of_one_frequent_value_are_shared_by_tasks(spark):
    from quarry.operators.chartdata import qq_normal

    n = 100_000
    prices = spark.range(n).select(F.when(F.col("id") % 2 == 0, 5.0).otherwise(F.col("id") % 10 + 0.5).alias("price"))
    points = qq_normal(prices, "price").withColumn("task", F.spark_partition_id()).select("position", "sample", "task").toPandas()
    expected = sorted(5.0 if i % 2 == 0 else i % 10 + 0.5 for i in range(n))
    assert points.sort_values("position")["sample"].tolist() == expected
    assert sorted(points["position"]) == list(range(1, n + 1))
    assert points["task"].value_counts().max() < 0.3 * n
