"""Item-level features and distributions: scaling, histograms, bins, splits,
outlier fences, covariance, quantiles, densities and Q-Q points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.mathx import AS241_A, AS241_B, AS241_C, AS241_D, AS241_E, AS241_F
from quarry.operators import chartdata, clean, features, stats
from quarry.operators.order_stats import column_quantiles, modes, null_safe_join
from quarry.operators.ranking import global_cumsum
from quarry.operators.sampling import compare_sample, sample_slovin, train_test_split
from quarry.plans.common import ITEMS_WITH_CATEGORY_SQL, items_with_category
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

SCALED_FEATURES = ["price_scaled", "freight_scaled", "total_scaled", "item_id_scaled"]


def _items_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "mkt_order_items")
    return items.select(
        "order_id", "order_item_id", "price", "freight_value", (F.col("price") + F.col("freight_value")).alias("total")
    )


def item_standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / population sd of price, freight, line total and item number."""
    base = _items_with_total(spark, data_dir)
    cols = ["price", "freight_value", "total", "order_item_id"]
    params = features.standard_fit(base, cols, ddof=0)
    return features.standard_apply(base, params, cols, SCALED_FEATURES)


_SCALED_SQL = """
WITH b AS (SELECT order_id, order_item_id, price, freight_value, price + freight_value AS total FROM mkt_order_items),
s AS (SELECT AVG(price) AS m0, STDDEV_POP(price) AS s0, AVG(freight_value) AS m1, STDDEV_POP(freight_value) AS s1,
             AVG(total) AS m2, STDDEV_POP(total) AS s2, AVG(order_item_id) AS m3, STDDEV_POP(order_item_id) AS s3 FROM b),
z AS (SELECT b.*,
  (price - m0) / CASE WHEN s0 = 0 THEN 1 ELSE s0 END AS price_scaled,
  (freight_value - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS freight_scaled,
  (total - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS total_scaled,
  (order_item_id - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS item_id_scaled
  FROM b, s)
"""

ITEM_STANDARD_SCALING_SQL = _SCALED_SQL + "SELECT * FROM z"


def scaled_item_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty-bin histograms of the four standardized item features (long form)."""
    return chartdata.histogram(item_standard_scaling(spark, data_dir), SCALED_FEATURES, bins)


SCALED_ITEM_HISTOGRAMS_SQL = _SCALED_SQL + """,
l AS (""" + " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS x FROM z" for f in SCALED_FEATURES) + """),
r AS (SELECT feature, MIN(x) AS mn, MAX(x) AS mx FROM l GROUP BY 1),
c AS (SELECT l.feature,
        CAST(CASE WHEN r.mx > r.mn THEN LEAST(FLOOR((l.x - r.mn) / (r.mx - r.mn) * 30), 29) ELSE 0 END AS INTEGER) AS bin,
        COUNT(*) AS n
      FROM l JOIN r ON l.feature = r.feature WHERE l.x IS NOT NULL GROUP BY 1, 2)
SELECT r.feature, CAST(g.bin AS INTEGER) AS bin, r.mn + g.bin * ((r.mx - r.mn) / 30) AS lo, r.mn + (g.bin + 1) * ((r.mx - r.mn) / 30) AS hi,
       COALESCE(c.n, 0) AS count
FROM r CROSS JOIN range(30) g(bin) LEFT JOIN c ON c.feature = r.feature AND c.bin = g.bin
"""


def item_total_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _items_with_total(spark, data_dir).select("order_id", "order_item_id", "total")
    return features.minmax_apply(base, features.minmax_fit(base, ["total"]), ["total"], ["total_minmax"])


ITEM_TOTAL_MINMAX_SQL = """
WITH b AS (SELECT order_id, order_item_id, price + freight_value AS total FROM mkt_order_items),
s AS (SELECT MIN(total) AS mn, MAX(total) AS mx FROM b)
SELECT order_id, order_item_id, total, CASE WHEN mx = mn THEN NULL ELSE (total - mn) / (mx - mn) END AS total_minmax FROM b, s
"""


def item_split_scaling(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded exact train/test split; scalers fitted on train rows only, applied to all."""
    items = read_table(spark, data_dir, "mkt_order_items").select("order_id", "order_item_id", "price", "freight_value")
    split = train_test_split(items, test_size, ["order_id", "order_item_id"], seed)
    train = split.filter(F.col("split") == "train")
    cols = ["price", "freight_value"]
    std = features.standard_apply(split, features.standard_fit(train, cols, ddof=0), cols, ["price_std", "freight_std"])
    mm = features.minmax_apply(std, features.minmax_fit(train, cols), cols, ["price_mm", "freight_mm"])
    return mm.select("order_id", "order_item_id", "split", "price_std", "freight_std", "price_mm", "freight_mm")


PRICE_BIN_LABELS = ["low", "mid", "high", "top"]


def item_price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-width right-closed price bins with their edges and item counts."""
    items = read_table(spark, data_dir, "mkt_order_items").select("price")
    n = len(PRICE_BIN_LABELS)
    edges = features.equal_width_edges(items, "price", n)
    e = [F.col(f"e{i}") for i in range(n + 1)]
    binned = items.crossJoin(F.broadcast(edges)).select(features.bin_right_closed(F.col("price"), e, PRICE_BIN_LABELS).alias("label"))
    counts = binned.groupBy("label").agg(F.count(F.lit(1)).alias("items"))
    rows = edges.select(F.explode(F.array(*[
        F.struct(F.lit(lb).alias("label"), e[i].alias("lo"), e[i + 1].alias("hi")) for i, lb in enumerate(PRICE_BIN_LABELS)
    ])).alias("b")).select("b.*")
    return rows.join(counts, "label", "left").select("label", "lo", "hi", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


ITEM_PRICE_BINS_SQL = """
WITH s AS (SELECT MIN(price) AS mn, MAX(price) AS mx FROM mkt_order_items),
e AS (SELECT mn - 0.001 * (mx - mn) AS e0, mn + (mx - mn) / 4 AS e1, mn + 2 * ((mx - mn) / 4) AS e2, mn + 3 * ((mx - mn) / 4) AS e3, mx AS e4 FROM s),
b AS (SELECT 'low' AS label, e0 AS lo, e1 AS hi FROM e UNION ALL SELECT 'mid', e1, e2 FROM e
      UNION ALL SELECT 'high', e2, e3 FROM e UNION ALL SELECT 'top', e3, e4 FROM e)
SELECT b.label, b.lo, b.hi, (SELECT COUNT(*) FROM mkt_order_items i WHERE i.price > b.lo AND i.price <= b.hi) AS items FROM b
"""


def item_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "mkt_order_items")
    return clean.iqr_outliers(items, ["price", "freight_value"])


ITEM_IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(price, 0.25) AS p1, quantile_cont(price, 0.75) AS p3,
                  quantile_cont(freight_value, 0.25) AS f1, quantile_cont(freight_value, 0.75) AS f3, COUNT(*) AS n FROM mkt_order_items),
f AS (SELECT p1 - 1.5 * (p3 - p1) AS plo, p3 + 1.5 * (p3 - p1) AS phi, f1 - 1.5 * (f3 - f1) AS flo, f3 + 1.5 * (f3 - f1) AS fhi, n FROM q)
SELECT 'price' AS column_name, plo AS lower, phi AS upper,
       (SELECT COUNT(*) FROM mkt_order_items WHERE price < plo OR price > phi) AS outliers,
       (SELECT COUNT(*) FROM mkt_order_items WHERE price < plo OR price > phi) / n AS share FROM f
UNION ALL
SELECT 'freight_value', flo, fhi,
       (SELECT COUNT(*) FROM mkt_order_items WHERE freight_value < flo OR freight_value > fhi),
       (SELECT COUNT(*) FROM mkt_order_items WHERE freight_value < flo OR freight_value > fhi) / n FROM f
"""


def item_covariance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance and Pearson r of price, freight and line total; 9 ordered pairs."""
    base = _items_with_total(spark, data_dir)
    m = stats.pair_matrix(base, ["price", "freight_value", "total"], with_cov=True, with_r=True)
    return m.withColumn("correlated", (F.abs(F.col("r")) >= 0.8) & (F.col("x") != F.col("y")))


ITEM_COVARIANCE_CORRELATION_SQL = """
WITH b AS (SELECT price, freight_value, price + freight_value AS total FROM mkt_order_items),
l AS (""" + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, COVAR_SAMP({x}, {y}) AS cov, "
    + ("CASE WHEN STDDEV_SAMP({x}) > 0 THEN 1.0 END" if x == y else
       f"CASE WHEN STDDEV_SAMP({x}) > 0 AND STDDEV_SAMP({y}) > 0 THEN GREATEST(LEAST(COVAR_SAMP({x}, {y}) / (STDDEV_SAMP({x}) * STDDEV_SAMP({y})), 1.0), -1.0) END").format(x=x)
    + " AS r FROM b"
    for x in ["price", "freight_value", "total"] for y in ["price", "freight_value", "total"]
) + """)
SELECT x, y, cov, r, abs(r) >= 0.8 AND x <> y AS correlated FROM l
"""


def _ppf_sql(p: str) -> str:
    """Wichura AS241 as a DuckDB expression (the same algorithm as the column expression)."""
    def poly(coefs, r):
        out = repr(coefs[-1])
        for c in reversed(coefs[:-1]):
            out = f"({out}) * ({r}) + {c!r}"
        return out

    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    r = f"sqrt(-ln(CASE WHEN {q} < 0 THEN ({p}) ELSE 1.0 - ({p}) END))"
    central = f"{q} * ({poly(AS241_A, rc)}) / ({poly(AS241_B, rc)})"
    mid = f"({poly(AS241_C, r + ' - 1.6')}) / ({poly(AS241_D, r + ' - 1.6')})"
    far = f"({poly(AS241_E, r + ' - 5.0')}) / ({poly(AS241_F, r + ' - 5.0')})"
    tail = f"(CASE WHEN {r} <= 5.0 THEN {mid} ELSE {far} END)"
    return f"(CASE WHEN abs({q}) <= 0.425 THEN {central} WHEN {q} < 0 THEN -{tail} ELSE {tail} END)"


def price_qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "mkt_order_items").select("price")
    return chartdata.qq_normal(items, "price")


PRICE_QQ_NORMAL_SQL = """
WITH s AS (SELECT ROW_NUMBER() OVER (ORDER BY price) AS position, price AS sample, COUNT(*) OVER () AS n FROM mkt_order_items),
m AS (SELECT position, sample,
        CASE WHEN position = n THEN pow(0.5, 1.0 / n) WHEN position = 1 THEN 1 - pow(0.5, 1.0 / n)
             ELSE (position - 0.3175) / (n + 0.365) END AS mp FROM s),
t AS (SELECT position, """ + _ppf_sql("mp") + """ AS theoretical, sample FROM m),
f AS (SELECT regr_slope(sample, theoretical) AS slope, regr_intercept(sample, theoretical) AS intercept FROM t)
SELECT position, theoretical, sample, slope, intercept FROM t, f
"""


def price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, mean, mode and variances of item price per English category.

    All follow from how often each price occurs in a category, so the tables are joined once.
    """
    by = ["category"]
    counts = cut_lineage(items_with_category(spark, data_dir).groupBy("category", "price").agg(F.count("*").alias("times")).filter("price IS NOT NULL"))
    total = lambda value: F.sum(value * F.col("times"))
    means = counts.groupBy(by).agg(F.sum("times").alias("n"), (total(F.col("price")) / F.sum("times")).alias("mean"))
    away = null_safe_join(counts, means, by)
    spread = away.groupBy(by).agg(total((F.col("price") - F.col("mean")) * (F.col("price") - F.col("mean"))).alias("squares"))
    g = null_safe_join(null_safe_join(means, spread, by), column_quantiles(counts, ["price"], [0.25, 0.5, 0.75], by, "times").drop("column_name"), by)
    return null_safe_join(g, modes(counts, "price", by, times="times"), by).select(
        "category", "n", "mean", F.col("q")[1].alias("median"), F.col("q")[0].alias("q1"), F.col("q")[2].alias("q3"), "mode",
        (F.col("squares") / F.col("n")).alias("var_pop"), F.try_divide("squares", F.col("n") - 1).alias("var_samp"),
        stats.skew_direction(F.col("mean"), F.col("q")[1]).alias("skew_direction"),
    )


PRICE_QUANTILES_BY_CATEGORY_SQL = "WITH j AS (" + ITEMS_WITH_CATEGORY_SQL + """),
vc AS (SELECT category, price, COUNT(*) AS c FROM j GROUP BY 1, 2),
md AS (SELECT category, first(price ORDER BY c DESC, price) AS mode FROM vc GROUP BY 1),
a AS (SELECT category, COUNT(price) AS n, AVG(price) AS mean, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3, VAR_POP(price) AS var_pop, VAR_SAMP(price) AS var_samp
      FROM j GROUP BY 1)
SELECT a.category, n, mean, median, q1, q3, md.mode, var_pop, var_samp,
       CASE WHEN mean > median THEN 'right' WHEN mean < median THEN 'left' ELSE 'none' END AS skew_direction
FROM a LEFT JOIN md ON a.category IS NOT DISTINCT FROM md.category
"""

APPROX_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price percentiles per category from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and partition (rank
    error at most n / accuracy), so it suits groups too large for exact
    quantiles; every returned value is an actual price of the group.
    """
    j = items_with_category(spark, data_dir)
    g = j.groupBy("category").agg(
        F.percentile_approx("price", APPROX_PROBS, accuracy).alias("v"), F.count("price").alias("n")
    )
    return g.select(
        "category",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PROBS]).alias("p"), F.col("v").alias("value"))).alias("z"),
        "n",
    ).select("category", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def payment_value_kde(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    pay = read_table(spark, data_dir, "mkt_payments").select("payment_value")
    return chartdata.kde(pay, "payment_value", points)


PAYMENT_VALUE_KDE_SQL = """
WITH v AS (SELECT payment_value AS v FROM mkt_payments WHERE payment_value IS NOT NULL),
f AS (SELECT COUNT(*) AS n, STDDEV_SAMP(v) * pow(COUNT(*), -0.2) AS h, MIN(v) AS mn, MAX(v) AS mx FROM v),
g AS (SELECT g.point, f.mn - 3 * f.h + g.point * ((f.mx - f.mn + 6 * f.h) / 199) AS x, f.n, f.h FROM range(200) g(point), f)
SELECT CAST(g.point AS INTEGER) AS point, g.x,
       SUM(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g CROSS JOIN v GROUP BY g.point, g.x, g.n, g.h
"""


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMF, CDF and expected value of payment installments."""
    pay = read_table(spark, data_dir, "mkt_payments").select(F.col("payment_installments").alias("installments"))
    counts = pay.groupBy("installments").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(
        F.sum("count").alias("__total"), F.sum(F.col("installments") * F.col("count")).alias("__wsum")
    )
    cum = global_cumsum(counts, [F.col("installments").asc_nulls_last()], "count", "__cum")
    t = F.col("__total").cast("double")
    return cum.crossJoin(F.broadcast(total)).select(
        "installments", "count", (F.col("count") / t).alias("pmf"), (F.col("__cum") / t).alias("cdf"),
        (F.col("__wsum") / t).alias("expected"),
    )


INSTALLMENT_DISTRIBUTION_SQL = """
WITH c AS (SELECT payment_installments AS installments, COUNT(*) AS count FROM mkt_payments GROUP BY 1),
t AS (SELECT SUM(count) AS total, SUM(installments * count) AS wsum FROM c)
SELECT installments, count, count / total AS pmf,
       SUM(count) OVER (ORDER BY installments) / total AS cdf, wsum / total AS expected
FROM c, t
"""


def item_sample_vs_all(spark: SparkSession, data_dir: str, error: float = 0.025, seed: int = 42) -> DataFrame:
    """A random sample of order items beside all items, to judge whether the sample is representative."""
    items = read_table(spark, data_dir, "mkt_order_items").select("order_id", "order_item_id", "price", "freight_value", (F.col("price") + F.col("freight_value")).alias("total"))
    return compare_sample(sample_slovin(items, error, ["order_id", "order_item_id"], seed), items, ["price", "freight_value", "total"])
