"""Descriptive statistics and hypothesis tests as aggregates.

Tests are computed from per-group moments (count, mean, sample variance), so
only a handful of numbers per group and partition cross the shuffle; the
p-value is evaluated on the final one-row-per-test result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.mathx import f_upper_p, t_critical, t_two_sided_p
from quarry.operators.order_stats import column_quantiles, modes, null_safe_join


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation at ``(n - 1)p``; long form.

    Found from value counts, see :mod:`quarry.operators.order_stats`.
    """
    wide = column_quantiles(df, cols, probs, by)
    each = F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value")))
    return wide.select(*[_c(b) for b in by], "column_name", each.alias("__r")).select(*by, "column_name", "__r.*")


def central_tendency(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean, median, mode (smallest on ties) and the skew direction they imply."""
    out = df.groupBy(*by).agg(F.count(_c(col)).alias("n"), F.avg(_c(col)).alias("mean"))
    out = null_safe_join(out, column_quantiles(df, [col], [0.5], by).select(*by, F.col("q")[0].alias("median")), by)
    out = null_safe_join(out, modes(df, col, by), by)
    return out.withColumn("skew_direction", skew_direction(F.col("mean"), F.col("median")))


def skew_direction(mean: Column, median: Column) -> Column:
    return F.when(mean > median, "right").when(mean < median, "left").otherwise("none")


def dispersion(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Population (divide by n) and sample (divide by n - 1) variance and deviation."""
    return df.groupBy(*by).agg(
        F.var_pop(_c(col)).alias("var_pop"),
        F.var_samp(_c(col)).alias("var_samp"),
        F.stddev_pop(_c(col)).alias("std_pop"),
        F.stddev_samp(_c(col)).alias("std_samp"),
    )


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance of every ordered pair over rows where both exist; long form."""
    return pair_matrix(df, cols, with_cov=True, with_r=False)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows; long form.

    r is NULL when either column has zero variance on those rows or fewer
    than two rows remain; the diagonal is exactly 1 otherwise. One aggregate
    computes all pairs (``corr`` itself would fail on a constant column).
    """
    return pair_matrix(df, cols, with_cov=False, with_r=True)


def pair_matrix(df: DataFrame, cols: Sequence[str], with_cov: bool, with_r: bool) -> DataFrame:
    """``cov`` and ``r`` of every ordered pair of columns.

    Rows are grouped by which columns are NULL. Each group has one sum for each column and one for each
    product, shared by all pairs, and a pair adds up the groups that have both columns. Values
    are taken relative to their column's mean, which keeps the sums small.
    """
    numbers = range(len(cols))
    means = df.agg(*[F.avg(_c(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    x = [F.col(f"x{i}") for i in numbers]
    centred = df.select(*[(_c(c).cast("double") - F.lit(means[i] or 0.0)).alias(f"x{i}") for i, c in enumerate(cols)])
    # A row of NULLs changes no sum, but gives every pair a row even if the table is empty.
    centred = centred.union(df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(None).cast("double") for _ in cols]))
    products = {(i, j): F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in numbers for j in numbers if i <= j}
    alone = [f(x[i]).alias(f"{name}{i}") for i in numbers for name, f in (("s", F.sum), ("lo", F.min), ("hi", F.max))]
    sums = centred.groupBy(F.array(*[v.isNotNull() for v in x]).alias("there")).agg(F.count("*").alias("n"), *alone, *products.values())

    def part(i: int, j: int) -> Column:
        both = F.col("there")[i] & F.col("there")[j]
        of = {"n": "n", "sx": f"s{i}", "sy": f"s{j}", "xx": f"p{i}_{i}", "yy": f"p{j}_{j}", "xy": f"p{i}_{j}", "lx": f"lo{i}", "hx": f"hi{i}", "ly": f"lo{j}", "hy": f"hi{j}"}
        return F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), *[F.when(both, F.col(c)).alias(name) for name, c in of.items()])

    parts = sums.select(F.explode(F.array(*[part(i, j) for i, j in products])).alias("p")).select("p.*")
    pairs = parts.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "xx", "yy", "xy")], *[F.min(c).alias(c) for c in ("lx", "ly")], *[F.max(c).alias(c) for c in ("hx", "hy")]
    )
    moment = lambda product, a, b: F.col(product) - F.col(a) * F.col(b) / F.col("n")
    cov = F.when(F.col("n") > 1, moment("xy", "sx", "sy") / (F.col("n") - 1))
    r = moment("xy", "sx", "sy") / F.sqrt(moment("xx", "sx", "sx")) / F.sqrt(moment("yy", "sy", "sy"))
    # Whether a column is constant on these rows is told by its ends, not by a rounded variance.
    varies = (F.col("lx") < F.col("hx")) & (F.col("ly") < F.col("hy"))
    r = F.when(varies, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))))
    names = F.array(*map(F.lit, cols))
    wanted = [cov.alias("cov")] * with_cov + [r.alias("r")] * with_r
    one = pairs.select("i", "j", *wanted)
    other = one.where("i < j").select(F.col("j").alias("i"), F.col("i").alias("j"), *one.columns[2:])
    return one.unionByName(other).select(names[F.col("i")].alias("x"), names[F.col("j")].alias("y"), *one.columns[2:])


def correlated_pairs(matrix: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Off-diagonal pairs whose |r| reaches ``threshold``."""
    return matrix.filter((F.col("x") != F.col("y")) & (F.abs(F.col("r")) >= threshold))


def expected_value(df: DataFrame, value: str, weight: str, by: Sequence[str] = ()) -> DataFrame:
    """Σ value·weight / Σ weight (weights may be probabilities or frequencies)."""
    return df.groupBy(*by).agg(
        F.try_divide(F.sum(_c(value) * _c(weight)), F.sum(_c(weight)).cast("double")).alias("expected")
    )


def normal_density(df: DataFrame, col: str, name: str = "density") -> DataFrame:
    """Density of each value under the normal fitted to the column (sample std)."""
    from quarry.functions.mathx import normal_pdf

    fit = df.agg(F.avg(_c(col)).alias("__mu"), F.stddev_samp(_c(col)).alias("__sd"))
    return df.crossJoin(F.broadcast(fit)).withColumn(
        name, normal_pdf(_c(col), F.col("__mu"), F.col("__sd"))
    ).drop("__mu", "__sd")


def normal_probability(lo: Column | None, hi: Column | None, mean: Column, std: Column) -> Column:
    """P(lo < X <= hi) for X ~ N(mean, std); an open side when its bound is None."""
    from quarry.functions.mathx import normal_cdf

    upper = normal_cdf(hi, mean, std) if hi is not None else F.lit(1.0)
    lower = normal_cdf(lo, mean, std) if lo is not None else F.lit(0.0)
    return upper - lower


def group_moments(df: DataFrame, value: str, group: str | Column, by: Sequence[str] = ()) -> DataFrame:
    g = group if isinstance(group, Column) else _c(group)
    return (
        df.filter(_c(value).isNotNull())
        .groupBy(*by, g.alias("__g"))
        .agg(
            F.count(_c(value)).alias("n"),
            F.avg(_c(value)).alias("mean"),
            F.var_samp(_c(value)).alias("var"),
        )
    )


def pooled_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> tuple[Column, Column, Column]:
    """(t, df, p) of the pooled-variance two-sample t-test of mean1 - mean2."""
    df_ = (n1 + n2 - 2).cast("bigint")
    sp2 = F.try_divide((n1 - 1) * F.coalesce(v1, F.lit(0.0)) + (n2 - 1) * F.coalesce(v2, F.lit(0.0)), df_.cast("double"))
    se = F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    t = F.when(se > 0, (m1 - m2) / se)
    return t, df_, t_two_sided_p(t, df_)


def ttest_groups(df: DataFrame, value: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Pooled two-sided t-test of ``value`` between levels ``a`` and ``b`` of ``group``.

    One pass of conditional moments; t is mean(a) - mean(b).
    """
    v = _c(value)
    g = _c(group)
    ina = (g == F.lit(a)) & v.isNotNull()
    inb = (g == F.lit(b)) & v.isNotNull()
    mom = df.groupBy(*by).agg(
        F.count_if(ina).alias("n_a"), F.avg(F.when(ina, v)).alias("mean_a"), F.var_samp(F.when(ina, v)).alias("var_a"),
        F.count_if(inb).alias("n_b"), F.avg(F.when(inb, v)).alias("mean_b"), F.var_samp(F.when(inb, v)).alias("var_b"),
    )
    t, dfree, p = pooled_t(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    return mom.select(*by, "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dfree.alias("df"), p.alias("p_value"))


def ttest_columns(df: DataFrame, first: str, second: str, by: Sequence[str] = ()) -> DataFrame:
    """Pooled two-sided t-test between two columns, each over its own non-NULL values.

    t is mean(first) - mean(second).
    """
    x, y = _c(first).cast("double"), _c(second).cast("double")
    mom = df.groupBy(*by).agg(
        F.count(x).alias("n_first"), F.avg(x).alias("mean_first"), F.var_samp(x).alias("var_first"),
        F.count(y).alias("n_second"), F.avg(y).alias("mean_second"), F.var_samp(y).alias("var_second"),
    )
    t, dfree, p = pooled_t(
        F.col("n_first"), F.col("mean_first"), F.col("var_first"),
        F.col("n_second"), F.col("mean_second"), F.col("var_second"),
    )
    return mom.select(*by, "n_first", "n_second", "mean_first", "mean_second", t.alias("t"), dfree.alias("df"), p.alias("p_value"))


def compare_columns(df: DataFrame, pairs: Sequence[tuple[str, str]], alpha: float = 0.05) -> DataFrame:
    """Which columns differ in their means: one row for each of ``pairs``, after Bonferroni.

    Columns: ``first``, ``second``, ``n_a``, ``n_b``, ``difference`` (second minus first), the pooled
    ``t`` with ``p_value``, ``p_adjusted`` for the number of pairs, the range ``low`` to ``high`` of the
    difference, and ``differs``. All pairs share one ``alpha``, so the ranges hold together with probability
    1 - ``alpha``. From ``t`` on all is NULL where a column has fewer than two values or nothing varies.
    NULLs don't count. One scan takes the moments of all columns.
    """
    columns = sorted({c for pair in pairs for c in pair})
    moments = df.agg(*[F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_samp(c).alias("var")).alias(c) for c in columns])
    sides = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    pair = moments.select(F.explode(sides).alias("pair")).select("pair.*").select("first", "second", "a.*", *[F.col(f"b.{m}").alias(f"{m}_b") for m in ("n", "mean", "var")])
    t, dof, p = pooled_t(F.col("n_b"), F.col("mean_b"), F.col("var_b"), F.col("n"), F.col("mean"), F.col("var"))
    tested = pair.select("*", (F.col("mean_b") - F.col("mean")).alias("difference"), F.when((F.col("n") > 1) & (F.col("n_b") > 1), t).alias("t"), dof.alias("dof"), p.alias("p"))
    there = F.col("t").isNotNull()
    adjusted = F.least(F.col("p") * len(pairs), F.lit(1.0))
    spread = F.sqrt(((F.col("n") - 1) * F.col("var") + (F.col("n_b") - 1) * F.col("var_b")) / F.col("dof") * (1 / F.col("n") + 1 / F.col("n_b")))
    reach = t_critical(alpha / len(pairs) / 2, F.col("dof")) * spread
    return tested.select(
        "first", "second", F.col("n").alias("n_a"), "n_b", "difference", "t",
        *[F.when(there, value).alias(name) for name, value in {
            "p_value": F.col("p"), "p_adjusted": adjusted, "low": F.col("difference") - reach, "high": F.col("difference") + reach, "differs": adjusted < alpha,
        }.items()],
    )


def anova_oneway(df: DataFrame, value: str, group: str, by: Sequence[str] = (), alpha: float | None = 0.05) -> DataFrame:
    """One-way ANOVA: rows 'between' and 'within' with ss, df, ms, f, p_value.

    Group moments are one aggregate; the grand mean, SSB and SSW are a second
    aggregate over one row per group. ``reject`` (p < alpha) is on 'between'.
    """
    mom = group_moments(df.filter(_c(group).isNotNull()), value, group, by)
    tot = mom.groupBy(*by).agg(
        F.sum("n").alias("__N"),
        F.count(F.lit(1)).alias("__k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("__gm"),
    )
    joined = mom.join(tot, list(by), "inner") if by else mom.crossJoin(tot)
    sums = joined.groupBy(*by).agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("__gm")) * (F.col("mean") - F.col("__gm"))).alias("ssb"),
        F.sum((F.col("n") - 1) * F.coalesce(F.col("var"), F.lit(0.0))).alias("ssw"),
        F.first("__k").alias("k"),
        F.first("__N").alias("N"),
    )
    d1 = (F.col("k") - 1).cast("bigint")
    d2 = (F.col("N") - F.col("k")).cast("bigint")
    msb = F.try_divide(F.col("ssb"), d1.cast("double"))
    msw = F.try_divide(F.col("ssw"), d2.cast("double"))
    f = F.when(msw > 0, msb / msw)
    p = f_upper_p(f, d1, d2)
    between = F.struct(
        F.lit("between").alias("source"), F.col("ssb").alias("ss"), d1.alias("df"), msb.alias("ms"),
        f.alias("f"), p.alias("p_value"),
        (p < alpha).alias("reject") if alpha is not None else F.lit(None).cast("boolean").alias("reject"),
    )
    within = F.struct(
        F.lit("within").alias("source"), F.col("ssw").alias("ss"), d2.alias("df"), msw.alias("ms"),
        F.lit(None).cast("double").alias("f"), F.lit(None).cast("double").alias("p_value"),
        F.lit(None).cast("boolean").alias("reject"),
    )
    return sums.select(*by, F.explode(F.array(between, within)).alias("__r")).select(*by, "__r.*")


def significance(p: Column, alpha: float = 0.05) -> Column:
    """Reject the null hypothesis when ``p < alpha``."""
    return p < F.lit(alpha)


def empirical_distribution(df: DataFrame, col: str) -> DataFrame:
    """Per distinct non-NULL value: count, probability mass and cumulative distribution.

    Counts are one grouped aggregate; the running sum over values uses the
    distributed cumulative sum, so many distinct values are not ordered in one task.
    """
    from quarry.operators.ranking import global_cumsum

    counts = df.filter(_c(col).isNotNull()).groupBy(_c(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("__total"))
    cum = global_cumsum(counts, [F.col("value").asc()], "count", "__cum")
    t = F.col("__total").cast("double")
    return cum.crossJoin(F.broadcast(total)).select(
        "value", "count", (F.col("count") / t).alias("pmf"), (F.col("__cum") / t).alias("cdf")
    )
