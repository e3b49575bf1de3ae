"""The small tables behind charts: histograms, densities, box plots, Q-Q points.

Each returns the numbers a chart draws; nothing is rendered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.mathx import normal_ppf
from quarry.operators.order_stats import column_quantiles, null_safe_join
from quarry.operators.ranking import global_cumsum

#: Positions that one row expands to at most.
CHUNK = 1000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column: (feature, bin, lo, hi, count).

    Bin b covers [lo, hi); the last bin also holds the maximum. Empty bins are
    listed with count 0; with min = max every value is in bin 0.
    """
    stats = df.agg(*[x for i, c in enumerate(cols) for x in (F.min(_c(c)).alias(f"__mn{i}"), F.max(_c(c)).alias(f"__mx{i}"))])
    stacked = df.crossJoin(F.broadcast(stats)).select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), _c(c).cast("double").alias("x"),
                     F.col(f"__mn{i}").cast("double").alias("mn"), F.col(f"__mx{i}").cast("double").alias("mx"))
            for i, c in enumerate(cols)
        ])).alias("__s")
    ).select("__s.*").filter(F.col("x").isNotNull())
    b = F.when(F.col("mx") > F.col("mn"),
               F.least(F.floor((F.col("x") - F.col("mn")) / (F.col("mx") - F.col("mn")) * bins), F.lit(bins - 1))
               ).otherwise(F.lit(0)).cast("int")
    counts = stacked.groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"__mn{i}").cast("double").alias("mn"), F.col(f"__mx{i}").cast("double").alias("mx"))
            for i, c in enumerate(cols)
        ])).alias("__g")
    ).select("__g.*").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    width = (F.col("mx") - F.col("mn")) / bins
    grid = grid.select("feature", "bin", (F.col("mn") + F.col("bin") * width).alias("lo"), (F.col("mn") + (F.col("bin") + 1) * width).alias("hi"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


#: Cells for each bandwidth, and terms of the series that stands for a cell's values.
_CELLS, _TERMS = 8, 24


def kde(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min - 3h to max + 3h.

    Bandwidth h = s·n^(-1/5) (Scott's rule, sample std). Where all values are equal there is
    no bandwidth, and the densities are NULL.

    Values are summed up by narrow cells. With t and u the distances of a value and of a grid point from
    the cell's centre, in bandwidths, the kernel is exp(-u²/2) times the sum of u^k · t^k exp(-t²/2) / k!,
    so a cell needs one sum for each k. As |t| is at most 1/16, the series leaves out less than 1e-13 of a kernel
    wherever it isn't 0 as a double. Work on the grid depends on the range in bandwidths, not on the number of values.
    """
    vals = df.select(_c(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    fit = vals.agg(F.count("*").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx")).filter("n > 0")
    fit = fit.select("n", "mn", (F.col("s") * F.pow("n", F.lit(-0.2))).alias("h"), "mx").withColumn("lo", F.col("mn") - 3 * F.col("h"))
    fit = fit.withColumn("step", (F.col("mx") - F.col("mn") + 6 * F.col("h")) / (points - 1))

    h, centre = F.col("h"), F.col("mn") + (F.col("cell") + 0.5) * F.col("h") / _CELLS
    placed = vals.crossJoin(F.broadcast(fit)).filter("h > 0").withColumn("cell", F.floor((F.col("v") - F.col("mn")) / h * _CELLS))
    placed = placed.select("cell", ((F.col("v") - centre) / h).alias("t"))
    weight = F.exp(-0.5 * F.col("t") * F.col("t"))
    cells = placed.groupBy("cell").agg(*[(F.sum(F.pow("t", F.lit(float(k))) * weight) / float(math.factorial(k))).alias(f"m{k}") for k in range(_TERMS)])

    # Farther than 39 bandwidths away a kernel is 0.
    at = lambda x: (x - F.col("lo")) / F.col("step")
    near = cells.crossJoin(F.broadcast(fit)).withColumns(
        {"c": centre, "first": F.greatest(F.ceil(at(centre - 39 * h)), F.lit(0)), "last": F.least(F.floor(at(centre + 39 * h)), F.lit(points - 1))}
    )
    near = near.filter("first <= last").withColumn("point", F.explode(F.sequence("first", "last")))
    near = near.withColumn("u", (F.col("lo") + F.col("point") * F.col("step") - F.col("c")) / h)
    series = F.col(f"m{_TERMS - 1}")
    for k in reversed(range(_TERMS - 1)):
        series = series * F.col("u") + F.col(f"m{k}")
    sums = near.groupBy("point").agg((F.sum(F.exp(-0.5 * F.col("u") * F.col("u")) * series) / math.sqrt(2 * math.pi)).alias("k"))

    grid = fit.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).join(sums, "point", "left")
    density = F.try_divide(F.coalesce("k", F.lit(0.0)), F.col("n") * h)
    return grid.select(F.col("point").cast("int").alias("point"), (F.col("lo") + F.col("point") * F.col("step")).alias("x"), density.alias("density"))


def box_summary(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Per group: n, quartiles, whiskers (last values inside the fences), outliers.

    One aggregate for the quartiles, then one pass joined to them for the
    conditional min, max and count.
    """
    x = _c(col).cast("double")
    base = df.select(*[_c(b) for b in by], x.alias("__x")).filter(F.col("__x").isNotNull())
    counts = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    q = null_safe_join(counts, column_quantiles(base, ["__x"], [0.25, 0.5, 0.75], by).select(*by, F.col("q").alias("__q")), by)
    q = q.select(*by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    q = q.withColumn("__lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn("__hi", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    j = base.join(q, list(by), "inner") if by else base.crossJoin(F.broadcast(q))
    w = j.groupBy(*by).agg(
        F.min(F.when(F.col("__x") >= F.col("__lo"), F.col("__x"))).alias("whisker_lo"),
        F.max(F.when(F.col("__x") <= F.col("__hi"), F.col("__x"))).alias("whisker_hi"),
        F.count_if((F.col("__x") < F.col("__lo")) | (F.col("__x") > F.col("__hi"))).alias("outliers"),
    )
    out = q.join(w, list(by), "inner") if by else q.crossJoin(w)
    return out.select(*by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def qq_normal(df: DataFrame, col: str) -> DataFrame:
    """Normal Q-Q points: (position, theoretical, sample, slope, intercept).

    Distinct values are placed by a running count and then expanded to their positions
    1..n in chunks, so many tasks share a value that most rows have.
    Filliben plotting positions go through the normal quantile (a column
    expression), and the least-squares line is one more aggregate.
    """
    vals = df.select(_c(col).cast("double").alias("sample")).filter(F.col("sample").isNotNull())
    placed = global_cumsum(vals.groupBy("sample").agg(F.count(F.lit(1)).alias("__count")), ["sample"], "__count", "__last")
    starts = F.sequence(F.col("__last") - F.col("__count") + 1, F.col("__last"), F.lit(CHUNK).cast("bigint"))
    chunks = placed.select("sample", "__last", F.explode(starts).alias("__from"))
    # A fixed number of partitions: merging them by their size now would undo the split.
    chunks = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "__from")
    pos = chunks.select("sample", F.explode(F.sequence("__from", F.least(F.col("__from") + CHUNK - 1, "__last"))).alias("position"))
    n = placed.agg(F.sum("__count").alias("__n"))
    nn = F.col("__n").cast("double")
    mn = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    m = (
        F.when(F.col("position") == F.col("__n"), mn)
        .when(F.col("position") == 1, 1.0 - mn)
        .otherwise((F.col("position") - 0.3175) / (nn + 0.365))
    )
    pts = pos.crossJoin(F.broadcast(n)).select("position", normal_ppf(m).alias("theoretical"), "sample")
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("slope"), F.regr_intercept("sample", "theoretical").alias("intercept"))
    return pts.crossJoin(F.broadcast(line)).select("position", "theoretical", "sample", "slope", "intercept")


def bar_series(df: DataFrame, x: str, y: str, hue: str | None = None, agg: str = "sum") -> DataFrame:
    """Measure per category (and hue) for bar, line and area charts."""
    fns = {"sum": F.sum, "mean": F.avg, "count": F.count, "max": F.max, "min": F.min}
    keys = [x] + ([hue] if hue else [])
    return df.groupBy(*[_c(k) for k in keys]).agg(fns[agg](_c(y)).alias(f"{y}_{agg}"))


def scatter_points(df: DataFrame, by: Sequence[str], n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """A bounded, repeatable set of at most ``n`` points per class."""
    from quarry.operators.sampling import sample_per_group

    return sample_per_group(df, by, n, key, seed)
