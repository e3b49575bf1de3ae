"""Feature engineering: binning, categorical encoding and scaling.

Scalers are fitted as one-row parameter tables (broadcast when applied), so a
fit on one table can be applied to another, e.g. train to test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_position
from quarry.operators.selection import values_at_ranks


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def equal_width_edges(df: DataFrame, col: str, n: int) -> DataFrame:
    """One row of ``n + 1`` edges; the lowest edge drops by 0.1% of the range."""
    st = df.agg(F.min(_c(col)).cast("double").alias("__mn"), F.max(_c(col)).cast("double").alias("__mx"))
    w = (F.col("__mx") - F.col("__mn")) / n
    edges = [F.col("__mn") - 0.001 * (F.col("__mx") - F.col("__mn"))]
    edges += [F.col("__mn") + i * w for i in range(1, n)]
    edges.append(F.col("__mx"))
    return st.select(*[e.alias(f"e{i}") for i, e in enumerate(edges)])


def bin_right_closed(x: Column, edges: Sequence[Column], labels: Sequence[str]) -> Column:
    """Label of the bin (e_i, e_{i+1}] holding ``x``; NULL at or below e_0 or above the last."""
    expr = F.lit(None).cast("string")
    for i in reversed(range(len(labels))):
        expr = F.when((x > edges[i]) & (x <= edges[i + 1]), F.lit(labels[i])).otherwise(expr)
    return expr


def bin_equal_width(df: DataFrame, col: str, labels: Sequence[str], name: str = "bin") -> DataFrame:
    """Cut ``col`` into len(labels) equal-width right-closed bins (pandas ``cut``)."""
    n = len(labels)
    edges = equal_width_edges(df, col, n)
    e = [F.col(f"e{i}") for i in range(n + 1)]
    return df.crossJoin(F.broadcast(edges)).withColumn(name, bin_right_closed(_c(col), e, labels)).drop(*[f"e{i}" for i in range(n + 1)])


def bin_edges(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins on fixed edges; the lowest edge and outside values give NULL."""
    return bin_right_closed(col, [F.lit(float(e)) for e in edges], labels)


def bin_thresholds(col: Column, cuts: Sequence[float], labels: Sequence[str], missing: str | None = None, closed: str = "left") -> Column:
    """Open-ended bands: ``len(cuts) + 1`` labels; every value gets one.

    ``closed='left'`` puts a value equal to a cut in the band above it.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    expr = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels[:-1]))):
        cond = col < F.lit(cut) if closed == "left" else col <= F.lit(cut)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    if missing is not None:
        expr = F.when(col.isNull(), F.lit(missing)).otherwise(expr)
    else:
        expr = F.when(col.isNotNull(), expr)
    return expr


def label_levels(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values numbered 0..k-1 in code-point order: (level, code).

    Numbered with the distributed position, so a high-cardinality column does
    not pass through one task.
    """
    lv = df.select(_c(col).alias("level")).filter(F.col("level").isNotNull()).distinct()
    return global_position(lv, [F.col("level")], "__p").select("level", (F.col("__p") - 1).cast("int").alias("code"))


def encode_label(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Codes 0..k-1 for sorted distinct values; NULL stays NULL."""
    levels = label_levels(df, col).withColumnRenamed("code", name)
    return df.join(levels, _c(col) == levels["level"], "left").drop("level")


def encode_binary(col: Column, positive) -> Column:
    """1 when equal to ``positive``, else 0 (also for NULL)."""
    return col.eqNullSafe(F.lit(positive)).cast("int")


def encode_one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str | None = None, drop_first: bool = False) -> DataFrame:
    """One 0/1 indicator column per given level."""
    prefix = prefix if prefix is not None else f"{col}_"
    use = list(levels)[1:] if drop_first else list(levels)
    return df.withColumns({f"{prefix}{lv}": encode_binary(_c(col), lv) for lv in use})


def encode_ordinal(col: Column, levels: Sequence[str]) -> Column:
    """Zero-based position in the given level order; NULL when not listed."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return F.when(pos > 0, (pos - 1).cast("int"))


def decode_categories(code: Column, levels: Sequence[str]) -> Column:
    """Codes 0..k-1 back to labels; NULL outside."""
    return F.get(F.array(*[F.lit(v) for v in levels]), code.cast("int"))


def standard_fit(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> DataFrame:
    """One row: mean and standard deviation (population for ddof=0) per column."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    return df.agg(*[x for i, c in enumerate(cols) for x in (F.avg(_c(c)).alias(f"mean_{i}"), sd(_c(c)).alias(f"sd_{i}"))])


def standard_apply(df: DataFrame, params: DataFrame, cols: Sequence[str], names: Sequence[str], zero_sd: str = "one") -> DataFrame:
    """(x - mean) / sd with fitted ``params``; sd 0 divides by 1 (or gives NULL)."""
    out = df.crossJoin(F.broadcast(params))
    exprs = {}
    for i, (c, n) in enumerate(zip(cols, names)):
        sd = F.col(f"sd_{i}")
        denom = F.when(sd == 0, F.lit(1.0)).otherwise(sd) if zero_sd == "one" else F.when(sd != 0, sd)
        exprs[n] = (_c(c) - F.col(f"mean_{i}")) / denom
    return out.withColumns(exprs).drop(*params.columns)


def minmax_fit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.agg(*[x for i, c in enumerate(cols) for x in (F.min(_c(c)).alias(f"min_{i}"), F.max(_c(c)).alias(f"max_{i}"))])


def minmax_apply(df: DataFrame, params: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); NULL when max = min. Values outside the fit may leave [0, 1]."""
    out = df.crossJoin(F.broadcast(params))
    exprs = {
        n: F.try_divide((_c(c) - F.col(f"min_{i}")).cast("double"), (F.col(f"max_{i}") - F.col(f"min_{i}")).cast("double"))
        for i, (c, n) in enumerate(zip(cols, names))
    }
    exprs = {n: F.when(F.col(f"max_{i}") != F.col(f"min_{i}"), e) for i, (n, e) in enumerate(exprs.items())}
    return out.withColumns(exprs).drop(*params.columns)


def scale_minmax(df: DataFrame, cols: Sequence[str], suffix: str = "_minmax") -> DataFrame:
    return minmax_apply(df, minmax_fit(df, cols), cols, [c + suffix for c in cols])


def scale_zscore(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Standardize with the sample standard deviation; NULL for a constant column."""
    return standard_apply(df, standard_fit(df, cols, ddof=1), cols, [c + suffix for c in cols], zero_sd="null")


def standard_scaler(train: DataFrame, apply_to: DataFrame, cols: Sequence[str], suffix: str = "_std") -> DataFrame:
    """Fit mean and population sd on ``train``; apply to ``apply_to`` (sd 0 → 1)."""
    return standard_apply(apply_to, standard_fit(train, cols, ddof=0), cols, [c + suffix for c in cols])


def minmax_scaler(train: DataFrame, apply_to: DataFrame, cols: Sequence[str], suffix: str = "_mm") -> DataFrame:
    return minmax_apply(apply_to, minmax_fit(train, cols), cols, [c + suffix for c in cols])


def rank_scores(df: DataFrame, measures: dict[str, Column], parts: int = 5) -> DataFrame:
    """Score each row from 1 (worst) to ``parts`` (best) on every measure; larger is better.

    The score is 1 + floor(parts w / n), where w of the n rows are strictly worse, so equal
    values share a score. NULL is worst. The values at which scores change are found for all measures
    together, by the scans of :mod:`quarry.operators.selection`; the rows are neither sorted nor shuffled.
    """
    filled = {name: F.coalesce(measure.cast("double"), F.lit(float("-inf"))) for name, measure in measures.items()}
    # At least t rows are worse than a value if it is above the one at rank t - 1.
    limits = values_at_ranks(df, list(filled.values()), lambda n: [max(-(-part * n // parts) - 1, 0) for part in range(1, parts)])
    scores = {name: sum((F.when(value > F.lit(limit), 1).otherwise(0) for limit in found.values), F.lit(1)) for (name, value), found in zip(filled.items(), limits)}
    return df.withColumns(scores)
