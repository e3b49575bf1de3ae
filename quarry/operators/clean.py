"""Cleaning: duplicates, missing values, text folding and outlier fences.

Fitted values (medians, modes, fences) are computed as one-row aggregates and
cross-joined back; a one-row side is broadcast, so the fact table is never
shuffled to apply them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from quarry.functions.text import normalize_text as _normalize
from quarry.operators.order_stats import column_quantiles, modes, null_safe_join, quantile_row, text_modes
from quarry.operators.ranking import sequence_in_group
from quarry.operators.selection import quantiles_of


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def mark_duplicates(df: DataFrame, subset: Sequence[str], order: Sequence[Column | str], name: str = "copy_no") -> DataFrame:
    """Number the rows of each ``subset`` group 1, 2, ... in ``order``.

    Only rows of keys that repeat are numbered (a semi-join first), and the
    numbering is the distributed within-group sequence, so a key repeated on a
    third of all rows does not land in one task. Rows of unique keys get 1.
    """
    repeated = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).drop("__n")
    cond = None
    for k in subset:
        c = df[k].eqNullSafe(repeated[k])
        cond = c if cond is None else cond & c
    dup_rows = df.join(repeated, cond, "left_semi")
    uniq_rows = df.join(repeated, cond, "left_anti").withColumn(name, F.lit(1))
    return sequence_in_group(dup_rows, list(subset), order, name).unionByName(uniq_rows)


def keep_first(df: DataFrame, subset: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``subset`` key: the first in ``order`` (NULL keys form a group).

    A grouped ``min_by`` over the whole row: partial aggregation keeps one
    candidate per key and partition before the shuffle, so hot keys are cheap.
    """
    row = F.struct(*[_c(c) for c in df.columns])
    best = df.groupBy(*[_c(k) for k in subset]).agg(F.min_by(row, F.struct(*order)).alias("__row"))
    return best.select("__row.*")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove identical rows (NULL equals NULL)."""
    return df.distinct()


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(subset=list(cols) if cols else None)


def drop_sparse_columns(df: DataFrame, max_share: float) -> tuple[DataFrame, list[str]]:
    """Drop columns whose NULL share exceeds ``max_share``; returns (df, dropped).

    Reads one row of NULL counts to the driver (bounded by the column count).
    """
    from quarry.operators.profile import profile_missing

    shares = profile_missing(df).collect()
    dropped = [r["column_name"] for r in shares if r["missing_pct"] is not None and r["missing_pct"] / 100.0 > max_share]
    return df.drop(*dropped), dropped


def _fill(df: DataFrame, fitted: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Fill NULLs from a one-row table; whole-number columns round half up."""
    out = df.crossJoin(F.broadcast(fitted))
    for col, fcol in mapping.items():
        kind = df.schema[col].dataType
        value = F.round(F.col(fcol), 0) if isinstance(kind, IntegralType) else F.col(fcol)
        out = out.withColumn(col, F.coalesce(_c(col), value.cast(kind)))
    return out.drop(*mapping.values())


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    medians = quantile_row(df, cols, [0.5])
    fitted = medians.select(*[F.col(f"__q{i}")[0].alias(f"__f{i}") for i in range(len(cols))])
    return _fill(df, fitted, {c: f"__f{i}" for i, c in enumerate(cols)})


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    fitted = df.agg(*[F.avg(_c(c)).alias(f"__f{i}") for i, c in enumerate(cols)])
    return _fill(df, fitted, {c: f"__f{i}" for i, c in enumerate(cols)})


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    if all(isinstance(df.schema[c].dataType, StringType) for c in cols):
        fitted = text_modes(df, cols, "__f")
    else:
        fitted = reduce(DataFrame.crossJoin, [modes(df, c, name=f"__f{i}") for i, c in enumerate(cols)])
    return _fill(df, fitted, {c: f"__f{i}" for i, c in enumerate(cols)})


def impute_by_type(df: DataFrame) -> DataFrame:
    """Mode for text columns, median for numbers (whole numbers round half up)."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    fitted = df.sparkSession.range(0, 1, 1, 1).drop("id")
    if texts:
        fitted = fitted.crossJoin(text_modes(df, texts, "__t"))
    if numbers:
        fitted = fitted.crossJoin(quantile_row(df, numbers, [0.5], "__a").select(*[F.col(f"__a{i}")[0].alias(f"__n{i}") for i in range(len(numbers))]))
    fills = {c: f"__t{i}" for i, c in enumerate(texts)} | {c: f"__n{i}" for i, c in enumerate(numbers)}
    return _fill(df, fitted, fills).select(*[_c(c) for c in df.columns])


def impute_group_median(df: DataFrame, col: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the median of its group (NULL keys are a group)."""
    name = name or col
    medians = column_quantiles(df, [col], [0.5], by).select(*[_c(b) for b in by], F.col("q")[0].alias("__gmed"))
    out = null_safe_join(df, medians, by)
    return out.withColumn(name, F.coalesce(_c(col).cast("double"), F.col("__gmed"))).drop("__gmed")


def normalize_text(df: DataFrame, cols: Sequence[str], case: str = "lower") -> DataFrame:
    return df.withColumns({c: _normalize(_c(c), case) for c in cols})


def iqr_bounds(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences q1 - k·iqr and q3 + k·iqr per column (exact linear quartiles); long form."""
    wide = quantile_row(df, cols, [0.25, 0.75])
    rows = []
    for i, c in enumerate(cols):
        q1, q3 = F.col(f"__q{i}")[0], F.col(f"__q{i}")[1]
        iqr = q3 - q1
        rows.append(F.struct(
            F.lit(c).alias("column_name"), q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
            (q1 - k * iqr).alias("lower"), (q3 + k * iqr).alias("upper"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def _fence_row(df: DataFrame, cols: Sequence[str], k: float) -> DataFrame:
    wide = quantile_row(df, cols, [0.25, 0.75])
    out = []
    for i, c in enumerate(cols):
        q1, q3 = F.col(f"__q{i}")[0], F.col(f"__q{i}")[1]
        out += [(q1 - k * (q3 - q1)).alias(f"__lo{i}"), (q3 + k * (q3 - q1)).alias(f"__hi{i}")]
    return wide.select(*out)


def iqr_filter(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows inside every column's fences, inclusive; NULLs drop.

    Fences come from the unfiltered input. They are plain numbers in the filter, so a
    scan can skip row groups by them.
    """
    cond = F.lit(True)
    for c, quartiles in zip(cols, quantiles_of(df, cols, [0.25, 0.75])):
        q1, q3 = quartiles or (None, None)
        inside = _c(c).between(q1 - k * (q3 - q1), q3 + k * (q3 - q1)) if quartiles else F.lit(False)
        cond = cond & inside
    return df.filter(cond)


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: fences, count and share of values strictly outside them."""
    fences = _fence_row(df, cols, k)
    joined = df.crossJoin(F.broadcast(fences))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = _c(c)
        aggs += [F.first(f"__lo{i}").alias(f"__lo{i}"), F.first(f"__hi{i}").alias(f"__hi{i}"),
                 F.count_if((x < F.col(f"__lo{i}")) | (x > F.col(f"__hi{i}"))).alias(f"__o{i}")]
    wide = joined.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"__lo{i}").alias("lower"), F.col(f"__hi{i}").alias("upper"),
            F.col(f"__o{i}").alias("outliers"),
            F.try_divide(F.col(f"__o{i}").cast("double"), F.col("__rows").cast("double")).alias("share"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def zscore_outliers(df: DataFrame, col: str, threshold: float = 3.0) -> DataFrame:
    """Add ``z_score`` (with the sample deviation) and ``is_outlier``, true beyond ``threshold`` on either side.

    Without spread, or for NULL, ``z_score`` is NULL and ``is_outlier`` false.
    """
    fit = df.agg(F.avg(_c(col)).alias("__mu"), F.stddev_samp(_c(col)).alias("__sd"))
    scored = df.crossJoin(F.broadcast(fit)).withColumn("z_score", F.try_divide(_c(col) - F.col("__mu"), F.col("__sd")))
    return scored.withColumn("is_outlier", F.coalesce(F.abs("z_score") > threshold, F.lit(False))).drop("__mu", "__sd")


def replace_outliers(df: DataFrame, col: str, how: str = "fence", k: float = 1.5) -> DataFrame:
    """Replace values outside the IQR fences by the nearest fence or by the median."""
    fences = _fence_row(df, [col], k)
    if how == "median":
        fences = fences.crossJoin(quantile_row(df, [col], [0.5], "__m").select(F.col("__m0")[0].alias("__med")))
    x = _c(col)
    low, high = F.col("__lo0"), F.col("__hi0")
    if isinstance(df.schema[col].dataType, IntegralType):
        low, high = F.ceil(low), F.floor(high)  # the nearest whole numbers inside
    if how == "fence":
        new = F.when(x < F.col("__lo0"), low).when(x > F.col("__hi0"), high).otherwise(x)
    elif how == "median":
        new = F.when((x < F.col("__lo0")) | (x > F.col("__hi0")), F.col("__med")).otherwise(x)
    else:
        raise ValueError("how must be 'fence' or 'median'")
    out = df.crossJoin(F.broadcast(fences)).withColumn(col, new.cast(df.schema[col].dataType))
    return out.drop("__lo0", "__hi0", "__med") if how == "median" else out.drop("__lo0", "__hi0")
