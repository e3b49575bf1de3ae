"""Data profiling: schema, missing values, cardinality, summaries, duplicates.

Each profile is one aggregate over the table (or one unpivot plus grouped
aggregates), returned in long form with one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from quarry.operators.order_stats import column_quantiles, null_safe_join, quantile_row


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _long(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: data type name, non-NULL and NULL counts (one pass)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(_c(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(wide, rows)


def profile_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count and percentage of rows (the columns are tested, not names)."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_c(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__m{i}").alias("missing"),
            F.try_divide(F.col(f"__m{i}") * 100.0, F.col("__rows").cast("double")).alias("missing_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(wide, rows)


def profile_cardinality(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False) -> DataFrame:
    """Per column: distinct non-NULL values, compared exactly (or HyperLogLog++)."""
    cols = list(cols or df.columns)
    fn = F.approx_count_distinct if approx else F.count_distinct
    wide = df.agg(*[fn(_c(c)).alias(f"__d{i}") for i, c in enumerate(cols)])
    return _long(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").alias("distinct_values")) for i, c in enumerate(cols)])


def profile_table(df: DataFrame) -> DataFrame:
    """Type, NULL count and share, non-NULL count and exact distinct count per column."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_c(c)).alias(f"__nn{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(_c(c)).alias(f"__d{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
            F.try_divide((F.col("__rows") - F.col(f"__nn{i}")) * 100.0, F.col("__rows").cast("double")).alias("null_pct"),
            F.col(f"__d{i}").alias("distinct_values"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(wide, rows)


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear) and max per column."""
    cols = list(cols or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        aggs += [
            F.count(x).alias(f"__n{i}"), F.avg(x).alias(f"__mean{i}"), F.stddev_samp(x).alias(f"__sd{i}"),
            F.min(x).alias(f"__min{i}"), F.max(x).alias(f"__max{i}"),
        ]
    wide = df.agg(*aggs).crossJoin(quantile_row(df, cols, [0.25, 0.5, 0.75]))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("count"), F.col(f"__mean{i}").alias("mean"),
            F.col(f"__sd{i}").alias("std"), F.col(f"__min{i}").alias("min"),
            F.col(f"__q{i}")[0].alias("q1"), F.col(f"__q{i}")[1].alias("median"), F.col(f"__q{i}")[2].alias("q3"),
            F.col(f"__max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(wide, rows)


def describe_grouped(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Numeric summary of ``col`` per group."""
    x = _c(col).cast("double")
    moments = df.groupBy(*by).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
    )
    out = null_safe_join(moments, column_quantiles(df, [col], [0.25, 0.5, 0.75], by).drop("column_name"), by)
    q = [F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return out.select(*[_c(b) for b in by], "count", "mean", "std", "min", *q, "max")


def _value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) over non-NULL values, values cast to text."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value")) for c in cols])).alias("__s")
    ).select("__s.*")
    return stacked.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, unique, top (most frequent; smallest on ties) and freq per text column.

    A column of NULLs has count and unique 0 and no top.

    Value counts are grouped with map-side combining, so a value held by a third
    of all rows becomes one partial count per partition.
    """
    cols = list(cols or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    vc = _value_counts_long(df, cols)
    out = vc.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(out, "column_name", "left").fillna(0, ["count", "unique"])


def profile_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Value counts of every column in one table: (column_name, value, n)."""
    return _value_counts_long(df, list(cols or df.columns))


def classify_columns(df: DataFrame, ordinal: Sequence[str] = (), limit: int = 20) -> DataFrame:
    """continuous (floating), high_cardinality (> limit distinct), ordinal, else nominal."""
    card = profile_cardinality(df)
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    kind = (
        F.when(F.col("column_name").isin(floating), "continuous")
        .when(F.col("distinct_values") > limit, "high_cardinality")
        .when(F.col("column_name").isin(list(ordinal)), "ordinal")
        .otherwise("nominal")
    )
    return card.withColumn("kind", kind)


def profile_duplicates(df: DataFrame) -> DataFrame:
    """rows, distinct rows (NULL equals NULL), surplus copies and distinct ratio."""
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return total.crossJoin(distinct).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus_copies"),
        F.try_divide(F.col("distinct_rows").cast("double"), F.col("rows").cast("double")).alias("distinct_ratio"),
    )


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric and text summaries in one long table (absent fields are NULL)."""
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    txt = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    parts = []
    if num:
        parts.append(describe_numeric(df, num))
    if txt:
        parts.append(describe_categorical(df, txt))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
