"""CSV input and output, literal tables and generated random columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType


#: Texts that stand for a missing value.
MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A")
#: Quotes are doubled inside quotes, as most tools expect, so backslashes are plain characters.
_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, missing: Iterable[str] = MISSING) -> DataFrame:
    """Read headed CSV files (a file, folder or glob on any Hadoop file system) as :func:`sink_csv` writes them.

    Columns get the types of ``schema``. Text that equals one of ``missing`` exactly becomes NULL; without ``""`` among
    them, quoted empty text stays apart from NULL. A number, date or flag that can't be read is NULL.
    Values may hold line breaks, so each file is read by one task. Without a schema, types are
    inferred, which takes another pass over the data.
    """
    # Only a missing field can be NULL at first: no text equals this name.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=f"missing-{uuid.uuid4().hex}")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    texts, tokens = reader.schema(StructType([StructField(field.name, StringType()) for field in fields])).csv(path), list(missing)
    columns = []
    for field in fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            value = F.when(~value.isin(tokens), value) if tokens else value
        else:
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return texts.select(*columns)


def sink_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new folder of CSV files with a header each, from which :func:`scan_csv` gets every value back.

    NULL is an empty field and empty text a quoted one. The size of a file is bounded, as a
    reader that allows line breaks in values can't split it.
    """
    options = {**_DIALECT, "nullValue": "", "emptyValue": '""', "maxRecordsPerFile": rows_per_file}
    df.write.mode("errorifexists").options(**options).csv(path)


def from_records(spark: SparkSession, rows: Sequence[Sequence] | Sequence[dict], schema: StructType | str) -> DataFrame:
    """A small literal table (lookup values, parameters) with an explicit schema."""
    return spark.createDataFrame(list(rows), schema=schema)


def random_columns(
    spark: SparkSession,
    n: int,
    specs: dict[str, tuple],
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Table of ``n`` random draws per column, repeatable for a fixed partition count.

    ``specs`` maps a name to ``("uniform", low, high)`` or ``("normal", mean, std)``.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    base = spark.range(0, n, 1, parts)
    cols: list[Column] = [F.col("id")]
    for i, (name, spec) in enumerate(specs.items()):
        kind, a, b = spec
        if kind == "uniform":
            cols.append((F.lit(a) + F.rand(seed + i) * F.lit(b - a)).alias(name))
        elif kind == "normal":
            cols.append((F.lit(a) + F.randn(seed + i) * F.lit(b)).alias(name))
        else:
            raise ValueError(f"unknown distribution {kind!r}")
    return base.select(*cols)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric or the categorical (text and boolean) columns; no job runs."""
    if kind == "numeric":
        names = numeric_columns(df)
    elif kind == "categorical":
        names = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "boolean")]
    else:
        raise ValueError("kind must be 'numeric' or 'categorical'")
    return df.select(*[F.col(f"`{n}`") for n in names])
