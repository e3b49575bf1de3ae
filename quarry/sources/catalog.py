"""Table definition and modification on Parquet catalog tables.

Parquet tables have no UPDATE, DELETE or constraints, so row changes are
expressed as transformations whose result is written to a *new* table; a path
that a plan is still reading is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{loc}")


def create_table(spark: SparkSession, name: str, ddl: str, location: str | None = None) -> None:
    """``CREATE TABLE name (ddl) USING parquet``; ``name`` may be ``db.table``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{loc}")


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows by column name; target columns the rows lack become NULL."""
    target = spark.table(name)
    aligned = rows.select(
        *[
            (F.col(quote(f.name)) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    aligned.write.insertInto(name)


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Change the given columns on rows where ``cond`` is true; one projection."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({k: F.when(hit, v).otherwise(F.col(quote(k))) for k, v in values.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL stay (SQL DELETE)."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def delete_in(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows whose key appears in ``keys`` (DELETE ... WHERE key IN (subquery))."""
    return df.join(keys.select(*on).distinct(), list(on), "left_anti")


def alter_columns(
    df: DataFrame,
    add: dict[str, str] | None = None,
    drop: Sequence[str] = (),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Add typed NULL columns, drop and rename columns; write the result anew."""
    out = df
    for name, dtype in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(dtype))
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def truncate_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def check_constraints(df: DataFrame, key: Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """One row of violation counts: duplicate keys, NULL keys and NULLs per column.

    Computed in two aggregates (key counts, then a global sum), so nothing
    beyond one row per key crosses a shuffle.
    """
    key_cols = [F.col(quote(k)) for k in key]
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | c.isNull()
    per_key = df.groupBy(*key_cols).agg(F.count("*").alias("_n"))
    dup = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_with_duplicate_key"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
    )
    nulls = df.agg(
        F.count_if(null_key).alias("rows_with_null_key"),
        *[F.count_if(F.col(quote(c)).isNull()).alias(f"null_{c}") for c in not_null],
    )
    return dup.crossJoin(nulls)


def write_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet catalog table (optionally at an explicit path).

    ``overwrite`` makes a rerun after a failure replace partial output instead of
    adding to it.
    """
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
