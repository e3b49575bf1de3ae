"""Shared building blocks of the marketplace jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def ts_ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal (no session time zone involved)."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def year_range(col: Column, year: int) -> Column:
    """``col`` within calendar ``year``, as a range Parquet can push down."""
    return (col >= ts_ntz(f"{year}-01-01 00:00:00")) & (col < ts_ntz(f"{year + 1}-01-01 00:00:00"))


def items_with_purchase(spark: SparkSession, data_dir: str, how: str = "left", extra: tuple[str, ...] = ()) -> DataFrame:
    """Item rows with their order's purchase time (orders are unique by order_id)."""
    items = read_table(spark, data_dir, "mkt_order_items")
    orders = read_table(spark, data_dir, "mkt_orders").select("order_id", "order_purchase_timestamp", *extra)
    return items.join(orders, "order_id", how)


def items_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows with the English category name (NULL when unknown)."""
    items = read_table(spark, data_dir, "mkt_order_items")
    products = read_table(spark, data_dir, "mkt_products").select("product_id", "product_category_name")
    names = read_table(spark, data_dir, "category_names")
    return (
        items.join(products, "product_id", "left")
        .join(names, "product_category_name", "left")
        .withColumnRenamed("product_category_name_english", "category")
    )


ITEMS_WITH_CATEGORY_SQL = """
SELECT i.*, c.product_category_name_english AS category
FROM mkt_order_items i
LEFT JOIN mkt_products p ON i.product_id = p.product_id
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
"""


def write_new_table(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` (optionally a catalog table) and read it back.

    The write fails if ``path`` already exists, so nothing written before is
    ever removed; a rerun writes to a fresh folder.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)
    return df.sparkSession.read.parquet(path)
