"""Checks between the marketplace tables, run before anyone reports from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir
from quarry.sources.tables import MARKETPLACE_TABLES, TABLE_KEYS, read_table

#: Rule: the table whose rows must have a match, their column, and the table and column to find it in.
REFERENCES = {
    "item_order": ("mkt_order_items", "order_id", "mkt_orders", "order_id"),
    "item_product": ("mkt_order_items", "product_id", "mkt_products", "product_id"),
    "item_seller": ("mkt_order_items", "seller_id", "mkt_sellers", "seller_id"),
    "payment_order": ("mkt_payments", "order_id", "mkt_orders", "order_id"),
    "order_payment": ("mkt_orders", "order_id", "mkt_payments", "order_id"),
    "product_category": ("mkt_products", "product_category_name", "category_names", "product_category_name"),
    "seller_zip": ("mkt_sellers", "seller_zip_code_prefix", "zip_geolocation", "geolocation_zip_code_prefix"),
}
#: The times of an order, in the sequence in which they must come.
ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def _offending(rows: DataFrame, rule: str, table: str) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.to_json(F.struct(*TABLE_KEYS[table])).alias("row_key"))


def check_marketplace(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every row that breaks a rule to a new table at ``path``, and count them: (``rule``, ``checked``, ``violations``).

    The written table has ``rule``, ``table_name`` and ``row_key``, the key of the row as JSON. A NULL
    category is not checked; any other NULL reference is a broken one. Only keys are read and shuffled.
    """
    orders = tables["mkt_orders"]
    delivered = F.col("order_status") == "delivered"
    early = [F.greatest(*ORDER_TIMES[:i]) > F.col(ORDER_TIMES[i]) if i > 1 else F.col(ORDER_TIMES[0]) > F.col(ORDER_TIMES[1]) for i in range(1, len(ORDER_TIMES))]
    broken = [
        _offending(orders.where(delivered & F.col("order_delivered_customer_date").isNull()), "delivery_date", "mkt_orders"),
        _offending(orders.where(reduce(lambda a, b: a | b, [F.coalesce(x, F.lit(False)) for x in early])), "time_order", "mkt_orders"),
    ]
    covered = {"delivery_date": ("mkt_orders", F.count_if(delivered)), "time_order": ("mkt_orders", F.count("*"))}
    for rule, (table, column, other, key) in REFERENCES.items():
        rows = tables[table]
        if rule == "product_category":
            rows = rows.where(F.col(column).isNotNull())
        known = tables[other].select(F.col(key).alias("known"))
        broken.append(_offending(rows.join(known, F.col(column) == F.col("known"), "left_anti"), rule, table))
        covered[rule] = table, F.count(column) if rule == "product_category" else F.count("*")
    reduce(DataFrame.union, broken).write.parquet(path)

    counts = []
    for table in sorted({table for table, _ in covered.values()}):
        own = [F.struct(F.lit(rule).alias("rule"), count.alias("checked")) for rule, (of, count) in covered.items() if of == table]
        counts.append(tables[table].agg(F.array(*own).alias("rules")).select(F.explode("rules").alias("x")).select("x.*"))
    violations = orders.sparkSession.read.parquet(path).groupBy("rule").agg(F.count("*").alias("violations"))
    return reduce(DataFrame.union, counts).join(violations, "rule", "left").select("rule", "checked", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def marketplace_integrity_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Broken references and impossible dates in the marketplace tables, nine rules in all."""
    tables = {name: read_table(spark, data_dir, name) for name in MARKETPLACE_TABLES}
    return check_marketplace(tables, path or new_output_dir(spark, "marketplace_integrity"))


MARKETPLACE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, COUNT(*) AS checked, COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{key} = t.{column})) AS violations "
    f"FROM {table} t" + (f" WHERE {column} IS NOT NULL" if rule == "product_category" else "")
    for rule, (table, column, other, key) in REFERENCES.items()
) + """
UNION ALL SELECT 'delivery_date', COUNT(*), COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) FROM mkt_orders WHERE order_status = 'delivered'
UNION ALL SELECT 'time_order', COUNT(*), COUNT(*) FILTER (WHERE order_purchase_timestamp > order_approved_at
  OR greatest(order_purchase_timestamp, order_approved_at) > order_delivered_carrier_date
  OR greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) > order_delivered_customer_date) FROM mkt_orders
"""
