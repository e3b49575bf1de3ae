"""Wide tables and summaries that analysts start from: orders with their payments,
late deliveries by seller, product search, shipping delays and subscriber groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.operators.order_stats import column_quantiles, null_safe_join
from quarry.plans.ingest import repoint_table
from quarry.plans.store import STORE_DEDUPE_SQL, deduplicated_lines
from quarry.session import new_output_dir
from quarry.sources.tables import read_table


def marketplace_order_mart(spark: SparkSession, data_dir: str, table: str = "marketplace_order_mart") -> DataFrame:
    """One row per order with its items, payments, open balance and lateness, written as ``table``.

    Items and payments are summed by order before they meet, so neither multiplies the other.
    """
    orders = read_table(spark, data_dir, "mkt_orders")
    items = read_table(spark, data_dir, "mkt_order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("item_value"), F.sum("freight_value").alias("freight_value"),
    )
    paid = read_table(spark, data_dir, "mkt_payments").groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid_value"))
    mart = orders.join(items, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "customer_id", "order_status", F.to_date("order_purchase_timestamp").alias("purchase_date"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("items", "sellers")], "item_value", "freight_value",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "paid_value",
        F.round(F.col("paid_value") - F.col("item_value") - F.col("freight_value"), 2).alias("balance"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("is_late"),
    )
    path = new_output_dir(spark, "order_mart")
    mart.write.parquet(path)
    repoint_table(spark, table, path)
    return spark.read.parquet(path)


MARKETPLACE_ORDER_MART_SQL = """
WITH i AS (SELECT order_id, COUNT(*) AS items, COUNT(DISTINCT seller_id) AS sellers, SUM(price) AS item_value, SUM(freight_value) AS freight_value
           FROM mkt_order_items GROUP BY 1),
p AS (SELECT order_id, COUNT(*) AS payments, SUM(payment_value) AS paid_value FROM mkt_payments GROUP BY 1)
SELECT o.order_id, customer_id, order_status, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       COALESCE(items, 0) AS items, COALESCE(sellers, 0) AS sellers, item_value, freight_value, COALESCE(payments, 0) AS payments, paid_value,
       round(paid_value - item_value - freight_value, 2) AS balance, order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM mkt_orders o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
"""


def marketplace_seller_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each seller's delivered orders that came after the estimated date."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    delivered = read_table(spark, data_dir, "mkt_orders").filter(F.col("order_delivered_customer_date").isNotNull()).select("order_id", late.alias("late"))
    sold = read_table(spark, data_dir, "mkt_order_items").filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    counts = sold.join(delivered, "order_id").groupBy("seller_id").agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    states = read_table(spark, data_dir, "mkt_sellers").groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    return counts.join(states, "seller_id", "left").select("seller_id", "seller_state", "delivered_orders", "late_orders", (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


MARKETPLACE_SELLER_DELIVERY_SLA_SQL = """
WITH s AS (SELECT DISTINCT order_id, seller_id FROM mkt_order_items WHERE seller_id IS NOT NULL),
c AS (SELECT seller_id, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders
      FROM s JOIN mkt_orders o ON s.order_id = o.order_id WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1)
SELECT c.seller_id, m.seller_state, delivered_orders, late_orders, late_orders / delivered_orders AS late_share
FROM c LEFT JOIN (SELECT seller_id, MIN(seller_state) AS seller_state FROM mkt_sellers GROUP BY 1) m ON c.seller_id = m.seller_id
"""

SEARCH_PATTERNS = ("%gift bag%", "% box", "heart %")


def retail_product_search(spark: SparkSession, data_dir: str, patterns: Sequence[str] = SEARCH_PATTERNS) -> DataFrame:
    """Descriptions that match any of the LIKE patterns, ignoring case, with their lines, units and stock codes."""
    clean = F.lower(F.btrim(F.col("description"), F.lit(" \t\r\n")))
    lines = read_table(spark, data_dir, "retail_lines").select(clean.alias("clean"), "quantity", "stock_code")
    found = lines.filter(reduce(lambda a, b: a | b, [F.col("clean").ilike(pattern) for pattern in patterns]))
    return found.groupBy("clean").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.count_distinct("stock_code").alias("stock_codes"))


RETAIL_PRODUCT_SEARCH_SQL = """
WITH c AS (SELECT lower(trim(description, ' ' || chr(9) || chr(10) || chr(13))) AS clean, quantity, stock_code FROM retail_lines)
SELECT clean, COUNT(*) AS lines, SUM(quantity) AS units, COUNT(DISTINCT stock_code) AS stock_codes
FROM c WHERE clean LIKE '%gift bag%' OR clean LIKE '% box' OR clean LIKE 'heart %' GROUP BY 1
"""


def store_ship_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per sub-category, over deduplicated lines with two real dates."""
    delay = F.date_diff(dates.parse_mdy(F.col("ship_date")), dates.parse_mdy(F.col("order_date")))
    lines = deduplicated_lines(read_table(spark, data_dir, "store_orders")).select("sub_category", delay.alias("days")).filter(F.col("days").isNotNull())
    moments = lines.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("days").alias("mean_days"), F.stddev_samp("days").alias("std_days"), F.min("days").alias("min_days"), F.max("days").alias("max_days"),
    )
    out = null_safe_join(moments, column_quantiles(lines, ["days"], [0.25, 0.5, 0.75], ["sub_category"]), ["sub_category"])
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return out.select("sub_category", "lines", "mean_days", "std_days", "min_days", *quartiles, "max_days")


STORE_SHIP_DELAY_SQL = f"""
WITH l AS ({STORE_DEDUPE_SQL}),
d AS (SELECT sub_category, date_diff('day', CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE), CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE)) AS days FROM l)
SELECT sub_category, COUNT(*) AS lines, AVG(days) AS mean_days, STDDEV_SAMP(days) AS std_days, MIN(days) AS min_days,
       quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3, MAX(days) AS max_days
FROM d WHERE days IS NOT NULL GROUP BY 1
"""

GROUPINGS = ("internet_service", "churn_label")
MEASURES = ("tenure_months", "monthly_charges", "total_charges")


def subscriber_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure and charges summarised per internet service and, separately, per churn label."""
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).alias("group_value")) for g in GROUPINGS]))
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).cast("double").alias("v")) for m in MEASURES]))
    wide = read_table(spark, data_dir, "subscribers").select(groups.alias("g"), *MEASURES).select("g.*", *MEASURES).filter(F.col("group_value").isNotNull())
    keys = ["group_column", "group_value", "column_name"]
    moments = wide.select("group_column", "group_value", measures.alias("m")).select("group_column", "group_value", "m.*").groupBy(*keys).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"),
    )
    out = null_safe_join(moments, column_quantiles(wide, MEASURES, [0.25, 0.5, 0.75], keys[:2]), keys)
    return out.select(*keys, "count", "mean", "std", "min", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))], "max")


SUBSCRIBER_GROUP_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS group_column, {g} AS group_value, '{m}' AS column_name, COUNT({m}) AS count, AVG({m}) AS mean, STDDEV_SAMP({m}) AS std, "
    f"CAST(MIN({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3, "
    f"CAST(MAX({m}) AS DOUBLE) AS max FROM subscribers WHERE {g} IS NOT NULL GROUP BY {g}"
    for g in GROUPINGS for m in MEASURES
)
