"""Declared schemas of the project's raw tables and a reader that enforces them.

Reading with a declared schema (never an inferred one) keeps the plan stable
when files drift, lets Parquet prune columns and push filters, and avoids a
schema-inference pass over every file footer at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names and types of each raw table, in file order.
TABLE_DDL = {
    "mkt_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "mkt_order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"
    ),
    "mkt_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "mkt_products": (
        "product_id STRING, product_category_name STRING, product_name_length INT, "
        "product_description_length INT, product_photos_qty INT, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE"
    ),
    "mkt_sellers": (
        "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING"
    ),
    "zip_geolocation": (
        "geolocation_zip_code_prefix INT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
    "retail_lines": (
        "invoice_no BIGINT, stock_code STRING, description STRING, quantity INT, "
        "invoice_date STRING, unit_price DOUBLE, customer_id BIGINT, country STRING"
    ),
    "store_orders": (
        "row_id BIGINT, order_id STRING, order_date STRING, ship_date STRING, "
        "customer_id STRING, customer_name STRING, product_id STRING, product_name STRING, "
        "sub_category STRING, sales DOUBLE, quantity INT, profit DOUBLE"
    ),
    "rental_payments": (
        "payment_id BIGINT, customer_id BIGINT, staff_id INT, rental_id BIGINT, "
        "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ"
    ),
    "subscribers": (
        "customer_id STRING, city STRING, internet_service STRING, tenure_months INT, "
        "monthly_charges DOUBLE, total_charges DOUBLE, churn_label STRING, "
        "churn_value INT, churn_reason STRING"
    ),
    "ab_trials": (
        "row_id BIGINT, experiment STRING, control DOUBLE, variant1 DOUBLE, variant2 DOUBLE"
    ),
}

# Business keys: a row is valid for ingestion only if its key is present and unique.
TABLE_KEYS = {
    "mkt_orders": ["order_id"],
    "mkt_order_items": ["order_id", "order_item_id"],
    "mkt_payments": ["order_id", "payment_sequential"],
    "mkt_products": ["product_id"],
    "mkt_sellers": ["seller_id"],
    "category_names": ["product_category_name"],
    "zip_geolocation": [],
}

MARKETPLACE_TABLES = [
    "mkt_orders",
    "mkt_order_items",
    "mkt_payments",
    "mkt_products",
    "mkt_sellers",
    "zip_geolocation",
    "category_names",
]


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    schema = table_schema(name) if name in TABLE_DDL else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def scan_dataset(spark: SparkSession, data_dir: str, names: list[str], views: bool = True) -> dict[str, DataFrame]:
    """Load several related tables; optionally register each as a temp view."""
    out = {}
    for name in names:
        df = read_table(spark, data_dir, name)
        if views:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out
