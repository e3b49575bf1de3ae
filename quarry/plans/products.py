"""Product catalogue profiling and cleaning for exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clean, profile
from quarry.session import cut_lineage, new_output_dir
from quarry.sources.tables import read_table

PRODUCT_NUMERIC = [
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]
PRODUCT_COLUMNS = ["product_id", "product_category_name"] + PRODUCT_NUMERIC


def products_profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_missing(read_table(spark, data_dir, "mkt_products"))


PRODUCTS_PROFILE_MISSING_SQL = "WITH t AS (SELECT COUNT(*) AS n FROM mkt_products) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / ANY_VALUE(t.n) AS missing_pct FROM mkt_products, t"
    for c in PRODUCT_COLUMNS
)


def products_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(read_table(spark, data_dir, "mkt_products"), PRODUCT_NUMERIC)


PRODUCTS_DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(MAX({c}) AS DOUBLE) AS max FROM mkt_products"
    for c in PRODUCT_NUMERIC
)


def products_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, unique, top and freq of each text column of products and sellers."""
    p = profile.describe_categorical(read_table(spark, data_dir, "mkt_products")).withColumn("table_name", F.lit("mkt_products"))
    s = profile.describe_categorical(read_table(spark, data_dir, "mkt_sellers")).withColumn("table_name", F.lit("mkt_sellers"))
    return p.unionByName(s).select("table_name", "column_name", "count", "unique", "top", "freq")


def _categorical_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"(SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(SUM(n) AS BIGINT) AS count, COUNT(*) AS \"unique\", "
        f"first(v ORDER BY n DESC, v) AS top, MAX(n) AS freq "
        f"FROM (SELECT CAST({c} AS VARCHAR) AS v, COUNT(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1))"
        for c in cols
    )


PRODUCTS_DESCRIBE_CATEGORICAL_SQL = (
    _categorical_sql("mkt_products", ["product_id", "product_category_name"])
    + " UNION ALL "
    + _categorical_sql("mkt_sellers", ["seller_id", "seller_city", "seller_state"])
)


def products_classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.classify_columns(read_table(spark, data_dir, "mkt_products"), ordinal=["product_photos_qty"], limit=20)


PRODUCTS_CLASSIFY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_values, "
    + ("'continuous'" if c in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm") else
       f"CASE WHEN COUNT(DISTINCT {c}) > 20 THEN 'high_cardinality' WHEN '{c}' = 'product_photos_qty' THEN 'ordinal' ELSE 'nominal' END")
    + " AS kind FROM mkt_products"
    for c in PRODUCT_COLUMNS
)


def clean_products(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned products and their missing values per column; returns the folder of both.

    Cleaning drops duplicates, then fills text with its mode and numbers with their median.
    """
    folder = new_output_dir(spark, "products_clean")
    distinct = cut_lineage(clean.drop_duplicates(read_table(spark, data_dir, "mkt_products")))
    clean.impute_by_type(distinct).write.parquet(f"{folder}/products")
    profile.profile_missing(spark.read.parquet(f"{folder}/products")).write.parquet(f"{folder}/missing")
    return folder


def products_clean_for_eda(spark: SparkSession, data_dir: str, cleaned: str | None = None) -> DataFrame:
    """The cleaned products, from the folder ``cleaned`` of an earlier cleaning or a new one."""
    return spark.read.parquet(f"{cleaned or clean_products(spark, data_dir)}/products")


def products_clean_missing_report(spark: SparkSession, data_dir: str, cleaned: str | None = None) -> DataFrame:
    """The missing values per column that a cleaning reported (none unless a column is all NULL)."""
    return spark.read.parquet(f"{cleaned or clean_products(spark, data_dir)}/missing")


def _clean_missing_sql() -> str:
    return "WITH c AS (" + _clean_sql() + "), t AS (SELECT COUNT(*) AS n FROM c) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS missing, "
        f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / ANY_VALUE(t.n) AS missing_pct FROM c, t"
        for c in PRODUCT_COLUMNS
    )


def _clean_sql() -> str:
    fills = []
    for c in PRODUCT_COLUMNS:
        if c in ("product_id", "product_category_name"):
            fills.append(f"COALESCE({c}, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT {c} AS v, COUNT(*) AS n FROM d WHERE {c} IS NOT NULL GROUP BY 1))) AS {c}")
        elif c in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"):
            fills.append(f"COALESCE({c}, (SELECT quantile_cont({c}, 0.5) FROM d)) AS {c}")
        else:
            fills.append(f"COALESCE({c}, CAST(round((SELECT quantile_cont({c}, 0.5) FROM d)) AS INTEGER)) AS {c}")
    return "WITH d AS (SELECT DISTINCT * FROM mkt_products) SELECT " + ", ".join(fills) + " FROM d"


PRODUCTS_CLEAN_FOR_EDA_SQL = _clean_sql()


def products_weight_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weights filled with their category's median weight (NULL category is a group)."""
    p = read_table(spark, data_dir, "mkt_products").select("product_id", "product_category_name", "product_weight_g")
    out = clean.impute_group_median(p, "product_weight_g", ["product_category_name"], name="weight_filled")
    return out.select("product_id", "product_category_name", "weight_filled")


PRODUCTS_WEIGHT_GROUP_MEDIAN_SQL = """
WITH m AS (SELECT product_category_name, quantile_cont(product_weight_g, 0.5) AS med FROM mkt_products GROUP BY 1)
SELECT p.product_id, p.product_category_name, COALESCE(p.product_weight_g, m.med) AS weight_filled
FROM mkt_products p LEFT JOIN m ON p.product_category_name IS NOT DISTINCT FROM m.product_category_name
"""

PRODUCTS_CLEAN_MISSING_REPORT_SQL = _clean_missing_sql()
