"""Marketplace analyses: order filters, revenue by period, seller locations,
category pivots, payment crosstabs, delivery times and set-style reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.functions.text import normalize_text
from quarry.operators import clean, features, ranking, reshape
from quarry.operators.relational import set_membership
from quarry.operators.sampling import sample_per_group, sample_slovin
from quarry.operators.selection import quantiles_of
from quarry.plans.common import items_with_category, items_with_purchase, ts_ntz, year_range
from quarry.sources.tables import read_table

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]


def delivered_orders_in_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Delivered orders purchased in ``year`` (status compared exactly)."""
    o = read_table(spark, data_dir, "mkt_orders")
    return o.filter((F.col("order_status") == "delivered") & year_range(F.col("order_purchase_timestamp"), year))


DELIVERED_ORDERS_IN_YEAR_SQL = """
SELECT * FROM mkt_orders
WHERE order_status = 'delivered'
  AND order_purchase_timestamp >= TIMESTAMP '2018-01-01' AND order_purchase_timestamp < TIMESTAMP '2019-01-01'
"""


def orders_in_transit_or_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    o = read_table(spark, data_dir, "mkt_orders")
    return o.filter(F.col("order_status").isin("delivered", "shipped")).select(
        "order_id", "order_status", "order_purchase_timestamp"
    )


ORDERS_IN_TRANSIT_OR_DELIVERED_SQL = """
SELECT order_id, order_status, order_purchase_timestamp FROM mkt_orders
WHERE order_status IN ('delivered', 'shipped')
"""


def monthly_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sum, mean and line count per purchase month (items without an order: NULL month)."""
    j = items_with_purchase(spark, data_dir, "left")
    return j.groupBy(dates.month_start(F.col("order_purchase_timestamp")).alias("order_month")).agg(
        F.sum("price").alias("price_sum"), F.avg("price").alias("price_mean"), F.count(F.lit(1)).alias("items")
    )


MONTHLY_ITEM_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       SUM(i.price) AS price_sum, AVG(i.price) AS price_mean, COUNT(*) AS items
FROM mkt_order_items i LEFT JOIN mkt_orders o ON i.order_id = o.order_id
GROUP BY 1
"""


def yearly_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    j = items_with_purchase(spark, data_dir, "left")
    return j.groupBy(F.year("order_purchase_timestamp").alias("order_year")).agg(
        F.sum("price").alias("price_sum"), F.avg("price").alias("price_mean")
    )


YEARLY_ITEM_REVENUE_SQL = """
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
       SUM(i.price) AS price_sum, AVG(i.price) AS price_mean
FROM mkt_order_items i LEFT JOIN mkt_orders o ON i.order_id = o.order_id
GROUP BY 1
"""


def day_night_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month and Day (06:00-17:59) or Night period."""
    j = items_with_purchase(spark, data_dir, "inner")
    ts = F.col("order_purchase_timestamp")
    return j.groupBy(dates.month_start(ts).alias("order_month"), dates.day_or_night(ts).alias("order_period")).agg(
        F.sum("price").alias("price_sum"), F.avg("price").alias("price_mean"), F.count(F.lit(1)).alias("items")
    )


DAY_NIGHT_ITEM_STATS_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       CASE WHEN hour(o.order_purchase_timestamp) >= 6 AND hour(o.order_purchase_timestamp) < 18
            THEN 'Day' ELSE 'Night' END AS order_period,
       SUM(i.price) AS price_sum, AVG(i.price) AS price_mean, COUNT(*) AS items
FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""


def seller_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers per zip prefix, with the prefix's first (city, state) in code-point order.

    The geolocation side is reduced to one row per prefix by a grouped
    ``min`` (partial aggregation absorbs a prefix with very many points)
    before it meets the sellers.
    """
    sellers = read_table(spark, data_dir, "mkt_sellers")
    geo = read_table(spark, data_dir, "zip_geolocation")
    counts = sellers.groupBy(F.col("seller_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("total_sellers")
    )
    first = geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.min(F.struct(F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"))).alias("g")
    )
    return counts.join(first, "zip_code_prefix", "left").select("zip_code_prefix", "total_sellers", "g.city", "g.state")


SELLER_LOCATIONS_SQL = """
WITH g AS (
  SELECT geolocation_zip_code_prefix AS z,
         first(geolocation_city ORDER BY geolocation_city, geolocation_state) AS city,
         first(geolocation_state ORDER BY geolocation_city, geolocation_state) AS state
  FROM zip_geolocation GROUP BY 1)
SELECT s.seller_zip_code_prefix AS zip_code_prefix, COUNT(*) AS total_sellers, any_value(g.city) AS city, any_value(g.state) AS state
FROM mkt_sellers s LEFT JOIN g ON s.seller_zip_code_prefix = g.z
GROUP BY 1
"""


def category_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean item price per seller and English category, 0.0 where none; long form.

    Means are grouped first; then only the sellers and categories that occur are
    crossed, which makes the rows of the result.
    """
    j = items_with_category(spark, data_dir).filter(F.col("category").isNotNull())
    means = j.groupBy("seller_id", "category").agg(F.avg("price").alias("mean_price"))
    return reshape.pair_grid(means, "seller_id", "category", "mean_price", 0.0)


CATEGORY_PRICE_MATRIX_SQL = """
WITH j AS (
  SELECT i.seller_id, c.product_category_name_english AS category, i.price
  FROM mkt_order_items i
  LEFT JOIN mkt_products p ON i.product_id = p.product_id
  LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
  WHERE c.product_category_name_english IS NOT NULL),
m AS (SELECT seller_id, category, AVG(price) AS mean_price FROM j GROUP BY 1, 2)
SELECT s.seller_id, c.category, COALESCE(m.mean_price, 0.0) AS mean_price
FROM (SELECT DISTINCT seller_id FROM j) s
CROSS JOIN (SELECT DISTINCT category FROM j) c
LEFT JOIN m ON m.seller_id = s.seller_id AND m.category = c.category
"""


def payment_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each order status within each payment type, rounded half to even."""
    pay = read_table(spark, data_dir, "mkt_payments").select("order_id", "payment_type")
    orders = read_table(spark, data_dir, "mkt_orders").select("order_id", "order_status")
    j = pay.join(orders, "order_id", "left").filter(F.col("payment_type").isNotNull() & F.col("order_status").isNotNull())
    return reshape.crosstab_long(j, "payment_type", "order_status", normalize="index", digits=2)


PAYMENT_STATUS_CROSSTAB_SQL = """
WITH j AS (
  SELECT p.payment_type, o.order_status FROM mkt_payments p LEFT JOIN mkt_orders o ON p.order_id = o.order_id
  WHERE p.payment_type IS NOT NULL AND o.order_status IS NOT NULL),
c AS (SELECT payment_type, order_status, COUNT(*) AS n FROM j GROUP BY 1, 2),
t AS (SELECT payment_type, COUNT(*) AS total FROM j GROUP BY 1)
SELECT a.payment_type, b.order_status,
       round_even(COALESCE(c.n, 0) / t.total, 2) AS share
FROM (SELECT DISTINCT payment_type FROM j) a CROSS JOIN (SELECT DISTINCT order_status FROM j) b
JOIN t ON t.payment_type = a.payment_type
LEFT JOIN c ON c.payment_type = a.payment_type AND c.order_status = b.order_status
"""


def daily_item_revenue_in_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    j = items_with_purchase(spark, data_dir, "inner").filter(year_range(F.col("order_purchase_timestamp"), year))
    return j.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("items")
    )


DAILY_ITEM_REVENUE_IN_YEAR_SQL = """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date, SUM(i.price) AS price_sum, COUNT(*) AS items
FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2019-01-01'
GROUP BY 1
"""


def order_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days to delivery and lateness against the estimate, per delivered order."""
    o = read_table(spark, data_dir, "mkt_orders").filter(F.col("order_delivered_customer_date").isNotNull())
    d = F.col("order_delivered_customer_date")
    return o.select(
        "order_id",
        dates.elapsed_days(d, F.col("order_purchase_timestamp")).alias("delivery_days"),
        dates.elapsed_days(d, F.col("order_estimated_delivery_date")).alias("late_days"),
        (d > F.col("order_estimated_delivery_date")).alias("is_late"),
    )


ORDER_DELIVERY_TIMES_SQL = """
SELECT order_id,
  CAST(trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
  CAST(trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS late_days,
  order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM mkt_orders WHERE order_delivered_customer_date IS NOT NULL
"""


def order_delivery_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database-style calendar age from purchase to delivery."""
    o = read_table(spark, data_dir, "mkt_orders").filter(F.col("order_delivered_customer_date").isNotNull())
    age = dates.calendar_age(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    return o.select("order_id", age.alias("a")).select("order_id", "a.months", "a.days", "a.seconds")


ORDER_DELIVERY_AGE_SQL = """
WITH a AS (SELECT order_id, age(order_delivered_customer_date, order_purchase_timestamp) AS g
           FROM mkt_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT order_id,
  CAST(date_part('year', g) * 12 + date_part('month', g) AS INTEGER) AS months,
  CAST(date_part('day', g) AS INTEGER) AS days,
  CAST(date_part('hour', g) * 3600 + date_part('minute', g) * 60 + date_part('second', g) AS BIGINT) AS seconds
FROM a
"""


def order_status_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase year, one zero-filled column per known status."""
    o = read_table(spark, data_dir, "mkt_orders")
    wide = o.groupBy(F.year("order_purchase_timestamp").alias("order_year")).pivot("order_status", ORDER_STATUSES).count()
    return wide.select("order_year", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in ORDER_STATUSES])


ORDER_STATUS_YEAR_PIVOT_SQL = "SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year, " + ", ".join(
    f"COUNT(*) FILTER (WHERE order_status = '{s}') AS {s}" for s in ORDER_STATUSES
) + " FROM mkt_orders GROUP BY 1"


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans both ways: orders no item references, and item order ids with no order."""
    o = read_table(spark, data_dir, "mkt_orders").select("order_id", "order_status")
    i = read_table(spark, data_dir, "mkt_order_items").select("order_id")
    lonely = o.join(i, "order_id", "left_anti").select("order_id", F.lit("order_without_items").alias("side"), "order_status")
    orphans = (
        i.join(o, "order_id", "left_anti").distinct()
        .select("order_id", F.lit("items_without_order").alias("side"), F.lit(None).cast("string").alias("order_status"))
    )
    return lonely.unionByName(orphans)


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_id, 'order_without_items' AS side, o.order_status FROM mkt_orders o
WHERE NOT EXISTS (SELECT 1 FROM mkt_order_items i WHERE i.order_id = o.order_id)
UNION ALL
SELECT DISTINCT i.order_id, 'items_without_order' AS side, CAST(NULL AS VARCHAR) FROM mkt_order_items i
WHERE NOT EXISTS (SELECT 1 FROM mkt_orders o WHERE o.order_id = i.order_id)
"""


def geolocation_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = read_table(spark, data_dir, "zip_geolocation")
    from quarry.operators.profile import profile_duplicates

    dup = profile_duplicates(geo)
    per = geo.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("repeated_prefixes"), F.max("n").alias("max_rows_per_prefix")
    )
    return dup.crossJoin(per)


GEOLOCATION_DUPLICATE_REPORT_SQL = """
WITH t AS (SELECT COUNT(*) AS rows FROM zip_geolocation),
d AS (SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM zip_geolocation)),
p AS (SELECT COUNT(*) FILTER (WHERE n > 1) AS repeated_prefixes, MAX(n) AS max_rows_per_prefix
      FROM (SELECT geolocation_zip_code_prefix, COUNT(*) AS n FROM zip_geolocation GROUP BY 1))
SELECT rows, distinct_rows, rows - distinct_rows AS surplus_copies, distinct_rows / rows AS distinct_ratio,
       repeated_prefixes, max_rows_per_prefix FROM t, d, p
"""


def geolocation_first_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative point per zip prefix (smallest city, state, lat, lng) and the point count."""
    geo = read_table(spark, data_dir, "zip_geolocation")
    best = F.min(F.struct(
        F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
    ))
    g = geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        best.alias("b"), F.count(F.lit(1)).alias("points")
    )
    return g.select("zip_code_prefix", "b.lat", "b.lng", "b.city", "b.state", "points")


GEOLOCATION_FIRST_PER_ZIP_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
  first(geolocation_lat ORDER BY geolocation_city, geolocation_state, geolocation_lat, geolocation_lng) AS lat,
  first(geolocation_lng ORDER BY geolocation_city, geolocation_state, geolocation_lat, geolocation_lng) AS lng,
  first(geolocation_city ORDER BY geolocation_city, geolocation_state, geolocation_lat, geolocation_lng) AS city,
  first(geolocation_state ORDER BY geolocation_city, geolocation_state, geolocation_lat, geolocation_lng) AS state,
  COUNT(*) AS points
FROM zip_geolocation GROUP BY 1
"""


def city_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean city names (lower case, outer white space removed) and the spellings each merges."""
    s = read_table(spark, data_dir, "mkt_sellers").select(F.col("seller_city").alias("raw"))
    g = read_table(spark, data_dir, "zip_geolocation").select(F.col("geolocation_city").alias("raw"))
    both = s.unionByName(g).filter(F.col("raw").isNotNull())
    return both.groupBy(normalize_text(F.col("raw")).alias("clean")).agg(
        F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )


CITY_NAME_NORMALIZE_SQL = r"""
WITH b AS (SELECT seller_city AS raw FROM mkt_sellers UNION ALL SELECT geolocation_city FROM zip_geolocation)
SELECT lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS clean, COUNT(DISTINCT raw) AS spellings, COUNT(*) AS rows
FROM b WHERE raw IS NOT NULL GROUP BY 1
"""


def payment_type_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes (sorted levels) and one-hot indicators of payment type."""
    p = read_table(spark, data_dir, "mkt_payments").select("order_id", "payment_sequential", "payment_type")
    coded = features.encode_label(p, "payment_type", "code")
    return features.encode_one_hot(coded, "payment_type", PAYMENT_TYPES, prefix="is_")


PAYMENT_TYPE_ENCODING_SQL = """
WITH lv AS (SELECT payment_type, CAST(ROW_NUMBER() OVER (ORDER BY payment_type) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT payment_type FROM mkt_payments WHERE payment_type IS NOT NULL))
SELECT p.order_id, p.payment_sequential, p.payment_type, lv.code,
""" + ",\n".join(
    f"  CAST(COALESCE(p.payment_type = '{t}', false) AS INTEGER) AS is_{t}" for t in PAYMENT_TYPES
) + """
FROM mkt_payments p LEFT JOIN lv ON p.payment_type = lv.payment_type
"""


def weekday_daypart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue by purchase weekday and by part of the day, in one grouped pass."""
    j = items_with_purchase(spark, data_dir, "inner")
    ts = F.col("order_purchase_timestamp")
    tags = F.array(
        F.struct(F.lit("weekday").alias("grain"), dates.weekday_name(ts).alias("label")),
        F.struct(F.lit("day_part").alias("grain"), dates.day_part(ts).alias("label")),
    )
    return (
        j.select(F.explode(tags).alias("t"), "price")
        .groupBy("t.grain", "t.label")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"), F.avg("price").alias("mean_price"))
    )


WEEKDAY_DAYPART_REVENUE_SQL = """
WITH j AS (SELECT i.price, o.order_purchase_timestamp AS ts FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id)
SELECT 'weekday' AS grain, dayname(ts) AS label, SUM(price) AS revenue, COUNT(*) AS items, AVG(price) AS mean_price
FROM j GROUP BY 1, 2
UNION ALL
SELECT 'day_part', CASE WHEN hour(ts) >= 5 AND hour(ts) < 12 THEN 'Pagi' WHEN hour(ts) >= 12 AND hour(ts) < 15 THEN 'Siang'
                        WHEN hour(ts) >= 15 AND hour(ts) < 18 THEN 'Sore' ELSE 'Malam' END,
       SUM(price), COUNT(*), AVG(price)
FROM j GROUP BY 1, 2
"""


def seasonal_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of monthly revenue per month of year (two aggregations)."""
    j = items_with_purchase(spark, data_dir, "inner")
    monthly = j.groupBy(dates.month_start(F.col("order_purchase_timestamp")).alias("m")).agg(F.sum("price").alias("rev"))
    return monthly.groupBy(F.month("m").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("years"), F.avg("rev").alias("mean_monthly_revenue")
    )


SEASONAL_AVERAGE_REVENUE_SQL = """
WITH m AS (SELECT date_trunc('month', o.order_purchase_timestamp) AS m, SUM(i.price) AS rev
           FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id GROUP BY 1)
SELECT CAST(month(m) AS INTEGER) AS month_of_year, COUNT(*) AS years, AVG(rev) AS mean_monthly_revenue FROM m GROUP BY 1
"""


def product_leaderboard(spark: SparkSession, data_dir: str, as_of: str = "2019-09-01", k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue and by items sold, overall and in the 6 months before ``as_of``.

    Each item is tagged with the windows it falls in, one grouped aggregate
    computes both measures, and a per-(window, measure) top-k (pre-limited
    before its shuffle) picks the leaders; only those meet the category join.
    """
    j = items_with_purchase(spark, data_dir, "inner")
    ts = F.col("order_purchase_timestamp")
    start = F.add_months(F.lit(as_of).cast("date"), -6).cast("timestamp_ntz")
    end = F.lit(as_of).cast("date").cast("timestamp_ntz")
    windows = F.array(F.lit("all"), F.when((ts >= start) & (ts < end), F.lit("last_6_months")))
    per = (
        j.select(F.explode(F.filter(windows, lambda w: w.isNotNull())).alias("window"), "product_id", "price")
        .groupBy("window", "product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).cast("double").alias("items"))
    )
    long = per.select(
        "window", "product_id",
        F.explode(F.array(
            F.struct(F.lit("revenue").alias("measure"), F.col("revenue").alias("value")),
            F.struct(F.lit("items").alias("measure"), F.col("items").alias("value")),
        )).alias("m"),
    ).select("window", "product_id", "m.measure", "m.value")
    best = ranking.top_k_per_group(long, ["window", "measure"], [F.col("value").desc(), F.col("product_id").asc()], k)
    products = read_table(spark, data_dir, "mkt_products").select("product_id", "product_category_name")
    names = read_table(spark, data_dir, "category_names")
    cat = products.join(names, "product_category_name", "left").select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    return best.join(cat, "product_id", "left").select(
        "window", "measure", F.col("rank").cast("int").alias("rank"), "product_id", "category", "value"
    )


PRODUCT_LEADERBOARD_SQL = """
WITH j AS (SELECT i.product_id, i.price, o.order_purchase_timestamp AS ts
           FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id),
w AS (SELECT 'all' AS "window", product_id, price FROM j
      UNION ALL
      SELECT 'last_6_months', product_id, price FROM j
      WHERE ts >= TIMESTAMP '2019-03-01' AND ts < TIMESTAMP '2019-09-01'),
p AS (SELECT "window", product_id, SUM(price) AS revenue, CAST(COUNT(*) AS DOUBLE) AS items FROM w GROUP BY 1, 2),
l AS (SELECT "window", product_id, 'revenue' AS measure, revenue AS value FROM p
      UNION ALL SELECT "window", product_id, 'items', items FROM p),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY "window", measure ORDER BY value DESC, product_id) AS rank FROM l)
SELECT r."window", r.measure, CAST(r.rank AS INTEGER) AS rank, r.product_id, c.product_category_name_english AS category, r.value
FROM r LEFT JOIN mkt_products pr ON r.product_id = pr.product_id
LEFT JOIN category_names c ON pr.product_category_name = c.product_category_name
WHERE r.rank <= 10
"""


def revenue_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "mkt_order_items").select("product_id", "price")
    prod = read_table(spark, data_dir, "mkt_products").select("product_id", "product_weight_g")
    w = F.col("product_weight_g")
    band = (
        F.when(w.isNull(), "unknown").when(w < 500, "light").when(w < 2000, "medium").when(w < 10000, "heavy").otherwise("bulky")
    )
    return items.join(prod, "product_id", "left").groupBy(band.alias("band")).agg(
        F.sum("price").alias("revenue"), F.avg("price").alias("mean_price"), F.count_distinct("product_id").alias("products")
    )


REVENUE_BY_WEIGHT_BAND_SQL = """
SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown' WHEN p.product_weight_g < 500 THEN 'light'
            WHEN p.product_weight_g < 2000 THEN 'medium' WHEN p.product_weight_g < 10000 THEN 'heavy' ELSE 'bulky' END AS band,
       SUM(i.price) AS revenue, AVG(i.price) AS mean_price, COUNT(DISTINCT i.product_id) AS products
FROM mkt_order_items i LEFT JOIN mkt_products p ON i.product_id = p.product_id GROUP BY 1
"""


def seller_revenue_by_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "mkt_order_items")
    per = items.groupBy("seller_id").agg(F.count_distinct("product_id").alias("products"), F.sum("price").alias("revenue"))
    return per.groupBy("products").agg(F.count(F.lit(1)).alias("sellers"), F.avg("revenue").alias("mean_revenue"))


SELLER_REVENUE_BY_PRODUCT_COUNT_SQL = """
SELECT products, COUNT(*) AS sellers, AVG(revenue) AS mean_revenue
FROM (SELECT seller_id, COUNT(DISTINCT product_id) AS products, SUM(price) AS revenue FROM mkt_order_items GROUP BY 1)
GROUP BY 1
"""


def approx_monthly_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers and sellers per purchase month (HyperLogLog++).

    Each partition keeps a fixed-size sketch per month, so memory does not grow
    with the number of distinct buyers; ``rsd`` is the relative standard error.
    """
    j = items_with_purchase(spark, data_dir, "inner", extra=("customer_id",))
    return j.groupBy(dates.month_start(F.col("order_purchase_timestamp")).alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers"),
        F.approx_count_distinct("seller_id", rsd).alias("sellers"),
        F.count(F.lit(1)).alias("items"),
    )


def sellers_by_year_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers active in 2017, 2018, both or exactly one (set algebra without joins)."""
    j = items_with_purchase(spark, data_dir, "inner")
    ts = F.col("order_purchase_timestamp")
    a = j.filter(year_range(ts, 2017)).select("seller_id")
    b = j.filter(year_range(ts, 2018)).select("seller_id")
    return set_membership(a, b, "seller_id", labels=("both", "only_2017", "only_2018"))


SELLERS_BY_YEAR_SETS_SQL = """
WITH j AS (SELECT i.seller_id, year(o.order_purchase_timestamp) AS y FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id),
a AS (SELECT DISTINCT seller_id FROM j WHERE y = 2017), b AS (SELECT DISTINCT seller_id FROM j WHERE y = 2018)
SELECT seller_id, 'both' AS membership FROM (SELECT seller_id FROM a INTERSECT SELECT seller_id FROM b)
UNION ALL SELECT seller_id, 'only_2017' FROM (SELECT seller_id FROM a EXCEPT SELECT seller_id FROM b)
UNION ALL SELECT seller_id, 'only_2018' FROM (SELECT seller_id FROM b EXCEPT SELECT seller_id FROM a)
"""


def repeat_marketplace_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    o = read_table(spark, data_dir, "mkt_orders")
    g = o.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return g.filter(F.col("orders") > 1)


REPEAT_MARKETPLACE_BUYERS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, MIN(order_purchase_timestamp) AS first_purchase,
       MAX(order_purchase_timestamp) AS last_purchase
FROM mkt_orders GROUP BY 1 HAVING COUNT(DISTINCT order_id) > 1
"""


def orders_sample_slovin(spark: SparkSession, data_dir: str, error: float = 0.05, seed: int = 42) -> DataFrame:
    """A seeded sample of orders sized by Slovin's formula (exact size, repeatable)."""
    return sample_slovin(read_table(spark, data_dir, "mkt_orders"), error, ["order_id"], seed)


def freight_price_scatter_sample(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """At most ``n`` seeded item points per payment type of the order's first payment."""
    items = read_table(spark, data_dir, "mkt_order_items").select("order_id", "order_item_id", "price", "freight_value")
    first_pay = (
        read_table(spark, data_dir, "mkt_payments")
        .filter(F.col("payment_sequential") == 1)
        .groupBy("order_id").agg(F.min("payment_type").alias("payment_type"))
    )
    j = items.join(first_pay, "order_id", "left")
    picked = sample_per_group(j, ["payment_type"], n, ["order_id", "order_item_id"], seed)
    return picked.select("payment_type", "order_id", "order_item_id", "price", "freight_value")


def payment_outlier_repair(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Payments with their z-score; values far from the mean are replaced by the median of all."""
    payments = read_table(spark, data_dir, "mkt_payments").select("order_id", "payment_sequential", "payment_value")
    median = (quantiles_of(payments, ["payment_value"], [0.5])[0] or [None])[0]
    repaired = F.when(F.col("is_outlier"), F.lit(median)).otherwise(F.col("payment_value"))
    return clean.zscore_outliers(payments, "payment_value", threshold).withColumn("value_repaired", repaired)


PAYMENT_OUTLIER_REPAIR_SQL = """
WITH f AS (SELECT AVG(payment_value) AS mu, STDDEV_SAMP(payment_value) AS sd, quantile_cont(payment_value, 0.5) AS med FROM mkt_payments),
z AS (SELECT order_id, payment_sequential, payment_value, CASE WHEN sd > 0 THEN (payment_value - mu) / sd END AS z_score, med FROM mkt_payments, f)
SELECT order_id, payment_sequential, payment_value, z_score, COALESCE(ABS(z_score) > 3, FALSE) AS is_outlier,
       CASE WHEN ABS(z_score) > 3 THEN med ELSE payment_value END AS value_repaired FROM z
"""
