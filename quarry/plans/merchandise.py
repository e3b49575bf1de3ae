"""Reports on the products of the online shop: the ones that carry revenue, a clean catalog, returns and recommendations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.functions.text import normalize_text
from quarry.operators.matrices import matrix_product
from quarry.operators.ranking import global_position, running_sums, top_k_per_group
from quarry.plans.ingest import repoint_table
from quarry.plans.retail import _TRIMMED_SQL, retail_trimmed_lines
from quarry.session import cut_lineage, new_output_dir
from quarry.sources.tables import read_table


def abc_classes(values: DataFrame, item: str, cents: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Rank items by a positive whole number and class them by what the better ones hold together.

    Adds ``rank``, ``cum_share`` and ``class``: 'A' while the better items hold less than ``a_share``
    of the total, then 'B' up to ``b_share``, then 'C'. Sums are whole numbers, so no item
    changes its class by rounding. Items are never sorted in one task.
    """
    summed = running_sums(values.withColumn("__one", F.lit(1).cast("long")), [F.desc(cents), F.asc(item)], {"rank": "__one", "__sum": cents})
    total = values.agg(F.sum(cents).alias("__total"))
    better = F.col("__sum") - F.col(cents)
    limit = lambda share: F.lit(Decimal(str(share))) * F.col("__total")
    placed = summed.crossJoin(F.broadcast(total))  # one row
    return placed.withColumns({
        "cum_share": F.col("__sum") / F.col("__total"),
        "class": F.when(better < limit(a_share), "A").when(better < limit(b_share), "B").otherwise("C"),
    }).drop("__one", "__sum", "__total")


def retail_abc_products(spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products by their share of revenue: class A must always be in stock, class C hardly matters."""
    revenue = F.sum(F.col("quantity") * F.col("unit_price").cast("decimal(18,6)"))
    by_product = retail_trimmed_lines(spark, data_dir).groupBy("stock_code").agg((F.round(revenue, 2) * 100).cast("long").alias("cents"))
    classed = abc_classes(by_product.where("cents > 0"), "stock_code", "cents", a_share, b_share)
    return classed.select("stock_code", (F.col("cents") / 100).alias("revenue"), "rank", "cum_share", "class")


RETAIL_ABC_PRODUCTS_SQL = _TRIMMED_SQL + """,
g AS (SELECT stock_code, CAST(round(SUM(quantity * CAST(unit_price AS DECIMAL(18, 6))), 2) * 100 AS BIGINT) AS cents FROM t GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER w AS rank, SUM(cents) OVER w AS up_to, SUM(cents) OVER () AS total FROM g WHERE cents > 0
      WINDOW w AS (ORDER BY cents DESC, stock_code ROWS UNBOUNDED PRECEDING))
SELECT stock_code, cents / 100 AS revenue, rank, up_to / total AS cum_share,
       CASE WHEN 100 * (up_to - cents) < 80 * total THEN 'A' WHEN 100 * (up_to - cents) < 95 * total THEN 'B' ELSE 'C' END AS class FROM r
"""


def product_catalog(lines: DataFrame) -> DataFrame:
    """One record for each stock code: its usual description and price, its lines, and when it was first and last sold.

    The usual value is the most frequent one, of equally frequent ones the smallest. Lines are counted
    by value first, so a product with very many lines spreads over many tasks.
    """
    day = F.to_date(dates.parse_mdy_hm(F.col("invoice_date")))
    text = normalize_text(F.col("description"))
    usual = lambda value: F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value).alias("value"))))["value"]
    texts = lines.select("stock_code", F.when(text != "", text).alias("text"), day.alias("day")).groupBy("stock_code", "text").agg(
        F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    described = texts.groupBy("stock_code").agg(
        usual("text").alias("description"), F.count("text").alias("descriptions"), F.sum("n").alias("lines"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    prices = lines.where("unit_price > 0").groupBy(F.col("stock_code").alias("priced"), "unit_price").agg(F.count("*").alias("n"))
    priced = prices.groupBy("priced").agg(usual("unit_price").alias("usual_price"))
    return described.join(priced, F.col("stock_code").eqNullSafe(F.col("priced")), "left").select(
        "stock_code", "description", "descriptions", "usual_price", "lines", "first_seen", "last_seen"
    )


def retail_product_catalog(spark: SparkSession, data_dir: str, table: str = "retail_product_catalog") -> DataFrame:
    """Write the clean product records as ``table``, for other reports to look up."""
    path = new_output_dir(spark, "product_catalog")
    product_catalog(read_table(spark, data_dir, "retail_lines")).write.parquet(path)
    repoint_table(spark, table, path)
    return spark.read.parquet(path)


RETAIL_PRODUCT_CATALOG_SQL = r"""
WITH l AS (SELECT stock_code, unit_price, nullif(lower(regexp_replace(description, '^\s+|\s+$', '', 'g')), '') AS text,
                  CAST(try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS day FROM retail_lines),
d AS (SELECT stock_code, text, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, text) AS place FROM l WHERE text IS NOT NULL GROUP BY 1, 2),
p AS (SELECT stock_code, unit_price, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, unit_price) AS place FROM l WHERE unit_price > 0 GROUP BY 1, 2),
g AS (SELECT stock_code, COUNT(DISTINCT text) AS descriptions, COUNT(*) AS lines, MIN(day) AS first_seen, MAX(day) AS last_seen FROM l GROUP BY 1)
SELECT g.stock_code, d.text AS description, descriptions, p.unit_price AS usual_price, lines, first_seen, last_seen
FROM g LEFT JOIN d ON d.stock_code IS NOT DISTINCT FROM g.stock_code AND d.place = 1 LEFT JOIN p ON p.stock_code IS NOT DISTINCT FROM g.stock_code AND p.place = 1
"""


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the product; NULLs where there is none.

    Purchases and returns are first reduced to one row for each customer, product and minute. So the window that
    looks for the purchase before has no more rows than there are minutes, however much a customer buys.
    """
    key = ["customer_id", "stock_code", "ts"]
    timed = lines.withColumn("ts", dates.parse_mdy_hm(F.col("invoice_date")))
    returns = F.col("quantity") < 0
    bought = F.when(F.col("quantity") > 0, F.struct(F.col("invoice_no").alias("purchase_invoice"), F.col("unit_price").alias("purchase_price"), F.col("ts").alias("purchase_ts")))
    minutes = timed.where("quantity <> 0").dropna(subset=key).groupBy(*key).agg(F.max(bought).alias("bought"), F.max(returns).alias("returned"))
    before = Window.partitionBy("customer_id", "stock_code").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    matched = minutes.withColumn("match", F.last("bought", ignorenulls=True).over(before)).where("returned AND match IS NOT NULL").select(*key, "match.*")
    return timed.where(returns).join(matched, key, "left").select(
        "invoice_no", "stock_code", "customer_id", F.col("ts").alias("return_ts"), (-F.col("quantity").cast("long")).alias("units"),
        "purchase_invoice", "purchase_ts", "purchase_price", dates.elapsed_days(F.col("ts"), F.col("purchase_ts")).alias("days"),
    )


def retail_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon goods come back, and at what price they were sold."""
    return match_returns(read_table(spark, data_dir, "retail_lines"))


RETAIL_RETURN_MATCHING_SQL = """
WITH l AS (SELECT *, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS ts, ROW_NUMBER() OVER () AS line FROM retail_lines),
m AS (SELECT r.*, p.invoice_no AS purchase_invoice, p.ts AS purchase_ts, p.unit_price AS purchase_price
      FROM l r LEFT JOIN l p ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.ts < r.ts
      WHERE r.quantity < 0
      QUALIFY ROW_NUMBER() OVER (PARTITION BY r.line ORDER BY p.ts DESC NULLS LAST, p.invoice_no DESC NULLS LAST, p.unit_price DESC NULLS LAST) = 1)
SELECT invoice_no, stock_code, customer_id, ts AS return_ts, -CAST(quantity AS BIGINT) AS units, purchase_invoice, purchase_ts, purchase_price,
       (epoch_us(ts) - epoch_us(purchase_ts)) // 86400000000 AS days FROM m
"""


def recommend_products(purchases: DataFrame, customer: str, product: str, k: int = 5) -> DataFrame:
    """The ``k`` best products that each customer hasn't bought yet: (``customer``, ``rank``, ``product``, ``score``).

    Two products are similar if the same customers buy both: the number of these customers by the
    root of the product of each one's own number. A product's score is the sum of its similarities to all that the
    customer has bought. Both steps are products of sparse matrices, so every purchase counts and
    a customer who has bought everything is no special case. Scores are rounded to 9 decimals, and ties go by product.
    Rows with NULLs don't count.
    """
    bought = cut_lineage(purchases.select(F.col(customer).alias("customer"), F.col(product).alias("product")).dropna().distinct())
    customers = global_position(bought.select("customer").distinct(), ["customer"], "row")
    products = global_position(bought.groupBy("product").agg(F.count("*").alias("buyers")), ["product"], "column")
    cells = cut_lineage(bought.join(customers, "customer").join(products, "product").select("row", "column", "buyers"))

    # Each purchase weighs one by the root of the product's buyers; the product with its transpose is the similarity.
    scaled = cells.select("row", "column", (1 / F.sqrt("buyers")).alias("value"))
    similar = cut_lineage(matrix_product(scaled.select(F.col("column").alias("row"), F.col("row").alias("column"), "value"), scaled))
    one = cells.select("row", "column", F.lit(1.0).alias("value"))
    new = matrix_product(one, similar, best=k, without=one).withColumnRenamed("value", "score")
    best = top_k_per_group(new, ["row"], [F.desc("score"), F.asc("column")], k)
    return best.join(customers, "row").join(products, "column").select("customer", F.col("rank").cast("int").alias("rank"), "product", "score")


def retail_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer, judged by what customers with similar purchases buy."""
    bought = retail_trimmed_lines(spark, data_dir).where("quantity > 0")
    return recommend_products(bought, "customer_id", "stock_code").withColumnsRenamed({"customer": "customer_id", "product": "stock_code"})


RETAIL_RECOMMENDATIONS_SQL = _TRIMMED_SQL + """,
c AS (SELECT DISTINCT customer_id AS u, stock_code AS s FROM t WHERE quantity > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL),
n AS (SELECT s, COUNT(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.s AS a, b.s AS b, COUNT(*) / sqrt(ANY_VALUE(x.n) * ANY_VALUE(y.n)) AS similarity
      FROM c a JOIN c b ON a.u = b.u AND a.s <> b.s JOIN n x ON x.s = a.s JOIN n y ON y.s = b.s GROUP BY 1, 2),
r AS (SELECT c.u, p.b, round(SUM(similarity), 9) AS score FROM c JOIN p ON p.a = c.s GROUP BY 1, 2)
SELECT u AS customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY u ORDER BY score DESC, b) AS INTEGER) AS rank, b AS stock_code, score
FROM r WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM c WHERE c.u = r.u AND c.s = r.b) QUALIFY rank <= 5
"""
