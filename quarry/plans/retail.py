"""Online-shop invoice analysis: profile, outlier trimming, leaders, trends, RFM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.operators import clean, features, pairs, profile, ranking, stats
from quarry.plans.common import write_new_table
from quarry.session import cut_lineage, new_output_dir
from quarry.sources.catalog import delete_where, update_where
from quarry.sources.files import MISSING, scan_csv, sink_csv
from quarry.sources.tables import read_table

RETAIL_OUTPUT_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country", "revenue",
]


def with_time_and_revenue(lines: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` (M/d/yyyy H:mm) into ``invoice_ts`` and add ``revenue``."""
    return lines.withColumn("invoice_ts", dates.parse_mdy_hm(F.col("invoice_date"))).withColumn(
        "revenue", F.col("quantity") * F.col("unit_price")
    ).select(*RETAIL_OUTPUT_COLUMNS)


def trimmed_lines(lines: DataFrame) -> DataFrame:
    """Lines inside both IQR fences of quantity and unit price (fences from all lines)."""
    return with_time_and_revenue(clean.iqr_filter(lines, ["quantity", "unit_price"]))


def retail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_table(read_table(spark, data_dir, "retail_lines"))


_RETAIL_TYPES = [("invoice_no", "bigint"), ("stock_code", "string"), ("description", "string"), ("quantity", "int"),
                 ("invoice_date", "string"), ("unit_price", "double"), ("customer_id", "bigint"), ("country", "string")]

RETAIL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls, "
    f"100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS null_pct, COUNT(DISTINCT {c}) AS distinct_values FROM retail_lines"
    for c, t in _RETAIL_TYPES
)


def retail_duplicate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    d = profile.profile_duplicates(read_table(spark, data_dir, "retail_lines"))
    return d.select("rows", "distinct_rows", F.col("distinct_ratio").alias("ratio"))


RETAIL_DUPLICATE_RATIO_SQL = """
SELECT (SELECT COUNT(*) FROM retail_lines) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_lines)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_lines)) / (SELECT COUNT(*) FROM retail_lines) AS ratio
"""


def retail_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.iqr_bounds(read_table(spark, data_dir, "retail_lines"), ["quantity", "unit_price"])


RETAIL_IQR_FENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM retail_lines)"""
    for c in ["quantity", "unit_price"]
)


def retail_trimmed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_lines(read_table(spark, data_dir, "retail_lines"))


_TRIMMED_SQL = """
WITH f AS (SELECT quantile_cont(quantity, 0.25) AS a1, quantile_cont(quantity, 0.75) AS a3,
                  quantile_cont(unit_price, 0.25) AS b1, quantile_cont(unit_price, 0.75) AS b3 FROM retail_lines),
t AS (SELECT r.invoice_no, r.stock_code, r.description, r.quantity,
             try_strptime(r.invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts,
             r.unit_price, r.customer_id, r.country, r.quantity * r.unit_price AS revenue
      FROM retail_lines r, f
      WHERE r.quantity BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
        AND r.unit_price BETWEEN b1 - 1.5 * (b3 - b1) AND b3 + 1.5 * (b3 - b1))
"""

RETAIL_TRIMMED_LINES_SQL = _TRIMMED_SQL + "SELECT * FROM t"


def _leaders(t: DataFrame, key: str, k: int = 5) -> DataFrame:
    by = t.groupBy(key).agg(F.sum("revenue").alias("revenue"))
    best = ranking.top_k(by.filter(F.col(key).isNotNull()), [F.col("revenue").desc(), F.col(key).asc()], k)
    top_total = best.agg(F.sum("revenue").alias("__top"))
    all_total = by.agg(F.sum("revenue").alias("__all"))
    return best.crossJoin(F.broadcast(top_total)).crossJoin(F.broadcast(all_total)).select(
        F.col("rank").cast("int").alias("rank"), key, "revenue",
        F.try_divide(F.col("revenue") * 100.0, F.col("__top")).alias("pct_of_top"),
        F.try_divide(F.col("revenue") * 100.0, F.col("__all")).alias("pct_of_all"),
    )


def retail_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five descriptions with the highest revenue; shares of the top five and of all revenue."""
    return _leaders(retail_trimmed_lines(spark, data_dir), "description")


def retail_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _leaders(retail_trimmed_lines(spark, data_dir), "country")


def _leaders_sql(key: str) -> str:
    return _TRIMMED_SQL + f""",
g AS (SELECT {key}, SUM(revenue) AS revenue FROM t WHERE {key} IS NOT NULL GROUP BY 1),
b AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, {key}) AS rank FROM g QUALIFY rank <= 5)
SELECT CAST(rank AS INTEGER) AS rank, {key}, revenue, 100.0 * revenue / (SELECT SUM(revenue) FROM b) AS pct_of_top,
       100.0 * revenue / (SELECT SUM(revenue) FROM t) AS pct_of_all FROM b
"""


RETAIL_TOP_PRODUCTS_SQL = _leaders_sql("description")
RETAIL_TOP_COUNTRIES_SQL = _leaders_sql("country")


def retail_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = retail_trimmed_lines(spark, data_dir)
    return t.groupBy(dates.month_start(F.col("invoice_ts")).alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("invoice_no").alias("invoices"), F.count(F.lit(1)).alias("lines")
    )


RETAIL_MONTHLY_REVENUE_SQL = _TRIMMED_SQL + """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, SUM(revenue) AS revenue,
       COUNT(DISTINCT invoice_no) AS invoices, COUNT(*) AS lines FROM t GROUP BY 1
"""


def rfm(lines: DataFrame, customer: str, ts: str, invoice: str, amount: Column) -> DataFrame:
    """Recency (whole days to the latest time plus one day), frequency, monetary.

    The reference time is one broadcast row over all lines; one grouped
    aggregate per customer does the rest.
    """
    ref = lines.agg((F.max(ts) + F.expr("INTERVAL 1 DAY")).alias("__ref"))
    per = lines.filter(F.col(customer).isNotNull()).groupBy(customer).agg(
        F.max(ts).alias("__last"), F.count_distinct(invoice).alias("frequency"), F.sum(amount).alias("monetary")
    )
    return per.crossJoin(F.broadcast(ref)).select(
        customer, dates.elapsed_days(F.col("__ref"), F.col("__last")).alias("recency"), "frequency", "monetary"
    )


def retail_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm(retail_trimmed_lines(spark, data_dir), "customer_id", "invoice_ts", "invoice_no", F.col("revenue"))


_RFM_SQL = _TRIMMED_SQL + """,
ref AS (SELECT MAX(invoice_ts) + INTERVAL 1 DAY AS ref FROM t),
rfm AS (SELECT customer_id,
        CAST(trunc((epoch_us(ANY_VALUE(ref.ref)) - epoch_us(MAX(invoice_ts))) / 86400000000.0) AS BIGINT) AS recency,
        COUNT(DISTINCT invoice_no) AS frequency, SUM(revenue) AS monetary
        FROM t, ref WHERE customer_id IS NOT NULL GROUP BY 1)
"""

RETAIL_RFM_SQL = _RFM_SQL + "SELECT * FROM rfm"


def retail_rfm_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Best ``k`` customers on each RFM measure (least recent days, most invoices, most spend)."""
    r = cut_lineage(retail_rfm(spark, data_dir))
    parts = []
    for measure, asc in (("recency", True), ("frequency", False), ("monetary", False)):
        order = [F.col(measure).asc() if asc else F.col(measure).desc(), F.col("customer_id").asc()]
        parts.append(
            ranking.top_k(r, order, k).select(
                F.lit(measure).alias("measure"), F.col("rank").cast("int").alias("rank"), "customer_id",
                F.col(measure).cast("double").alias("value"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


RETAIL_RFM_LEADERS_SQL = _RFM_SQL + """
SELECT * FROM (
  SELECT 'recency' AS measure, CAST(ROW_NUMBER() OVER (ORDER BY recency, customer_id) AS INTEGER) AS rank, customer_id, CAST(recency AS DOUBLE) AS value FROM rfm
  UNION ALL SELECT 'frequency', CAST(ROW_NUMBER() OVER (ORDER BY frequency DESC, customer_id) AS INTEGER), customer_id, CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', CAST(ROW_NUMBER() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER), customer_id, monetary FROM rfm)
WHERE rank <= 5
"""

CORRELATION_COLUMNS = ["invoice_no", "quantity", "unit_price", "customer_id", "revenue"]


def retail_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(retail_trimmed_lines(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for x in CORRELATION_COLUMNS:
        for y in CORRELATION_COLUMNS:
            mx = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END"
            my = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST({y} AS DOUBLE) END"
            if x == y:
                r = f"CASE WHEN STDDEV_SAMP({mx}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN STDDEV_SAMP({mx}) > 0 AND STDDEV_SAMP({my}) > 0 THEN "
                     f"GREATEST(LEAST(COVAR_SAMP({mx}, {my}) / (STDDEV_SAMP({mx}) * STDDEV_SAMP({my})), 1.0), -1.0) END")
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r FROM t")
    return _TRIMMED_SQL + " UNION ALL ".join(parts)


RETAIL_CORRELATION_MATRIX_SQL = _corr_sql()


def _segment(r: Column, f: Column, m: Column) -> Column:
    """A label for the three scores: how recent a customer is, and how much they buy."""
    worth = f + m
    return (
        F.when((r >= 4) & (worth >= 8), "champions")
        .when((r >= 3) & (worth >= 6), "loyal")
        .when((r >= 4) & (worth <= 4), "new")
        .when(r >= 3, "promising")
        .when(worth >= 7, "cannot lose")
        .when(worth >= 4, "at risk")
        .otherwise("lost")
    )


def retail_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of 1 to 5 for each customer's recency, frequency and monetary value, and a segment label for campaigns."""
    customers = cut_lineage(retail_rfm(spark, data_dir))
    measures = {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.round("monetary", 2)}
    return features.rank_scores(customers, measures).withColumn("segment", _segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


RETAIL_CUSTOMER_SEGMENTS_SQL = _RFM_SQL + """,
w AS (SELECT *, COUNT(*) OVER () AS n, RANK() OVER (ORDER BY recency DESC) - 1 AS wr, RANK() OVER (ORDER BY frequency) - 1 AS wf,
      RANK() OVER (ORDER BY round(monetary, 2)) - 1 AS wm FROM rfm),
s AS (SELECT customer_id, recency, frequency, monetary, CAST(1 + 5 * wr // n AS INTEGER) AS r_score,
      CAST(1 + 5 * wf // n AS INTEGER) AS f_score, CAST(1 + 5 * wm // n AS INTEGER) AS m_score FROM w)
SELECT *, CASE WHEN r_score >= 4 AND f_score + m_score >= 8 THEN 'champions' WHEN r_score >= 3 AND f_score + m_score >= 6 THEN 'loyal'
  WHEN r_score >= 4 AND f_score + m_score <= 4 THEN 'new' WHEN r_score >= 3 THEN 'promising' WHEN f_score + m_score >= 7 THEN 'cannot lose'
  WHEN f_score + m_score >= 4 THEN 'at risk' ELSE 'lost' END AS segment FROM s
"""


def retail_bought_together(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` pairs of products that most invoices share, with their lift over chance, as candidates for bundle offers."""
    bought = retail_trimmed_lines(spark, data_dir).filter(F.col("quantity") > 0)
    best = pairs.top_pairs(bought, F.col("invoice_no"), F.col("stock_code"), k)
    chance = F.col("groups_a").cast("double") * F.col("groups_b")
    return best.select(
        F.col("rank").cast("int").alias("rank"), F.col("item_a").alias("stock_a"), F.col("item_b").alias("stock_b"),
        F.col("groups").alias("invoices"), (F.col("groups").cast("double") * F.col("all_groups") / chance).alias("lift"),
    )


RETAIL_BOUGHT_TOGETHER_SQL = _TRIMMED_SQL + """,
c AS (SELECT DISTINCT invoice_no, stock_code FROM t WHERE quantity > 0),
s AS (SELECT stock_code, COUNT(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.stock_code AS stock_a, b.stock_code AS stock_b, COUNT(*) AS invoices
      FROM c a JOIN c b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY invoices DESC, stock_a, stock_b) AS INTEGER) AS rank, stock_a, stock_b, invoices,
       CAST(invoices AS DOUBLE) * (SELECT COUNT(DISTINCT invoice_no) FROM c) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN s x ON x.stock_code = stock_a JOIN s y ON y.stock_code = stock_b QUALIFY rank <= 20
"""


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in later months.

    Lines are first reduced to one row for each customer and month, which bounds the window by the calendar.
    """
    month = dates.month_start(F.col("invoice_ts"))
    active = retail_trimmed_lines(spark, data_dir).select("customer_id", month.alias("month")).dropna().distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    months = lambda day: F.year(day) * 12 + F.month(day)
    counted = cohorts.groupBy("cohort", (months("month") - months("cohort")).alias("month_no")).agg(F.count("*").alias("customers"))
    # Everyone in a cohort is active in its first month.
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


RETAIL_COHORT_RETENTION_SQL = _TRIMMED_SQL + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS m FROM t WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
firsts AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY 1), z AS (SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS month_no, COUNT(*) AS customers, ANY_VALUE(cohort_size) AS cohort_size,
       COUNT(*) / ANY_VALUE(cohort_size) AS retention
FROM a JOIN firsts USING (customer_id) JOIN z USING (cohort) GROUP BY 1, 2
"""


def correct_lines(lines: DataFrame, not_products: Sequence[str] = ("POST", "DOT", "M", "C2"), unknown_country: str = "Unspecified") -> DataFrame:
    """Drop lines of postage, fees and other non-products and lines without a price; set an unknown country to NULL.

    A condition that is NULL neither drops nor changes a line. The order of the three corrections doesn't matter.
    """
    kept = delete_where(delete_where(lines, F.col("stock_code").isin(*not_products)), F.col("unit_price") == 0)
    return update_where(kept, F.col("country") == unknown_country, {"country": F.lit(None).cast("string")})


def retail_line_corrections(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the corrected invoice lines to a new table at ``path`` and read it back."""
    return write_new_table(correct_lines(read_table(spark, data_dir, "retail_lines")), path or new_output_dir(spark, "retail_lines"))


RETAIL_LINE_CORRECTIONS_SQL = """
SELECT * REPLACE (CASE WHEN country = 'Unspecified' THEN NULL ELSE country END AS country) FROM retail_lines
WHERE (stock_code NOT IN ('POST', 'DOT', 'M', 'C2') OR stock_code IS NULL) AND (unit_price <> 0 OR unit_price IS NULL)
"""


def retail_csv_exchange(spark: SparkSession, data_dir: str, path: str | None = None, missing: Sequence[str] = MISSING) -> DataFrame:
    """Export the invoice lines as CSV files to a new folder and read them back without loss."""
    lines, path = read_table(spark, data_dir, "retail_lines"), path or new_output_dir(spark, "retail_csv")
    sink_csv(lines, path)
    return scan_csv(spark, path, lines.schema, missing)


_EXCHANGED = "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A') THEN {0} END AS {0}"
RETAIL_CSV_EXCHANGE_SQL = f"SELECT * REPLACE ({', '.join(map(_EXCHANGED.format, ['stock_code', 'description', 'invoice_date', 'country']))}) FROM retail_lines"
