"""Film-rental payment analysis: shares, previous payments, daily running totals,
segments, rankings, top payments, staff summaries and date windows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ranking
from quarry.operators.relational import flag_vs_average, join_range
from quarry.operators.windows import partition_total
from quarry.sources.tables import read_table

VALUE_SEGMENTS_SQL_CASE = (
    "CASE WHEN total > 100 THEN 'High Value Customer' WHEN total >= 50 THEN 'Medium Value Customer' "
    "ELSE 'Low Value Customer' END"
)


def value_segment(total):
    """High above 100, medium 50 to 100 inclusive, low below 50."""
    return (
        F.when(total > 100, "High Value Customer").when(total >= 50, "Medium Value Customer").otherwise("Low Value Customer")
    )


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_payments")


def rental_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _payments(spark, data_dir).select("payment_id", "customer_id", "amount")
    t = partition_total(p, ["customer_id"], "amount", "customer_total")
    return t.select(
        "payment_id", "customer_id", "amount", "customer_total",
        F.try_divide(F.col("amount").cast("double"), F.col("customer_total").cast("double")).alias("share"),
    )


RENTAL_CUSTOMER_SHARE_SQL = """
SELECT payment_id, customer_id, amount, SUM(amount) OVER (PARTITION BY customer_id) AS customer_total,
       CASE WHEN SUM(amount) OVER (PARTITION BY customer_id) = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY customer_id) AS DOUBLE) END AS share
FROM rental_payments
"""


def rental_previous_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with the customer's amounts one and two payments earlier.

    Uses the distributed within-group lag, so one customer with a very large
    share of payments is still spread over many tasks.
    """
    p = _payments(spark, data_dir).select("payment_id", "customer_id", "payment_date", "amount")
    out = ranking.lag_in_group(p, ["customer_id"], ["payment_date", "payment_id"], "amount", [1, 2], ["prev_amount", "prev2_amount"])
    return out.select("payment_id", "customer_id", "payment_date", "amount", "prev_amount", "prev2_amount")


RENTAL_PREVIOUS_PAYMENTS_SQL = """
SELECT payment_id, customer_id, payment_date, amount,
  LAG(amount, 1) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS prev_amount,
  LAG(amount, 2) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS prev2_amount
FROM rental_payments
"""


def rental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals with a running total and a three-row moving average.

    The windows run over the daily table (one row per calendar date with
    payments), whose size is bounded by the calendar, not by the payments.
    """
    p = _payments(spark, data_dir)
    daily = p.groupBy(F.to_date("payment_date").alias("pay_date")).agg(F.sum("amount").alias("daily_total"))
    w = Window.orderBy("pay_date")
    return daily.select(
        "pay_date", "daily_total",
        F.sum("daily_total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.avg(F.col("daily_total").cast("double")).over(w.rowsBetween(-2, 0)).alias("moving_avg"),
    )


RENTAL_DAILY_TOTALS_SQL = """
WITH d AS (SELECT CAST(payment_date AS DATE) AS pay_date, SUM(amount) AS daily_total FROM rental_payments GROUP BY 1)
SELECT pay_date, daily_total, SUM(daily_total) OVER (ORDER BY pay_date) AS running_total,
       AVG(CAST(daily_total AS DOUBLE)) OVER (ORDER BY pay_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM d
"""


def rental_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _payments(spark, data_dir).groupBy("customer_id").agg(F.sum("amount").alias("total"))
    return per.withColumn("category", value_segment(F.col("total")))


RENTAL_VALUE_SEGMENTS_SQL = f"""
SELECT customer_id, total, {VALUE_SEGMENTS_SQL_CASE} AS category
FROM (SELECT customer_id, SUM(amount) AS total FROM rental_payments GROUP BY 1)
"""


def rental_payments_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _payments(spark, data_dir).select("payment_id", "amount")
    out = flag_vs_average(p, "amount", "avg_amount", "position")
    return out.select("payment_id", "amount", "avg_amount", "position")


RENTAL_PAYMENTS_VS_AVERAGE_SQL = """
SELECT payment_id, amount, a AS avg_amount, CASE WHEN amount * n > s THEN 'above' ELSE 'below' END AS position
FROM rental_payments, (SELECT AVG(CAST(amount AS DOUBLE)) AS a, SUM(amount) AS s, COUNT(amount) AS n FROM rental_payments)
"""


def rental_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by total paid: rank with gaps, without gaps, and row number (ties by id)."""
    per = _payments(spark, data_dir).groupBy("customer_id").agg(F.sum("amount").alias("total"))
    out = ranking.global_rank(per, [("total", False)], tie_break=["customer_id"])
    return out.select("customer_id", "total", "rnk", "dense_rnk", "row_num")


RENTAL_CUSTOMER_RANKING_SQL = """
SELECT customer_id, total, CAST(RANK() OVER (ORDER BY total DESC) AS INTEGER) AS rnk,
       CAST(DENSE_RANK() OVER (ORDER BY total DESC) AS INTEGER) AS dense_rnk,
       CAST(ROW_NUMBER() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS row_num
FROM (SELECT customer_id, SUM(amount) AS total FROM rental_payments GROUP BY 1)
"""


def rental_top_payments_per_customer(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    p = _payments(spark, data_dir)
    order = [F.col("amount").desc(), F.col("payment_date").desc(), F.col("payment_id").asc()]
    best = ranking.top_k_per_group(p, ["customer_id"], order, k, "position")
    return best.select("customer_id", F.col("position").cast("int").alias("position"), "payment_id", "amount")


RENTAL_TOP_PAYMENTS_PER_CUSTOMER_SQL = """
SELECT * FROM (SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY amount DESC, payment_date DESC, payment_id) AS INTEGER) AS position,
                      payment_id, amount FROM rental_payments) WHERE position <= 3
"""


def rental_staff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _payments(spark, data_dir)
    return p.groupBy("staff_id", F.trunc(F.to_date("payment_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("amount_sum"), F.count_if(F.col("amount") == 0).alias("zero_payments"),
    )


RENTAL_STAFF_SUMMARY_SQL = """
SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, COUNT(*) AS payments,
       COUNT(DISTINCT customer_id) AS customers, SUM(amount) AS amount_sum, COUNT(*) FILTER (WHERE amount = 0) AS zero_payments
FROM rental_payments GROUP BY 1, 2
"""


def rental_payments_in_window(
    spark: SparkSession, data_dir: str, start_date: str = "2023-06-01", end_date: str = "2023-07-01"
) -> DataFrame:
    """Payments with start_date <= payment_date < end_date, matched against a one-row range table."""
    window = spark.createDataFrame(
        [(datetime.date.fromisoformat(start_date), datetime.date.fromisoformat(end_date))], "start_date DATE, end_date DATE"
    )
    p = _payments(spark, data_dir).select("payment_id", "payment_date", "amount")
    bounds = window.select(
        "start_date", "end_date",
        F.col("start_date").cast("timestamp_ntz").alias("__lo"), F.col("end_date").cast("timestamp_ntz").alias("__hi"),
    )
    return join_range(p, bounds, F.col("payment_date"), "__lo", "__hi").select(
        "payment_id", "payment_date", "amount", "start_date", "end_date"
    )


RENTAL_PAYMENTS_IN_WINDOW_SQL = """
SELECT p.payment_id, p.payment_date, p.amount, w.start_date, w.end_date
FROM rental_payments p JOIN (SELECT DATE '2023-06-01' AS start_date, DATE '2023-07-01' AS end_date) w
  ON p.payment_date >= w.start_date AND p.payment_date < w.end_date
"""


def rental_customers_with_many_payments(spark: SparkSession, data_dir: str, min_count: int = 30) -> DataFrame:
    per = _payments(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_sum")
    ).filter(F.col("payments") >= min_count)
    out = ranking.global_rank(per, [("payments", False)], tie_break=["customer_id"], row_number=None, rank=None, dense_rank="dense_rnk")
    return out.select("customer_id", "payments", "amount_sum", "dense_rnk")


RENTAL_CUSTOMERS_WITH_MANY_PAYMENTS_SQL = """
SELECT customer_id, payments, amount_sum, CAST(DENSE_RANK() OVER (ORDER BY payments DESC) AS INTEGER) AS dense_rnk
FROM (SELECT customer_id, COUNT(*) AS payments, SUM(amount) AS amount_sum FROM rental_payments GROUP BY 1 HAVING COUNT(*) >= 30)
"""
