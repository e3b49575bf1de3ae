"""Telecom churn analysis: shares, top cities, reasons, service breakdown,
charge box plots and hypothesis tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_outer
from quarry.operators import chartdata, clean, ranking, stats
from quarry.operators.aggregate import value_counts
from quarry.sources.tables import read_table


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def churn_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_subs(spark, data_dir), ["churn_label"], normalize=True, count="subscribers")


CHURN_SHARE_SQL = """
SELECT churn_label, COUNT(*) AS subscribers, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM subscribers WHERE churn_label IS NOT NULL GROUP BY 1
"""


def churn_top_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    counts = _subs(spark, data_dir).groupBy("churn_label", "city").agg(F.count(F.lit(1)).alias("subscribers"))
    best = ranking.top_k_per_group(counts, ["churn_label"], [F.col("subscribers").desc(), F.col("city").asc()], k)
    return best.select("churn_label", F.col("rank").cast("int").alias("rank"), "city", "subscribers")


CHURN_TOP_CITIES_SQL = """
SELECT * FROM (SELECT churn_label, CAST(ROW_NUMBER() OVER (PARTITION BY churn_label ORDER BY subscribers DESC, city) AS INTEGER) AS rank,
                      city, subscribers FROM (SELECT churn_label, city, COUNT(*) AS subscribers FROM subscribers GROUP BY 1, 2))
WHERE rank <= 5
"""


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _subs(spark, data_dir).filter((F.col("churn_value") == 1) & F.col("churn_reason").isNotNull())
    s = s.select(strip_outer(F.col("churn_reason")).alias("reason"))
    return value_counts(s, ["reason"], normalize=True, count="subscribers")


CHURN_REASONS_SQL = r"""
SELECT regexp_replace(churn_reason, '^\s+|\s+$', '', 'g') AS reason, COUNT(*) AS subscribers,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM subscribers WHERE churn_value = 1 AND churn_reason IS NOT NULL GROUP BY 1
"""


def churn_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _subs(spark, data_dir)
    g = s.groupBy("internet_service").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("churn_value") == 1).alias("churned"),
        F.avg("total_charges").alias("mean_total_charges"), F.avg("tenure_months").alias("mean_tenure"),
    )
    return g.select("internet_service", "subscribers", "churned",
                    (F.col("churned") / F.col("subscribers")).alias("churn_rate"), "mean_total_charges", "mean_tenure")


CHURN_BY_SERVICE_SQL = """
SELECT internet_service, COUNT(*) AS subscribers, COUNT(*) FILTER (WHERE churn_value = 1) AS churned,
       COUNT(*) FILTER (WHERE churn_value = 1) / COUNT(*) AS churn_rate, AVG(total_charges) AS mean_total_charges,
       AVG(tenure_months) AS mean_tenure
FROM subscribers GROUP BY 1
"""


def churn_charges_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return chartdata.box_summary(_subs(spark, data_dir), "total_charges", ["churn_label"])


CHURN_CHARGES_BOX_SQL = """
WITH q AS (SELECT churn_label, COUNT(*) AS n, quantile_cont(total_charges, 0.25) AS q1, quantile_cont(total_charges, 0.5) AS median,
                  quantile_cont(total_charges, 0.75) AS q3 FROM subscribers WHERE total_charges IS NOT NULL GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.churn_label, ANY_VALUE(n) AS n, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median, ANY_VALUE(q3) AS q3,
       MIN(s.total_charges) FILTER (WHERE s.total_charges >= lo) AS whisker_lo,
       MAX(s.total_charges) FILTER (WHERE s.total_charges <= hi) AS whisker_hi,
       COUNT(*) FILTER (WHERE s.total_charges < lo OR s.total_charges > hi) AS outliers
FROM f JOIN subscribers s ON s.churn_label IS NOT DISTINCT FROM f.churn_label AND s.total_charges IS NOT NULL
GROUP BY 1
"""


def charges_by_service_anova(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Trim monthly charges by global IQR fences, then one-way ANOVA by internet service."""
    s = _subs(spark, data_dir).filter(F.col("monthly_charges").isNotNull() & F.col("internet_service").isNotNull())
    trimmed = clean.iqr_filter(s, ["monthly_charges"])
    return stats.anova_oneway(trimmed, "monthly_charges", "internet_service", alpha=alpha)


def tenure_by_churn_ttest(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pooled two-sample t-test of tenure: retained (0) minus churned (1)."""
    t = stats.ttest_groups(_subs(spark, data_dir), "tenure_months", "churn_value", 0, 1)
    return t.select(
        F.col("n_a").alias("n0"), F.col("n_b").alias("n1"), F.col("mean_a").alias("mean0"), F.col("mean_b").alias("mean1"),
        "t", "df", "p_value", stats.significance(F.col("p_value"), alpha).alias("reject"),
    )
