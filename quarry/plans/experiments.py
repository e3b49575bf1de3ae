"""A/B and A/B/C experiment analysis: long-form reshaping, t-tests and ANOVA."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators.reshape import melt
from quarry.sources.tables import read_table

ARMS = ["control", "variant1", "variant2"]
TWO_ARM_EXPERIMENTS = ["trx_amount", "payment_duration"]


def ab_arms_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (row_id, arm); NULL values stay as rows."""
    t = read_table(spark, data_dir, "ab_trials")
    return melt(t, ["row_id", "experiment"], ARMS, "arm", "value")


AB_ARMS_LONG_SQL = " UNION ALL ".join(
    f"SELECT row_id, experiment, '{a}' AS arm, {a} AS value FROM ab_trials" for a in ARMS
)


def ab_two_arm_tests(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pooled two-sided t-test of variant1 minus control, per two-arm experiment."""
    t = read_table(spark, data_dir, "ab_trials").filter(F.col("experiment").isin(TWO_ARM_EXPERIMENTS))
    r = stats.ttest_columns(t, "variant1", "control", by=["experiment"])
    return r.select(
        "experiment", F.col("n_second").alias("n_control"), F.col("n_first").alias("n_variant"),
        F.col("mean_second").alias("mean_control"), F.col("mean_first").alias("mean_variant"),
        "t", "df", "p_value", stats.significance(F.col("p_value"), alpha).alias("reject"),
    )


def _three_arm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the three-arm experiment without those whose variant1 is negative, which is invalid."""
    t = read_table(spark, data_dir, "ab_trials").filter(F.col("experiment") == "trx_abc")
    return t.filter(~F.coalesce(F.col("variant1") < 0, F.lit(False)))


def ab_three_arm_anova(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Drop rows with a negative variant1, melt the three arms, one-way ANOVA by arm."""
    long = melt(_three_arm_rows(spark, data_dir), ["row_id"], ARMS, "arm", "value").filter(F.col("value").isNotNull())
    return stats.anova_oneway(long, "value", "arm", alpha=alpha)


def ab_arm_comparisons(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Each two arms of the three-arm experiment: their difference, its range, and whether it stands out."""
    return stats.compare_columns(_three_arm_rows(spark, data_dir), list(combinations(ARMS, 2)), alpha).withColumnsRenamed({"first": "arm_a", "second": "arm_b"})
