"""Scores for how likely subscribers are to leave, learned from those who left."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sampling import train_test_split
from quarry.operators.selection import quantiles_of
from quarry.sources.tables import read_table

NUMBERS = ["tenure_months", "monthly_charges", "total_charges"]


def _inputs(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Numbers without gaps, each also as a logarithm: the first months and the first charges tell most."""
    known = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in NUMBERS}
    filled = {f"in_{c}": F.coalesce(value, F.lit(medians[c])) for c, value in known.items()}
    logs = {f"log_{c}": F.log1p(F.greatest(value, F.lit(0.0))) for c, value in zip(NUMBERS, filled.values())}
    return df.withColumns(filled | logs)


def churn_scores(subscribers: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Each subscriber with ``split`` and ``churn_score``, 100 times the estimated probability of leaving.

    A logistic regression over tenure, charges and internet service. It is fitted on the rows of
    split 'train' alone, and so are the medians that stand in for missing numbers. If the train
    rows don't hold both outcomes, everyone gets their smoothed share of churn.
    """
    rows = train_test_split(subscribers, test_size, ["customer_id"], seed)
    train = rows.where("split = 'train' AND churn_value IS NOT NULL")
    stayed, left = train.agg(*[F.count_if(F.col("churn_value") == k) for k in (0, 1)]).first()
    if not stayed or not left:
        return rows.withColumn("churn_score", F.lit(100 * (left + 0.5) / (stayed + left + 1)))
    medians = {c: found[0] if found else 0.0 for c, found in zip(NUMBERS, quantiles_of(train, NUMBERS, [0.5]))}
    model = Pipeline(stages=[
        StringIndexer(inputCol="internet_service", outputCol="service_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="service_number", outputCol="service", handleInvalid="keep"),
        VectorAssembler(inputCols=["service", *[f"{kind}_{c}" for kind in ("in", "log") for c in NUMBERS]], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="churn_value", regParam=0.001),
    ]).fit(_inputs(train, medians))
    return model.transform(_inputs(rows, medians)).withColumn("churn_score", 100 * vector_to_array("probability")[1])


def subscriber_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber from 0 to 100 by how likely they are to leave, for retention offers."""
    return churn_scores(read_table(spark, data_dir, "subscribers")).select("customer_id", "split", "churn_value", "churn_score")
