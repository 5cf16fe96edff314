"""Promotion uptake model: chance that a transaction uses a promotion.

A logistic regression over one-hot shopper segment, store type and season,
trained with Spark ML on rows before a cut-off date and applied to every row
from then on. Identical feature values always get identical probabilities.
Unseen spellings fall into a reserved bucket of each feature.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import is_promoted

log = logging.getLogger(__name__)

CATEGORICAL = ["customer_category", "store_type", "season"]


def labelled(tx: DataFrame) -> DataFrame:
    return tx.withColumn("label", is_promoted()).withColumn("_y", F.col("label").cast("double"))


def promo_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="_y", weightCol="_rows", maxIter=100, regParam=0.0),
        ]
    )


def train_promo_model(tx: DataFrame, cutoff: str = "2023-07-01") -> PipelineModel:
    """Fit the model on rows sold before ``cutoff``.

    Rows with the same features and label are one weighted row, so that each pass of the
    training reads a few hundred rows whatever the size of the table.
    """
    train = labelled(tx).filter(F.col("transaction_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    return promo_pipeline().fit(train.groupBy(*CATEGORICAL, "_y").agg(F.count("*").cast("double").alias("_rows")))


def score_promo(model: PipelineModel, tx: DataFrame, cutoff: str = "2023-07-01") -> DataFrame:
    """Score every row sold from ``cutoff`` on: transaction_id, transaction_ts, label, probability."""
    scored = model.transform(
        labelled(tx).filter(F.col("transaction_ts") >= F.lit(cutoff).cast("timestamp_ntz"))
    )
    return scored.select(
        "transaction_id",
        "transaction_ts",
        "label",
        vector_to_array("probability")[1].alias("probability"),
        "_y",
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of probability against label (ties count half)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="_y", metricName="areaUnderROC"
    ).evaluate(scored)


def promo_uptake(tx: DataFrame, model_path: str, cutoff: str = "2023-07-01") -> DataFrame:
    """Train, save the model to the new folder ``model_path``, log the AUC and return the scores."""
    model = train_promo_model(tx, cutoff)
    model.write().save(model_path)
    scored = score_promo(model, tx, cutoff)
    log.warning("promotion uptake model AUC on scored rows: %.4f", area_under_roc(scored))
    return scored.drop("_y")
