"""Customer churn model: will a customer buy again within a horizon?

Features describe each customer's history up to a cut-off date (recency,
frequency, spend, mean value, tenure, promotion and discount shares). The
label says whether the customer bought nothing in the ``horizon_days`` after
the cut-off. A logistic regression is trained on a seeded random 80% of the
customers, its area under the ROC curve is measured on the other 20%, and the
customers are then scored on their whole history for the horizon after the
last sale date in the table.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import day, is_promoted, n

log = logging.getLogger(__name__)

FEATURES = ["recency_days", "frequency", "monetary", "avg_value", "tenure_days", "promo_share", "discount_share"]


def history_features(tx: DataFrame, as_of: Column) -> DataFrame:
    """Per customer features of the rows dated before ``as_of`` (a date column expression)."""
    rows = tx.withColumn("_as_of", as_of).filter(day() < F.col("_as_of"))
    # ``_as_of`` is one date for all rows; grouping by it keeps it in reach.
    agg = rows.groupBy("customer_name", "_as_of").agg(
        F.max(day()).alias("_last_day"),
        F.min(day()).alias("_first_day"),
        F.log1p(n().cast("double")).alias("frequency"),
        F.log1p(F.sum("total_cost").cast("double")).alias("monetary"),
        (F.sum("total_cost") / n()).cast("double").alias("avg_value"),
        (F.count_if(is_promoted()) / n()).alias("promo_share"),
        (F.count_if(F.col("discount_applied")) / n()).alias("discount_share"),
    )
    return agg.select(
        "customer_name",
        F.datediff("_as_of", "_last_day").cast("double").alias("recency_days"),
        "frequency",
        "monetary",
        "avg_value",
        F.datediff("_as_of", "_first_day").cast("double").alias("tenure_days"),
        "promo_share",
        "discount_share",
    )


def churn_model(tx: DataFrame, horizon_days: int = 90, seed: int = 11):
    """Train the churn model; returns (fitted model, held-out AUC, scores).

    Scores: customer_name, recency_days, frequency (transactions), monetary
    (spend) and churn_probability for the horizon after the last sale date.
    """
    bounds = tx.agg(F.max(day()).alias("_last")).withColumn("_k", F.lit(1))
    cutoff = F.date_sub(F.col("_last"), horizon_days)
    # ``bounds`` is one row; a constant-key join carries its dates to every row.
    with_dates = tx.withColumn("_k", F.lit(1)).join(bounds, "_k")
    train_features = history_features(with_dates, cutoff)
    active_after = with_dates.filter(day() >= cutoff).select("customer_name").distinct()
    labelled = train_features.join(
        active_after.withColumn("_active", F.lit(1)), "customer_name", "left"
    ).withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100),
        ]
    )
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(held_out)
    )
    log.warning("churn model held-out AUC: %.4f", auc)

    now = F.date_add(F.col("_last"), 1)
    current = history_features(with_dates, now)
    scored = model.transform(current).select(
        "customer_name",
        F.col("recency_days").cast("long").alias("recency_days"),
        F.round(F.expm1("frequency")).cast("long").alias("frequency"),
        F.expm1("monetary").alias("monetary"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )
    return model, auc, scored
