"""Customer segmentation: RFM features and k-means segments.

Features are built per customer by one aggregation. Spark ML's k-means
(k-means|| initialisation) finds the clusters; a few Lloyd steps then run as
plain DataFrame aggregations until no customer changes segment, so every
reported centre is exactly the mean of its members and every customer sits
with its nearest centre. Only the k centres (k x 3 numbers) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import n
from tillsight.session import ensure_checkpoint_dir


FEATURES = ["f1", "f2", "f3"]


def customer_features(tx: DataFrame, as_of: str | dt.date = "2024-06-01") -> DataFrame:
    """Standardized features per customer.

    Raw: log(1 + transactions), log(1 + spend), years since the last purchase
    date. Each is standardized over customers to mean 0 and population
    variance 1.
    """
    raw = tx.groupBy("customer_name").agg(
        F.log1p(n().cast("double")).alias("x1"),
        F.log1p(F.sum("total_cost").cast("double")).alias("x2"),
        (F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("transaction_ts"))) / F.lit(365.0)).alias("x3"),
    )
    stats = raw.agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in (1, 2, 3)],
        *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in (1, 2, 3)],
    ).withColumn("_k", F.lit(1))
    # ``stats`` is a single row, joined on a constant key.
    joined = raw.withColumn("_k", F.lit(1)).join(stats, "_k")
    return joined.select(
        "customer_name",
        *[
            F.when(F.col(f"s{i}") > 0, (F.col(f"x{i}") - F.col(f"m{i}")) / F.col(f"s{i}"))
            .otherwise(F.lit(0.0))
            .alias(f"f{i}")
            for i in (1, 2, 3)
        ],
    )


def _sq_distance(centre: list[float]) -> Column:
    return sum((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(FEATURES, centre))


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the smaller index."""
    best_idx = F.lit(0)
    best = _sq_distance(centres[0])
    for j in range(1, len(centres)):
        d = _sq_distance(centres[j])
        closer = d < best
        best_idx = F.when(closer, F.lit(j)).otherwise(best_idx)
        best = F.when(closer, d).otherwise(best)
    return best_idx


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each customer a segment 0..k-1 and report its centre (c1, c2, c3)."""
    ensure_checkpoint_dir(features.sparkSession)
    points = features.checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    while True:
        assigned = points.withColumn("segment", _nearest(centres))
        means = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        updated = [list(c) for c in centres]
        for row in means:
            updated[row["segment"]] = [float(row[f]) for f in FEATURES]
        if all(math.isclose(a, b, rel_tol=0, abs_tol=1e-9) for u, c in zip(updated, centres) for a, b in zip(u, c)):
            break
        centres = updated

    segment = _nearest(centres)
    out = points.withColumn("segment", segment.cast("int"))
    centre_cols = []
    for i, f in enumerate(FEATURES):
        expr = F.lit(centres[0][i])
        for j in range(1, k):
            expr = F.when(F.col("segment") == j, F.lit(centres[j][i])).otherwise(expr)
        centre_cols.append(expr.alias(f"c{i + 1}"))
    return out.select("customer_name", *FEATURES, "segment", *centre_cols)
