"""Item recommendations from basket co-occurrence, with Spark ML ALS.

Each customer's implicit preference for an item is the number of baskets
listing it. Alternating least squares factorises the customer-item matrix
and every customer gets its ``k`` best-scoring items. Items a customer
already buys may be among them: in grocery a repeat purchase is a useful
suggestion, and keeping them bounds the candidates at ``k`` per customer
however many items the busiest customer has bought.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import n
from tillsight.functions.text import basket_items
from tillsight.session import checkpoint_root

#: Parts in which names are numbered.
BUCKETS = 1024


def customer_item_counts(tx: DataFrame) -> DataFrame:
    """Baskets per (customer, item), items split from ``product``."""
    listed = tx.select("customer_name", F.explode(F.array_distinct(basket_items("product"))).alias("item"))
    return listed.groupBy("customer_name", "item").agg(n().alias("baskets"))


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 0 without gaps (as ``int``).

    Values are numbered within hashed buckets; only the buckets' sizes are summed up
    in one place.
    """
    placed = rows.select(column).distinct().withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(BUCKETS)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(column))
    return placed.join(starts, "_bucket").select(column, (F.col("_start") + place - 1).cast("int").alias(number))


def item_recommendations(tx: DataFrame, k: int = 5, rank: int = 16, seed: int = 3) -> DataFrame:
    """customer_name, rank (1..k), item, score: the items scoring highest for each customer."""
    checkpoint_root(tx.sparkSession)
    counts = customer_item_counts(tx).checkpoint()  # the numbers and the model all start from it
    users, labels = numbered(counts, "customer_name", "user").checkpoint(), numbered(counts, "item", "item_id").checkpoint()
    indexed = counts.join(users, "customer_name").join(labels, "item").select(
        "user", "item_id", F.col("baskets").cast("float")
    )
    model = ALS(
        userCol="user", itemCol="item_id", ratingCol="baskets", implicitPrefs=True,
        rank=rank, maxIter=10, regParam=0.1, seed=seed, coldStartStrategy="drop",
    ).fit(indexed)
    recs = model.recommendForAllUsers(k).select("user", F.posexplode("recommendations").alias("pos", "r"))
    ranked = recs.select(
        "user",
        (F.col("pos") + 1).alias("rank"),
        F.col("r.item_id").alias("item_id"),
        F.col("r.rating").alias("score"),
    )
    return ranked.join(users, "user").join(labels, "item_id").select(
        "customer_name", F.col("rank").cast("long").alias("rank"), "item", "score"
    )
