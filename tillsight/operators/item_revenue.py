"""What each item brings in, although only the cost of whole baskets is recorded.

A basket's mean cost per unit is explained by which items it holds. The regression that does
so is robust, as tills sometimes book nonsense amounts, and it draws items that are
rarely bought towards the mean price of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.items import with_items
from tillsight.session import checkpoint_root

#: Baskets' worth of the mean price that is mixed into each item's own.
POOLED = 0.05
#: No item is taken to cost less than this part of the mean price.
LEAST_SHARE = 0.01


def unit_prices(baskets: DataFrame) -> tuple[DataFrame, float]:
    """Estimate what one unit of each item costs: (item, unit_price) and the mean price.

    ``baskets`` has ``items``, an array with repeats, and ``total_cost``. Empty baskets and
    those without a cost tell nothing. Without any basket, or where all are free, the mean price
    is taken as 1. Where all baskets cost the same per unit, no item is told apart from
    the mean, and none is listed. The model holds one number per item on the driver.
    """
    filled = baskets.where("size(items) > 0 and total_cost is not null")
    each = F.col("total_cost").cast("double") / F.size("items")
    rows, cost, units, least, most = filled.agg(
        F.count("*"), F.sum("total_cost").cast("double"), F.sum(F.size("items")), F.min(each), F.max(each)
    ).first()
    mean = cost / units if rows and cost > 0 else 1.0
    if least == most:
        return baskets.sparkSession.createDataFrame([], "item string, unit_price double"), mean
    counts = CountVectorizer(inputCol="items", outputCol="counts", vocabSize=2**31 - 1)
    shares = Normalizer(p=1.0, inputCol="counts", outputCol="shares")
    fit = LinearRegression(
        featuresCol="shares", labelCol="above", loss="huber", fitIntercept=False, standardization=False,
        regParam=POOLED / rows, maxIter=100,
    )
    model = Pipeline(stages=[counts, shares, fit]).fit(filled.select("items", (each - mean).alias("above")))
    found = zip(model.stages[0].vocabulary, model.stages[2].coefficients.toArray().tolist(), strict=True)
    prices = [(item, max(mean + more, LEAST_SHARE * mean)) for item, more in found]
    return baskets.sparkSession.createDataFrame(prices, "item string, unit_price double"), mean


def item_revenue(tx: DataFrame, known: DataFrame, learn_before: str) -> DataFrame:
    """item, units, unit_price and revenue: what each item sold and is estimated to have brought in.

    Baskets are cut into items as ``with_items`` does, and every row counts. Prices are learned
    from rows dated before ``learn_before``; items first listed later get the mean price. Each
    row's cost is shared among its units by their prices, so the revenues add up to the
    cost of all rows with items.
    """
    checkpoint_root(tx.sparkSession)
    names = F.transform("basket", lambda line: line["item"]).alias("items")
    early = (F.col("transaction_ts") < F.lit(learn_before).cast("timestamp_ntz")).alias("early")
    cut = with_items(tx.select("product", "total_cost", "transaction_ts"), known)
    baskets = cut.select("total_cost", early, names).checkpoint()
    prices, mean = unit_prices(baskets.where("early"))
    by_item = tx.sparkSession.sparkContext.broadcast({row["item"]: row["unit_price"] for row in prices.collect()})

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _shares(batch, by_item.value, mean)

    costs = baskets.select(F.coalesce(F.col("total_cost").cast("double"), F.lit(0.0)).alias("cost"), "items")
    shared = costs.where("size(items) > 0").mapInArrow(share, "item string, units long, revenue double")
    sums = shared.groupBy("item").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    price = F.coalesce("unit_price", F.lit(mean)).alias("unit_price")
    return sums.join(prices, "item", "left").select("item", "units", price, "revenue")


def _shares(baskets: pa.RecordBatch, prices: dict[str, float], mean: float) -> pa.RecordBatch:
    """Share each basket's cost among its units by their prices, and sum up by item."""
    listed = baskets.column("items")
    items = listed.flatten().dictionary_encode()
    names, item = items.dictionary, items.indices.to_numpy()
    row = pc.list_parent_indices(listed).to_numpy()
    price = np.array([prices.get(name, mean) for name in names.to_pylist()])[item]
    part = (baskets.column("cost").to_numpy() / np.bincount(row, price))[row] * price
    units, revenue = np.bincount(item, minlength=len(names)), np.bincount(item, part, len(names))
    return pa.RecordBatch.from_arrays([names, pa.array(units), pa.array(revenue)], ["item", "units", "revenue"])
