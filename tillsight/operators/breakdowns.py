"""Breakdowns of sales by descriptive columns, and per-customer RFM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import is_promoted, items, n, revenue


def season_category_sales(tx: DataFrame) -> DataFrame:
    """Transactions, revenue, mean value and discount share per season and category."""
    return tx.groupBy("season", "customer_category").agg(
        n().alias("transaction_count"),
        revenue().alias("revenue"),
        (revenue() / n()).alias("avg_transaction_value"),
        (F.count_if(F.col("discount_applied")) / n()).alias("discount_share"),
    )


def store_type_season_metrics(tx: DataFrame) -> DataFrame:
    """Transactions, revenue and mean item count per store type and season."""
    return tx.groupBy("store_type", "season").agg(
        n().alias("transaction_count"),
        revenue().alias("revenue"),
        (items() / n()).alias("avg_basket_size"),
    )


def promo_lift(tx: DataFrame) -> DataFrame:
    """Mean transaction value per promotion against unpromoted transactions.

    The baseline is the mean over rows whose promotion is exactly ``None``;
    lift_pct = 100 * (avg_value / baseline_avg - 1). One pass aggregates both
    the per-promotion and the baseline sums.
    """
    per_promo = tx.groupBy("promotion").agg(
        n().alias("transactions"), F.sum("total_cost").alias("_sum")
    )
    base = per_promo.filter(~is_promoted()).select(
        (F.col("_sum").cast("double") / F.col("transactions")).alias("baseline_avg"),
        F.lit(1).alias("_k"),
    )
    promos = per_promo.filter(is_promoted()).withColumn("_k", F.lit(1))
    # ``base`` has at most one row: the single promotion value 'None'.
    return promos.join(base, "_k", "left").select(
        "promotion",
        "transactions",
        (F.col("_sum").cast("double") / F.col("transactions")).alias("avg_value"),
        "baseline_avg",
    ).withColumn(
        "lift_pct", F.lit(100.0) * (F.col("avg_value") / F.col("baseline_avg") - F.lit(1.0))
    )


def basket_size_histogram(tx: DataFrame) -> DataFrame:
    """Transactions per reported item count and their share of all rows."""
    counts = tx.groupBy("total_items").agg(n().alias("transactions"))
    # The grand total is a one-row aggregate joined on a constant key.
    total = counts.agg(F.sum("transactions").alias("_all")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(total, "_k")
        .select("total_items", "transactions", (F.col("transactions") / F.col("_all")).alias("share"))
    )


def payment_share_by_city(tx: DataFrame) -> DataFrame:
    """Share of each payment method within each city's transactions, in percent."""
    pairs = tx.groupBy("city", "payment_method").agg(n().alias("transactions"))
    city_total = F.sum("transactions").over(Window.partitionBy("city"))
    return pairs.withColumn("share_pct", F.lit(100.0) * F.col("transactions") / city_total)


def customer_rfm(tx: DataFrame, as_of: str | dt.date = "2024-06-01") -> DataFrame:
    """Recency (days), frequency and monetary value per customer."""
    agg = tx.groupBy("customer_name").agg(
        F.max("transaction_ts").alias("_last"), n().alias("frequency"), revenue().alias("monetary")
    )
    return agg.select(
        "customer_name",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("_last")).cast("long").alias("recency_days"),
        "frequency",
        "monetary",
        (F.col("monetary") / F.col("frequency")).alias("avg_value"),
    )


SEASON_CATEGORY_SALES_SQL = """
SELECT season, customer_category, count(*) AS transaction_count,
       CAST(sum(total_cost) AS DOUBLE) AS revenue,
       CAST(sum(total_cost) AS DOUBLE) / count(*) AS avg_transaction_value,
       count_if(discount_applied) / count(*) AS discount_share
FROM pos_transactions GROUP BY 1, 2
"""

STORE_TYPE_SEASON_METRICS_SQL = """
SELECT store_type, season, count(*) AS transaction_count,
       CAST(sum(total_cost) AS DOUBLE) AS revenue,
       CAST(sum(total_items) AS DOUBLE) / count(*) AS avg_basket_size
FROM pos_transactions GROUP BY 1, 2
"""

PROMO_LIFT_SQL = """
WITH p AS (SELECT promotion, count(*) AS transactions, sum(total_cost) AS s
           FROM pos_transactions GROUP BY 1),
     b AS (SELECT CAST(s AS DOUBLE) / transactions AS baseline_avg FROM p WHERE promotion = 'None')
SELECT promotion, transactions, CAST(s AS DOUBLE) / transactions AS avg_value, baseline_avg,
       100.0 * ((CAST(s AS DOUBLE) / transactions) / baseline_avg - 1) AS lift_pct
FROM p LEFT JOIN b ON TRUE WHERE promotion <> 'None'
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT total_items, count(*) AS transactions,
       count(*) / sum(count(*)) OVER () AS share
FROM pos_transactions GROUP BY 1
"""

PAYMENT_SHARE_BY_CITY_SQL = """
SELECT city, payment_method, count(*) AS transactions,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY city) AS share_pct
FROM pos_transactions GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = """
SELECT customer_name,
       CAST(date_diff('day', CAST(max(transaction_ts) AS DATE), DATE '2024-06-01') AS BIGINT) AS recency_days,
       count(*) AS frequency, CAST(sum(total_cost) AS DOUBLE) AS monetary,
       CAST(sum(total_cost) AS DOUBLE) / count(*) AS avg_value
FROM pos_transactions GROUP BY 1
"""
