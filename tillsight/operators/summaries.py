"""The four daily summaries of the fact table.

Each summary has one row per calendar date and dimension value present, with
``total_transactions`` and the exact ``total_revenue``; nothing is rounded.
They are plain two-key group-bys, so Spark aggregates partially on every
partition before the shuffle and the shuffle carries at most one row per
(date, value) per partition, however skewed the values are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import day, is_promoted, items, n, revenue


def promoted_only(tx: DataFrame) -> DataFrame:
    """Transactions whose promotion is not exactly the text ``None``.

    The blank promotion ``''`` and variants such as ``none`` are kept; the
    filter reaches the Parquet scan as a pushed predicate.
    """
    return tx.filter(is_promoted())


def _daily(tx: DataFrame, dimension: str, *extra) -> DataFrame:
    return tx.groupBy(day().alias("metric_date"), F.col(dimension)).agg(
        n().alias("total_transactions"), revenue().alias("total_revenue"), *extra
    )


def daily_city_metrics(tx: DataFrame) -> DataFrame:
    """Per day and city: transactions, revenue and mean transaction value."""
    return _daily(tx, "city").withColumn(
        "avg_transaction_value", F.col("total_revenue") / F.col("total_transactions")
    )


def customer_segment_metrics(tx: DataFrame) -> DataFrame:
    """Per day and customer category: transactions, revenue, mean item count, discounted count."""
    return _daily(
        tx,
        "customer_category",
        items().alias("_items"),
        F.count_if(F.col("discount_applied")).cast("long").alias("discount_txn_count"),
    ).select(
        "metric_date",
        "customer_category",
        "total_transactions",
        "total_revenue",
        (F.col("_items") / F.col("total_transactions")).alias("avg_basket_size"),
        "discount_txn_count",
    )


def payment_behavior(tx: DataFrame) -> DataFrame:
    """Per day and payment method: transactions, revenue and mean transaction value."""
    return _daily(tx, "payment_method").withColumn(
        "avg_transaction_value", F.col("total_revenue") / F.col("total_transactions")
    )


def promo_effectiveness(tx: DataFrame) -> DataFrame:
    """Per day and promotion, over promoted rows: transactions, revenue, mean item count."""
    return _daily(promoted_only(tx), "promotion", items().alias("_items")).select(
        "metric_date",
        "promotion",
        "total_transactions",
        "total_revenue",
        (F.col("_items") / F.col("total_transactions")).alias("avg_basket_size"),
    )


# Summary name -> (builder, sort/key columns).
SUMMARIES = {
    "daily_city_metrics": (daily_city_metrics, ["metric_date", "city"]),
    "customer_segment_metrics": (customer_segment_metrics, ["metric_date", "customer_category"]),
    "payment_behavior": (payment_behavior, ["metric_date", "payment_method"]),
    "promo_effectiveness": (promo_effectiveness, ["metric_date", "promotion"]),
}


# DuckDB statements of what each summary returns over a pos_transactions view.
DAILY_CITY_METRICS_SQL = """
SELECT CAST(transaction_ts AS DATE) AS metric_date, city,
       count(*) AS total_transactions,
       CAST(sum(total_cost) AS DOUBLE) AS total_revenue,
       CAST(sum(total_cost) AS DOUBLE) / count(*) AS avg_transaction_value
FROM pos_transactions GROUP BY 1, 2
"""

CUSTOMER_SEGMENT_METRICS_SQL = """
SELECT CAST(transaction_ts AS DATE) AS metric_date, customer_category,
       count(*) AS total_transactions,
       CAST(sum(total_cost) AS DOUBLE) AS total_revenue,
       CAST(sum(total_items) AS DOUBLE) / count(*) AS avg_basket_size,
       CAST(count_if(discount_applied) AS BIGINT) AS discount_txn_count
FROM pos_transactions GROUP BY 1, 2
"""

PAYMENT_BEHAVIOR_SQL = """
SELECT CAST(transaction_ts AS DATE) AS metric_date, payment_method,
       count(*) AS total_transactions,
       CAST(sum(total_cost) AS DOUBLE) AS total_revenue,
       CAST(sum(total_cost) AS DOUBLE) / count(*) AS avg_transaction_value
FROM pos_transactions GROUP BY 1, 2
"""

PROMO_EFFECTIVENESS_SQL = """
SELECT CAST(transaction_ts AS DATE) AS metric_date, promotion,
       count(*) AS total_transactions,
       CAST(sum(total_cost) AS DOUBLE) AS total_revenue,
       CAST(sum(total_items) AS DOUBLE) / count(*) AS avg_basket_size
FROM pos_transactions WHERE promotion <> 'None' GROUP BY 1, 2
"""

PROMOTED_ONLY_SQL = "SELECT * FROM pos_transactions WHERE promotion <> 'None'"
