"""Dashboard reports over the fact table and the daily city summary.

Every report is a single group-by on a low-cardinality key or on the customer
name. Top-k reports end in ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition, so no task
ever sorts a whole table. Sorts always end on the group key so that the cut at
k and the row order are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import is_promoted, items, n, revenue, round2, year


def _as_of(as_of: str | dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def top_customers(tx: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` customers by spend, with a city, count and last purchase time.

    city is that of the customer's row with the smallest transaction_id (the
    smallest city text among ties), a deterministic stand-in for "any city".
    """
    agg = tx.groupBy("customer_name").agg(
        round2(revenue()).alias("total_value"),
        n().alias("transaction_count"),
        F.max("transaction_ts").alias("last_transaction_ts"),
    )
    order = [F.desc("total_value"), F.asc("customer_name")]
    top = agg.orderBy(*order).limit(k)
    # Cities are looked up for these k customers alone, so that the aggregation over
    # all customers has no text to carry and stays a hash aggregation.
    cities = (
        tx.join(F.broadcast(top.select("customer_name")), "customer_name", "left_semi")
        .groupBy("customer_name")
        .agg(F.min(F.struct("transaction_id", "city"))["city"].alias("city"))
    )
    return top.join(cities, "customer_name").orderBy(*order).limit(k).select(
        "customer_name", "city", "total_value", "transaction_count", "last_transaction_ts"
    )


def promo_response(tx: DataFrame, min_promo: int = 5, min_total: int = 5) -> DataFrame:
    """Per customer: promoted and total transactions and the response rate in percent.

    Keeps every customer with at least ``min_promo`` promoted and ``min_total``
    transactions, highest rate first.
    """
    agg = tx.groupBy("customer_name").agg(
        F.count_if(is_promoted()).cast("long").alias("promo_transactions"),
        n().alias("total_transactions"),
    )
    rate = round2(F.lit(100.0) * F.col("promo_transactions") / F.col("total_transactions"))
    return (
        agg.filter(
            (F.col("promo_transactions") >= min_promo)
            & (F.col("total_transactions") >= min_total)
        )
        .withColumn("promo_response_rate", rate)
        .orderBy(F.desc("promo_response_rate"), F.asc("customer_name"))
    )


HIGHLY = "Highly Responsive"
MODERATELY = "Moderately Responsive"
LOW = "Low Responsive"


def promo_classify(response: DataFrame, high: float = 75, moderate: float = 50) -> DataFrame:
    """Band each customer of ``promo_response`` by the rounded response rate."""
    rate = F.col("promo_response_rate")
    return response.withColumn(
        "category",
        F.when(rate >= high, F.lit(HIGHLY))
        .when(rate >= moderate, F.lit(MODERATELY))
        .otherwise(F.lit(LOW)),
    )


def promo_buckets(classified: DataFrame) -> DataFrame:
    """Customers per responsiveness band, largest first; empty bands are omitted."""
    return (
        classified.groupBy("category")
        .agg(n().alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc("category"))
    )


def loyalty_score(tx: DataFrame, as_of: str | dt.date | None = None, k: int = 20) -> DataFrame:
    """Top ``k`` customers by count / (1 + days since last purchase), rounded.

    ``as_of`` defaults to today and filters nothing. A last purchase one day
    after ``as_of`` divides by zero and gives a NULL score, sorted last.
    """
    agg = tx.groupBy("customer_name").agg(
        n().alias("total_transactions"), F.max("transaction_ts").alias("last_transaction_ts")
    )
    days = F.datediff(_as_of(as_of), F.to_date("last_transaction_ts")).cast("long")
    score = round2(F.try_divide(F.col("total_transactions").cast("double"), F.lit(1) + days))
    return (
        agg.withColumn("days_since_last_purchase", days)
        .withColumn("loyalty_score", score)
        .orderBy(F.desc_nulls_last("loyalty_score"), F.asc("customer_name"))
        .limit(k)
    )


def city_metrics(daily_city: DataFrame) -> DataFrame:
    """Per city totals from the daily city summary.

    avg_transaction_value is the plain mean of the daily means: every day
    weighs the same, so it differs from revenue over count.
    """
    return (
        daily_city.groupBy("city")
        .agg(
            F.sum("total_transactions").cast("long").alias("transaction_count"),
            round2(F.sum("total_revenue")).alias("total_revenue"),
            round2(F.avg("avg_transaction_value")).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("transaction_count"), F.asc("city"))
    )


def yoy_city(tx: DataFrame) -> DataFrame:
    """Transactions and rounded revenue per city and calendar year."""
    return (
        tx.groupBy("city", year().alias("year"))
        .agg(n().alias("transaction_count"), round2(revenue()).alias("total_revenue"))
        .orderBy("year", "city")
    )


def payment_metrics(tx: DataFrame) -> DataFrame:
    """Per payment method: transactions, rounded total value and mean item count."""
    return tx.groupBy("payment_method").agg(
        n().alias("transaction_count"),
        round2(revenue()).alias("total_value"),
        round2(items() / n()).alias("avg_cart_size"),
    )


def yoy_payment(tx: DataFrame) -> DataFrame:
    """Transactions and rounded value per calendar year and payment method."""
    return (
        tx.groupBy(year().alias("year"), "payment_method")
        .agg(n().alias("transaction_count"), round2(revenue()).alias("total_value"))
        .orderBy("year", "payment_method")
    )


def avg_tx_by_payment(tx: DataFrame) -> DataFrame:
    """True mean transaction value (sum over count) per payment method."""
    return (
        tx.groupBy("payment_method")
        .agg(round2(revenue() / n()).alias("avg_transaction_value"))
        .orderBy(F.desc("avg_transaction_value"), F.asc("payment_method"))
    )


def city_options(yoy: DataFrame) -> DataFrame:
    """Sorted distinct cities of the yearly city report, for a picker."""
    return yoy.select("city").distinct().orderBy("city")


def payment_options(yoy: DataFrame) -> DataFrame:
    """Sorted distinct payment methods of the yearly payment report, for a picker."""
    return yoy.select("payment_method").distinct().orderBy("payment_method")


def city_trend(yoy: DataFrame, city: str) -> DataFrame:
    """One city's yearly series (exact text match)."""
    return yoy.filter(F.col("city") == F.lit(city)).orderBy("year")


def payment_trend(yoy: DataFrame, method: str) -> DataFrame:
    """One payment method's yearly series (exact text match)."""
    return yoy.filter(F.col("payment_method") == F.lit(method)).orderBy("year")


# DuckDB statements of what each report returns over a pos_transactions view.
_ROUND2 = "round_even({x} * 100, 0) / 100"

TOP_CUSTOMERS_SQL = f"""
SELECT customer_name, min({{'t': transaction_id, 'c': city}}).c AS city,
       {_ROUND2.format(x='CAST(sum(total_cost) AS DOUBLE)')} AS total_value,
       count(*) AS transaction_count, max(transaction_ts) AS last_transaction_ts
FROM pos_transactions GROUP BY customer_name
ORDER BY total_value DESC, customer_name LIMIT 20
"""

PROMO_RESPONSE_SQL = f"""
SELECT customer_name, promo_transactions, total_transactions,
       {_ROUND2.format(x='100.0 * promo_transactions / total_transactions')} AS promo_response_rate
FROM (SELECT customer_name,
             CAST(count_if(promotion <> 'None') AS BIGINT) AS promo_transactions,
             count(*) AS total_transactions
      FROM pos_transactions GROUP BY customer_name)
WHERE promo_transactions >= 5 AND total_transactions >= 5
ORDER BY promo_response_rate DESC, customer_name
"""

PROMO_CLASSIFY_SQL = f"""
SELECT *, CASE WHEN promo_response_rate >= 75 THEN 'Highly Responsive'
               WHEN promo_response_rate >= 50 THEN 'Moderately Responsive'
               ELSE 'Low Responsive' END AS category
FROM ({PROMO_RESPONSE_SQL})
"""

PROMO_BUCKETS_SQL = f"""
SELECT category, count(*) AS customer_count FROM ({PROMO_CLASSIFY_SQL})
GROUP BY category ORDER BY customer_count DESC, category
"""

LOYALTY_SCORE_SQL = f"""
SELECT customer_name, total_transactions, last_transaction_ts, days_since_last_purchase,
       CASE WHEN 1 + days_since_last_purchase = 0 THEN NULL
            ELSE {_ROUND2.format(x='total_transactions / (1 + days_since_last_purchase)')}
       END AS loyalty_score
FROM (SELECT customer_name, count(*) AS total_transactions,
             max(transaction_ts) AS last_transaction_ts,
             date_diff('day', CAST(max(transaction_ts) AS DATE), DATE '2024-06-01')
               AS days_since_last_purchase
      FROM pos_transactions GROUP BY customer_name)
ORDER BY loyalty_score DESC NULLS LAST, customer_name LIMIT 20
"""

CITY_METRICS_SQL = f"""
SELECT city, CAST(sum(total_transactions) AS BIGINT) AS transaction_count,
       {_ROUND2.format(x='sum(total_revenue)')} AS total_revenue,
       {_ROUND2.format(x='avg(avg_transaction_value)')} AS avg_transaction_value
FROM (SELECT CAST(transaction_ts AS DATE) AS d, city, count(*) AS total_transactions,
             CAST(sum(total_cost) AS DOUBLE) AS total_revenue,
             CAST(sum(total_cost) AS DOUBLE) / count(*) AS avg_transaction_value
      FROM pos_transactions GROUP BY 1, 2)
GROUP BY city ORDER BY transaction_count DESC, city
"""

YOY_CITY_SQL = f"""
SELECT city, CAST(year(transaction_ts) AS BIGINT) AS year, count(*) AS transaction_count,
       {_ROUND2.format(x='CAST(sum(total_cost) AS DOUBLE)')} AS total_revenue
FROM pos_transactions GROUP BY 1, 2 ORDER BY year, city
"""

PAYMENT_METRICS_SQL = f"""
SELECT payment_method, count(*) AS transaction_count,
       {_ROUND2.format(x='CAST(sum(total_cost) AS DOUBLE)')} AS total_value,
       {_ROUND2.format(x='CAST(sum(total_items) AS DOUBLE) / count(*)')} AS avg_cart_size
FROM pos_transactions GROUP BY payment_method
"""

YOY_PAYMENT_SQL = f"""
SELECT CAST(year(transaction_ts) AS BIGINT) AS year, payment_method,
       count(*) AS transaction_count,
       {_ROUND2.format(x='CAST(sum(total_cost) AS DOUBLE)')} AS total_value
FROM pos_transactions GROUP BY 1, 2 ORDER BY year, payment_method
"""

AVG_TX_BY_PAYMENT_SQL = f"""
SELECT payment_method,
       {_ROUND2.format(x='CAST(sum(total_cost) AS DOUBLE) / count(*)')} AS avg_transaction_value
FROM pos_transactions GROUP BY payment_method
ORDER BY avg_transaction_value DESC, payment_method
"""

CITY_OPTIONS_SQL = "SELECT DISTINCT city FROM pos_transactions ORDER BY city"
PAYMENT_OPTIONS_SQL = "SELECT DISTINCT payment_method FROM pos_transactions ORDER BY payment_method"

CITY_TREND_SQL = f"SELECT * FROM ({YOY_CITY_SQL}) WHERE city = 'Port Halden' ORDER BY year"
PAYMENT_TREND_SQL = f"SELECT * FROM ({YOY_PAYMENT_SQL}) WHERE payment_method = 'Cash' ORDER BY year"
