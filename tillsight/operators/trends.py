"""Time trends: monthly and yearly change, rolling sums, anomalies, cohorts.

Windows here always run over pre-aggregated rows (one per city and day, city
and year, or customer and year), never over raw fact rows, so a window
partition holds at most a few thousand rows however large or skewed the fact
table is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import day, n, revenue, year


def _month_index(c) -> F.Column:
    return F.year(c) * F.lit(12) + F.month(c) - F.lit(1)


def monthly_sales_trend(tx: DataFrame) -> DataFrame:
    """Monthly transactions and revenue with the change against the month before.

    revenue_change_pct is NULL when the calendar month just before has no
    rows or zero revenue. The month series is joined to itself shifted by one
    month; both sides hold one row per month.
    """
    monthly = tx.groupBy(F.trunc("transaction_ts", "month").alias("month")).agg(
        n().alias("transaction_count"), revenue().alias("revenue")
    ).withColumn("_m", _month_index(F.col("month")))
    prev = monthly.select((F.col("_m") + 1).alias("_m"), F.col("revenue").alias("_prev"))
    return monthly.join(prev, "_m", "left").select(
        "month",
        "transaction_count",
        "revenue",
        F.when(
            F.col("_prev") != 0,
            F.lit(100.0) * (F.col("revenue") - F.col("_prev")) / F.col("_prev"),
        ).alias("revenue_change_pct"),
    )


def yoy_growth_city(tx: DataFrame) -> DataFrame:
    """Yearly revenue per city with growth against the previous calendar year."""
    yearly = tx.groupBy("city", year().alias("year")).agg(revenue().alias("revenue"))
    w = Window.partitionBy("city").orderBy("year").rangeBetween(-1, -1)
    prev = F.sum("revenue").over(w)
    return yearly.select(
        "city",
        "year",
        "revenue",
        prev.alias("prev_revenue"),
    ).withColumn(
        "growth_pct",
        F.when(
            F.col("prev_revenue") != 0,
            F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
        ),
    )


def _city_days(tx: DataFrame) -> DataFrame:
    return tx.groupBy("city", day().alias("metric_date")).agg(revenue().alias("revenue")).withColumn(
        "_d", F.unix_date("metric_date")
    )


def rolling_7day_city_revenue(tx: DataFrame) -> DataFrame:
    """Daily city revenue with the sum over the seven calendar days ending that day.

    A range frame over the day number makes missing days count as zero.
    """
    w = Window.partitionBy("city").orderBy("_d").rangeBetween(-6, 0)
    return _city_days(tx).select(
        "city", "metric_date", "revenue", F.sum("revenue").over(w).alias("revenue_7d")
    )


def revenue_anomaly_days(tx: DataFrame, lookback_days: int = 28, n_std: float = 3.0) -> DataFrame:
    """City days whose revenue lies more than ``n_std`` deviations from the prior days.

    The baseline is the mean and population standard deviation of the city's
    revenue over the ``lookback_days`` calendar days before, days without rows
    counting as zero. Only days whose whole baseline lies after the table's
    earliest date are considered. With a zero deviation any difference counts.
    """
    # Whole cents keep the sums and squares exact, so equal days have no deviation at all.
    cents = (F.sum("total_cost") * 100).cast("decimal(18, 0)")
    days = tx.groupBy("city", day().alias("metric_date")).agg(cents.alias("cents"))
    days = days.withColumn("_d", F.unix_date("metric_date"))
    before = Window.partitionBy("city").orderBy("_d").rangeBetween(-lookback_days, -1)
    none = F.lit(0).cast("decimal(18, 0)")
    total = F.coalesce(F.sum("cents").over(before), none).cast("decimal(18, 0)")
    squares = F.coalesce(F.sum(F.col("cents") * F.col("cents")).over(before), none).cast("decimal(36, 0)")
    stats = days.select(
        "city",
        "metric_date",
        "cents",
        "_d",
        total.alias("total"),
        # Both are multiplied by the number of days, which spares a division.
        (F.col("cents") * lookback_days - total).alias("distance"),
        (squares * lookback_days - total * total).alias("spread"),
    )
    first_day = tx.agg(F.unix_date(F.min(day())).alias("_first"))
    # The earliest day is one row.
    eligible = stats.join(first_day, F.col("_d") >= F.col("_first") + F.lit(lookback_days + 1))
    unusual = F.col("distance") * F.col("distance") > F.lit(Decimal(str(n_std)) ** 2) * F.col("spread")
    return eligible.filter(unusual).select(
        "city",
        "metric_date",
        (F.col("cents") / 100).cast("double").alias("revenue"),
        (F.col("total").cast("double") / (100 * lookback_days)).alias("baseline_mean"),
        (F.sqrt(F.col("spread").cast("double")) / (100 * lookback_days)).alias("baseline_std"),
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active customers per first-purchase month cohort and months since it.

    Activity is reduced to distinct (customer, month) pairs first, which
    bounds every customer, however busy, to one row per month before the
    join with the customers' first months.
    """
    active = tx.select("customer_name", F.trunc("transaction_ts", "month").alias("month")).distinct()
    first = active.groupBy("customer_name").agg(F.min("month").alias("cohort_month"))
    joined = active.join(first, "customer_name").withColumn(
        "months_since",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("long"),
    )
    counts = joined.groupBy("cohort_month", "months_since").agg(
        n().alias("active_customers")
    )
    sizes = first.groupBy("cohort_month").agg(n().alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def top_customers_by_year(tx: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest-spending customers of each calendar year.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each year's window only ever sorts k rows per partition.
    """
    spend = tx.groupBy(year().alias("year"), "customer_name").agg(
        revenue().alias("revenue"), n().alias("transaction_count")
    )
    w = Window.partitionBy("year").orderBy(F.desc("revenue"), F.asc("customer_name"))
    return (
        spend.withColumn("spend_rank", F.row_number().over(w).cast("long"))
        .filter(F.col("spend_rank") <= k)
        .select("year", "spend_rank", "customer_name", "revenue", "transaction_count")
    )


MONTHLY_SALES_TREND_SQL = """
WITH m AS (SELECT date_trunc('month', transaction_ts)::DATE AS month, count(*) AS transaction_count,
                  CAST(sum(total_cost) AS DOUBLE) AS revenue
           FROM pos_transactions GROUP BY 1)
SELECT m.month, m.transaction_count, m.revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * (m.revenue - p.revenue) / p.revenue END AS revenue_change_pct
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
"""

YOY_GROWTH_CITY_SQL = """
WITH y AS (SELECT city, CAST(year(transaction_ts) AS BIGINT) AS year,
                  CAST(sum(total_cost) AS DOUBLE) AS revenue
           FROM pos_transactions GROUP BY 1, 2)
SELECT y.city, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * (y.revenue - p.revenue) / p.revenue END AS growth_pct
FROM y LEFT JOIN y p ON p.city = y.city AND p.year = y.year - 1
"""

ROLLING_7DAY_CITY_REVENUE_SQL = """
WITH d AS (SELECT city, CAST(transaction_ts AS DATE) AS metric_date,
                  CAST(sum(total_cost) AS DOUBLE) AS revenue
           FROM pos_transactions GROUP BY 1, 2)
SELECT a.city, a.metric_date, a.revenue, sum(b.revenue) AS revenue_7d
FROM d a JOIN d b ON a.city = b.city AND b.metric_date BETWEEN a.metric_date - 6 AND a.metric_date
GROUP BY 1, 2, 3
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_name, date_trunc('month', transaction_ts)::DATE AS month
           FROM pos_transactions),
     f AS (SELECT customer_name, min(month) AS cohort_month FROM a GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS BIGINT) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN f USING (customer_name) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_YEAR_SQL = """
SELECT year, spend_rank, customer_name, revenue, transaction_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, customer_name) AS spend_rank
  FROM (SELECT CAST(year(transaction_ts) AS BIGINT) AS year, customer_name,
               CAST(sum(total_cost) AS DOUBLE) AS revenue, count(*) AS transaction_count
        FROM pos_transactions GROUP BY 1, 2))
WHERE spend_rank <= 5
"""

REVENUE_ANOMALY_DAYS_SQL = """
WITH d AS (SELECT city, CAST(transaction_ts AS DATE) AS metric_date,
                  CAST(sum(total_cost) * 100 AS HUGEINT) AS cents
           FROM pos_transactions GROUP BY 1, 2),
     lo AS (SELECT min(CAST(transaction_ts AS DATE)) AS first_day FROM pos_transactions),
     b AS (SELECT a.city, a.metric_date, a.cents,
                  coalesce(sum(p.cents), 0) AS total, coalesce(sum(p.cents * p.cents), 0) AS squares
           FROM d a LEFT JOIN d p ON p.city = a.city
                AND p.metric_date BETWEEN a.metric_date - 28 AND a.metric_date - 1
           GROUP BY 1, 2, 3)
SELECT city, metric_date, cents / 100.0 AS revenue, total / 2800.0 AS baseline_mean,
       sqrt(CAST(28 * squares - total * total AS DOUBLE)) / 2800 AS baseline_std
FROM b, lo
WHERE metric_date >= first_day + 29
  AND (28 * cents - total) * (28 * cents - total) > 9 * (28 * squares - total * total)
"""
