"""Daily revenue forecast per city.

A seasonal average: the forecast for a future date is the city's mean
revenue on the same weekday over the trailing ``weeks`` weeks, days without
sales counting as zero. The last sale date is found first, so that the sums
read only the trailing weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import day, revenue


def daily_revenue_forecast(tx: DataFrame, horizon_days: int = 30, weeks: int = 8) -> DataFrame:
    """city, forecast_date, weekday, forecast_revenue for the next ``horizon_days`` days."""
    last = F.lit(tx.agg(F.max(day())).first()[0]).cast("date")
    recent = tx.where(F.col("transaction_ts") >= F.date_sub(last, 7 * weeks - 1).cast("timestamp_ntz"))
    by_weekday = recent.groupBy("city", F.dayofweek(day()).alias("weekday")).agg(
        (revenue() / F.lit(float(weeks))).alias("forecast_revenue")
    )
    dates = F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))
    future = tx.select("city").distinct().select("city", F.explode(dates).alias("forecast_date"))
    future = future.withColumn("weekday", F.dayofweek("forecast_date"))
    return future.join(by_weekday, ["city", "weekday"], "left").select(
        "city",
        "forecast_date",
        "weekday",
        F.coalesce(F.col("forecast_revenue"), F.lit(0.0)).alias("forecast_revenue"),
    )
