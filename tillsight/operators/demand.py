"""Weekly demand per item, and a forecast of it for stock planning.

An item's level is its mean weekly demand over the past year. Its season is how much it sold in
earlier years around the coming weeks, against the rest of those years. Items that sell little
tell little about their own season, so each item's is drawn towards the season of all items
together, the more the rarer it is.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import basket_items
from tillsight.operators.quality import dedupe_fact_rows
from tillsight.session import checkpoint_root

log = logging.getLogger(__name__)

#: Weeks forecast, and weeks around them in earlier years that tell the season.
AHEAD, AROUND = 4, 10
#: Baskets of the common season that are mixed into each item's own.
POOLED = 100


def weekly_demand(tx: DataFrame) -> DataFrame:
    """item, week (its Monday) and baskets: fact rows listing the item, exact repeats counted once."""
    rows = dedupe_fact_rows(tx)
    week = F.date_trunc("week", "transaction_ts").cast("date").alias("week")
    listed = rows.select(F.explode(F.array_distinct(basket_items("product"))).alias("item"), week)
    return listed.groupBy("item", "week").agg(F.count("*").alias("baskets"))


def forecast_demand(weekly: DataFrame, as_of: list[dt.date]) -> DataFrame:
    """Forecast ``weekly`` demand for the four weeks from each Monday in ``as_of``.

    One row per date, item listed before it and week: as_of, item, week_start,
    forecast_baskets, and last_week, the demand in the week before ``as_of``. Nothing from
    ``as_of`` on is looked at.
    """
    dates = F.explode(F.array(*[F.lit(day) for day in as_of])).alias("as_of")
    past = weekly.select("*", dates).withColumn("ago", F.datediff("as_of", "week") / 7).where("ago > 0")
    # Whole years of history, the weeks ahead lying in the middle of each.
    length = past.groupBy("as_of").agg(F.floor((F.max("ago") - 26) / 52).alias("years"))
    in_years = F.col("ago").between(27, 26 + 52 * F.col("years"))
    before = (AROUND - AHEAD) // 2
    in_season = in_years & (F.pmod(F.col("ago") + AROUND - before - 1, F.lit(52)) < AROUND)

    def baskets(weeks):
        return F.coalesce(F.sum(F.when(weeks, F.col("baskets"))), F.lit(0))

    items = past.join(F.broadcast(length), "as_of").groupBy("as_of", "item").agg(
        (baskets(F.col("ago") <= 52) / F.least(F.max("ago"), F.lit(52))).alias("level"),
        baskets(in_season).alias("season"),
        (baskets(in_years) * AROUND / 52).alias("usual"),
        baskets(F.col("ago") == 1).alias("last_week"),
    )
    common = items.groupBy("as_of").agg(F.coalesce(F.try_divide(F.sum("season"), F.sum("usual")), F.lit(1.0)).alias("common"))
    factor = (F.col("season") + POOLED * F.col("common")) / (F.col("usual") + POOLED)
    weeks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(AHEAD - 1)), lambda k: F.date_add("as_of", 7 * k)))
    return items.join(F.broadcast(common), "as_of").select(
        "as_of", "item", weeks.alias("week_start"), (F.col("level") * factor).alias("forecast_baskets"), "last_week"
    )


def item_demand_forecast(tx: DataFrame, as_of: list[dt.date]) -> DataFrame:
    """``forecast_demand`` beside the demand that came, where all four weeks are over.

    The squared error is logged, with that of expecting each item's last week again.
    """
    checkpoint_root(tx.sparkSession)
    weekly = weekly_demand(tx).checkpoint()
    last = tx.agg(F.max(F.to_date("transaction_ts"))).first()[0]
    came = weekly.select("item", F.col("week").alias("week_start"), "baskets")
    over = F.date_add("as_of", 7 * AHEAD - 1) <= F.lit(last)
    actual = F.when(over, F.coalesce("baskets", F.lit(0)))
    out = forecast_demand(weekly, as_of).join(came, ["item", "week_start"], "left").withColumn("actual_baskets", actual)
    errors = out.where("actual_baskets is not null").groupBy("as_of").agg(
        F.sum((F.col("forecast_baskets") - F.col("actual_baskets")) ** 2).alias("error"),
        F.sum((F.col("last_week") - F.col("actual_baskets")) ** 2).alias("of_last_week"),
    )
    for row in errors.collect():
        log.info("forecast from %s: squared error %.0f, of last week's demand %.0f", *row)
    return out.select("as_of", "item", "week_start", "forecast_baskets", "actual_baskets")
