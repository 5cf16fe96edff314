"""Churn, forecast and recommendation jobs, checked by laws and brute force."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tillsight.operators.churn import churn_model
from tillsight.operators.forecasting import daily_revenue_forecast
from tillsight.operators.recommend import item_recommendations
from tillsight.plans import jobs


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    tx = jobs.fact(spark, sf001)
    _model, auc, scored = churn_model(tx)
    assert auc >= 0.6
    rows = scored.collect()
    assert len(rows) == tx.select("customer_name").distinct().count()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_forecast_matches_weekday_means(spark, sf001):
    tx = jobs.fact(spark, sf001)
    got = {(r.city, r.forecast_date): r.forecast_revenue for r in daily_revenue_forecast(tx).collect()}
    local = [(r.city, r.transaction_ts.date(), float(r.total_cost)) for r in tx.select("city", "transaction_ts", "total_cost").collect()]
    last = max(d for _, d, _ in local)
    cities = {c for c, _, _ in local}
    assert len(got) == 30 * len(cities)
    for city in sorted(cities)[:3]:
        for ahead in (1, 7, 30):
            target = last + dt.timedelta(days=ahead)
            same_weekday = [
                v for c, d, v in local
                if c == city and 0 <= (last - d).days < 56 and d.weekday() == target.weekday()
            ]
            assert math.isclose(got[(city, target)], sum(same_weekday) / 8, rel_tol=1e-9, abs_tol=1e-9)


def test_recommendations_are_ranked_known_items(spark, sf001):
    tx = jobs.fact(spark, sf001)
    recs = item_recommendations(tx, k=3)
    per_customer = recs.groupBy("customer_name").agg(F.collect_list("rank").alias("ranks")).collect()
    assert per_customer and all(sorted(r.ranks) == list(range(1, len(r.ranks) + 1)) for r in per_customer)
    known = {r.item for r in tx.select(F.explode(F.split("product", ", ")).alias("item")).distinct().collect()}
    assert {r.item for r in recs.select("item").distinct().collect()} <= known
    # The baskets are split once, before the items are numbered.
    assert "split(" not in recs._jdf.queryExecution().optimizedPlan().toString()
