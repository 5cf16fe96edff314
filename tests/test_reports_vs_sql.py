"""Every job with a SQL statement of its result matches DuckDB at sf0.01."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_matches_sql
from tillsight.operators import breakdowns, quality, reports, summaries, trends, baskets
from tillsight.plans import jobs

CASES = [
    ("daily_city_metrics", summaries.DAILY_CITY_METRICS_SQL, False),
    ("customer_segment_metrics", summaries.CUSTOMER_SEGMENT_METRICS_SQL, False),
    ("payment_behavior", summaries.PAYMENT_BEHAVIOR_SQL, False),
    ("promo_effectiveness", summaries.PROMO_EFFECTIVENESS_SQL, False),
    ("promoted_only", summaries.PROMOTED_ONLY_SQL, False),
    ("top_customers", reports.TOP_CUSTOMERS_SQL, True),
    ("promo_response", reports.PROMO_RESPONSE_SQL, True),
    ("promo_classify", reports.PROMO_CLASSIFY_SQL, False),
    ("promo_buckets", reports.PROMO_BUCKETS_SQL, True),
    ("loyalty_score", reports.LOYALTY_SCORE_SQL, True),
    ("city_metrics", reports.CITY_METRICS_SQL, True),
    ("yoy_city", reports.YOY_CITY_SQL, True),
    ("payment_metrics", reports.PAYMENT_METRICS_SQL, False),
    ("yoy_payment", reports.YOY_PAYMENT_SQL, True),
    ("avg_tx_by_payment", reports.AVG_TX_BY_PAYMENT_SQL, True),
    ("city_options", reports.CITY_OPTIONS_SQL, True),
    ("payment_options", reports.PAYMENT_OPTIONS_SQL, True),
    ("city_trend", reports.CITY_TREND_SQL, True),
    ("payment_trend", reports.PAYMENT_TREND_SQL, True),
    ("monthly_sales_trend", trends.MONTHLY_SALES_TREND_SQL, False),
    ("yoy_growth_city", trends.YOY_GROWTH_CITY_SQL, False),
    ("rolling_7day_city_revenue", trends.ROLLING_7DAY_CITY_REVENUE_SQL, False),
    ("revenue_anomaly_days", trends.REVENUE_ANOMALY_DAYS_SQL, False),
    ("cohort_retention", trends.COHORT_RETENTION_SQL, False),
    ("top_customers_by_year", trends.TOP_CUSTOMERS_BY_YEAR_SQL, False),
    ("season_category_sales", breakdowns.SEASON_CATEGORY_SALES_SQL, False),
    ("store_type_season_metrics", breakdowns.STORE_TYPE_SEASON_METRICS_SQL, False),
    ("promo_lift", breakdowns.PROMO_LIFT_SQL, False),
    ("basket_size_histogram", breakdowns.BASKET_SIZE_HISTOGRAM_SQL, False),
    ("payment_share_by_city", breakdowns.PAYMENT_SHARE_BY_CITY_SQL, False),
    ("customer_rfm", breakdowns.CUSTOMER_RFM_SQL, False),
    ("dedupe_fact_rows", quality.DEDUPE_FACT_ROWS_SQL, False),
    ("duplicate_load_audit", quality.DUPLICATE_LOAD_AUDIT_SQL, False),
    ("fact_column_profile", quality.FACT_COLUMN_PROFILE_SQL, False),
    ("label_variants", quality.LABEL_VARIANTS_SQL, False),
    ("item_count_mismatch", quality.ITEM_COUNT_MISMATCH_SQL, False),
    ("top_products", baskets.TOP_PRODUCTS_SQL, True),
    ("product_pairs", baskets.PRODUCT_PAIRS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, sql, ordered=ordered)


ON_ODD_ROWS = {
    "top_customers", "loyalty_score", "city_metrics", "promo_response", "label_variants", "fact_column_profile",
    "duplicate_load_audit", "product_pairs", "revenue_anomaly_days",
}


@pytest.mark.parametrize("name,sql,ordered", [c for c in CASES if c[0] in ON_ODD_ROWS])
def test_job_matches_sql_on_odd_rows(spark, odd, name, sql, ordered):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, sql, ordered=ordered)


def test_steady_revenue_is_no_anomaly(spark):
    days = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=k), c) for k in range(60) for c in ("Aville", "Bville")]
    rows = [(d, c, 0.1 if c == "Aville" or d.day != 20 else 0.11) for d, c in days for _ in range(7)]
    tx = spark.createDataFrame(rows, "ts timestamp, city string, cost double")
    tx = tx.select(tx.ts.cast("timestamp_ntz").alias("transaction_ts"), "city", tx.cost.cast("decimal(12, 2)").alias("total_cost"))
    found = trends.revenue_anomaly_days(tx).collect()
    assert [(r.city, r.metric_date, r.revenue) for r in found] == [("Bville", dt.date(2024, 2, 20), 0.77)]
