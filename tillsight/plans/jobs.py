"""Runnable jobs: one function per job, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``:
``pos_transactions`` (the fact table), ``pos_landing_files`` (CSV drops
waiting to be loaded) and ``report_snapshots`` (saved dashboard reports).
Each job reads what it needs, runs the operators and returns a lazy
DataFrame. Jobs that save tables write them to the session catalog
(``raw`` and ``summary`` databases) under the warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators import (
    approximate,
    baskets,
    breakdowns,
    demand,
    item_revenue as revenue,
    items,
    labels,
    landing,
    quality,
    reports,
    sequences,
    trends,
)
from tillsight.operators import summaries as summ
from tillsight.plans import catalog, dashboard, load, refresh
from tillsight.schema import FACT_TABLE, SUMMARY_DATABASE
from tillsight.sources.fact import fact_path, read_fact
from tillsight.sources.landing import csv_scan as scan_landing
from tillsight.sources.landing import read_landing_table

# Reporting date of the date-relative reports for the shipped data: the first
# day after its sales period. Pass another ``as_of`` to report on other dates.
REPORT_DATE = "2024-06-01"
# Picker selections of the trend panels.
DEFAULT_CITY = "Port Halden"
DEFAULT_PAYMENT_METHOD = "Cash"


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fact(spark, fact_path(data_dir))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, fact_path(data_dir, "pos_landing_files"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(fact_path(data_dir, "report_snapshots"))


# Landing files ---------------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line as raw text columns matched by header name."""
    return scan_landing(landing_files(spark, data_dir))


def validate_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and first failing rule for every landing line and bad header."""
    return landing.validate_landing_rows(landing_files(spark, data_dir))


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat product text of every landing line."""
    return landing.normalize_products(landing_files(spark, data_dir))


def parse_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid landing line as a typed fact row."""
    return landing.parse_transaction_rows(landing_files(spark, data_dir))


def late_landing_rows(spark: SparkSession, data_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Landing lines sold more than ``max_lag_days`` before their file arrived."""
    return landing.late_landing_rows(landing_files(spark, data_dir), max_lag_days)


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: arrival, lines, load verdict and sales time range."""
    return landing.landing_file_report(landing_files(spark, data_dir))


def duplicate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose text repeats an earlier file exactly."""
    return landing.duplicate_landing_files(landing_files(spark, data_dir))


def load_transactions_csv(spark: SparkSession, data_dir: str, fact_table: str = FACT_TABLE) -> DataFrame:
    """Load every landing file into the fact table, each file all or nothing."""
    return load.load_transactions(landing_files(spark, data_dir), fact_table)


# Daily summaries -------------------------------------------------------------


def _saved_summary(spark: SparkSession, data_dir: str, name: str, database: str) -> DataFrame:
    build, keys = summ.SUMMARIES[name]
    return catalog.summary_replace(build(fact(spark, data_dir)), f"{database}.{name}", keys, data_dir)


def daily_city_metrics(spark: SparkSession, data_dir: str, database: str = SUMMARY_DATABASE) -> DataFrame:
    """Rebuild and return the daily city summary table."""
    return _saved_summary(spark, data_dir, "daily_city_metrics", database)


def customer_segment_metrics(spark: SparkSession, data_dir: str, database: str = SUMMARY_DATABASE) -> DataFrame:
    """Rebuild and return the daily customer segment summary table."""
    return _saved_summary(spark, data_dir, "customer_segment_metrics", database)


def payment_behavior(spark: SparkSession, data_dir: str, database: str = SUMMARY_DATABASE) -> DataFrame:
    """Rebuild and return the daily payment method summary table."""
    return _saved_summary(spark, data_dir, "payment_behavior", database)


def promo_effectiveness(spark: SparkSession, data_dir: str, database: str = SUMMARY_DATABASE) -> DataFrame:
    """Rebuild and return the daily promotion summary table."""
    return _saved_summary(spark, data_dir, "promo_effectiveness", database)


def refresh_summaries(spark: SparkSession, data_dir: str, database: str = SUMMARY_DATABASE) -> DataFrame:
    """Rebuild all four summary tables and report what each holds."""
    return refresh.refresh_summaries(fact(spark, data_dir), database, data_dir)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each summary against the fact table in count and revenue."""
    return refresh.summary_reconciliation(fact(spark, data_dir))


def promoted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that carry a promotion."""
    return summ.promoted_only(fact(spark, data_dir))


# Dashboard reports -----------------------------------------------------------


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(fact(spark, data_dir))


def promo_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_response(fact(spark, data_dir))


def promo_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_classify(reports.promo_response(fact(spark, data_dir)))


def promo_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_buckets(promo_classify(spark, data_dir))


def loyalty_score(spark: SparkSession, data_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    return reports.loyalty_score(fact(spark, data_dir), as_of=as_of)


def city_metrics(spark: SparkSession, data_dir: str, database: str = SUMMARY_DATABASE) -> DataFrame:
    """City totals from the daily city summary: the one saved for ``data_dir``, else computed."""
    daily = catalog.saved_summary(spark, f"{database}.daily_city_metrics", data_dir)
    return reports.city_metrics(daily or summ.daily_city_metrics(fact(spark, data_dir)))


def yoy_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_city(fact(spark, data_dir))


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_metrics(fact(spark, data_dir))


def yoy_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_payment(fact(spark, data_dir))


def avg_tx_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_tx_by_payment(fact(spark, data_dir))


def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_options(yoy_city(spark, data_dir))


def payment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_options(yoy_payment(spark, data_dir))


def city_trend(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return reports.city_trend(yoy_city(spark, data_dir), city)


def payment_trend(spark: SparkSession, data_dir: str, method: str = DEFAULT_PAYMENT_METHOD) -> DataFrame:
    return reports.payment_trend(yoy_payment(spark, data_dir), method)


REPORT_SCHEMAS = {
    "top_customers": "customer_name string, city string, total_value double, transaction_count bigint, last_transaction_ts timestamp_ntz",
    "promo_response": "customer_name string, promo_transactions bigint, total_transactions bigint, promo_response_rate double",
    "loyalty_score": "customer_name string, total_transactions bigint, last_transaction_ts timestamp_ntz, days_since_last_purchase bigint, loyalty_score double",
    "city_metrics": "city string, transaction_count bigint, total_revenue double, avg_transaction_value double",
    "yoy_city": "city string, year bigint, transaction_count bigint, total_revenue double",
    "payment_metrics": "payment_method string, transaction_count bigint, total_value double, avg_cart_size double",
    "yoy_payment": "year bigint, payment_method string, transaction_count bigint, total_value double",
    "avg_tx_by_payment": "payment_method string, avg_transaction_value double",
}


def snapshot_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment metrics, or its saved snapshot when the fact table cannot be read."""
    return _panel(spark, data_dir, "payment_metrics", lambda: payment_metrics(spark, data_dir))[0]


def _panel(spark, data_dir, name, build):
    return dashboard.with_fallback(
        spark, build, lambda: snapshots(spark, data_dir), name, StructType.fromDDL(REPORT_SCHEMAS[name])
    )


def customer_analysis_tab(spark: SparkSession, data_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Customer tab panels (top customers, promotion response and bands, loyalty)."""
    response = _panel(spark, data_dir, "promo_response", lambda: promo_response(spark, data_dir))
    classified = reports.promo_classify(response[0])
    panels = {
        "top_customers": _panel(spark, data_dir, "top_customers", lambda: top_customers(spark, data_dir)),
        "promo_response": response,
        "promo_classify": (classified, response[1]),
        "promo_buckets": (reports.promo_buckets(classified), response[1]),
        "loyalty_score": _panel(spark, data_dir, "loyalty_score", lambda: loyalty_score(spark, data_dir, as_of)),
    }
    return dashboard.panel_rows(panels)


def city_metrics_tab(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """City tab panels (city totals, yearly series, picker, one city's trend)."""
    yoy = _panel(spark, data_dir, "yoy_city", lambda: yoy_city(spark, data_dir))
    panels = {
        "city_metrics": _panel(spark, data_dir, "city_metrics", lambda: city_metrics(spark, data_dir)),
        "yoy_city": yoy,
        "city_options": (reports.city_options(yoy[0]), yoy[1]),
        "city_trend": (reports.city_trend(yoy[0], city), yoy[1]),
    }
    return dashboard.panel_rows(panels)


def payment_behavior_tab(spark: SparkSession, data_dir: str, method: str = DEFAULT_PAYMENT_METHOD) -> DataFrame:
    """Payment tab panels (totals, yearly series, picker, one method's trend, mean value)."""
    yoy = _panel(spark, data_dir, "yoy_payment", lambda: yoy_payment(spark, data_dir))
    panels = {
        "payment_metrics": _panel(spark, data_dir, "payment_metrics", lambda: payment_metrics(spark, data_dir)),
        "yoy_payment": yoy,
        "payment_options": (reports.payment_options(yoy[0]), yoy[1]),
        "payment_trend": (reports.payment_trend(yoy[0], method), yoy[1]),
        "avg_tx_by_payment": _panel(spark, data_dir, "avg_tx_by_payment", lambda: avg_tx_by_payment(spark, data_dir)),
    }
    return dashboard.panel_rows(panels)


def export_report_snapshots(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save every dashboard report as a CSV snapshot and list what was written.

    ``folder`` defaults to ``report_snapshots`` under the warehouse.
    """
    if folder is None:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/report_snapshots"
    built = {
        "top_customers": top_customers(spark, data_dir),
        "promo_response": promo_response(spark, data_dir),
        "loyalty_score": loyalty_score(spark, data_dir),
        "city_metrics": city_metrics(spark, data_dir),
        "yoy_city": yoy_city(spark, data_dir),
        "payment_metrics": payment_metrics(spark, data_dir),
        "yoy_payment": yoy_payment(spark, data_dir),
        "avg_tx_by_payment": avg_tx_by_payment(spark, data_dir),
    }
    return dashboard.export_report_snapshots(built, folder)


ADHOC_EXAMPLE_SQL = """
SELECT city, store_type, count(*) AS transactions, CAST(sum(total_cost) AS DOUBLE) AS revenue
FROM pos_transactions GROUP BY city, store_type ORDER BY revenue DESC
"""


def adhoc_sql_query(spark: SparkSession, data_dir: str, sql: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """Run SQL text over the fact table (view ``pos_transactions``) and the summaries.

    The summary tables are read from the ``summary`` database when saved.
    """
    catalog.register_view(fact(spark, data_dir), "pos_transactions")
    return catalog.table_query(spark, sql)


# Trends and breakdowns -------------------------------------------------------


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales_trend(fact(spark, data_dir))


def yoy_growth_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_growth_city(fact(spark, data_dir))


def rolling_7day_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_7day_city_revenue(fact(spark, data_dir))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_anomaly_days(fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention(fact(spark, data_dir))


def top_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_customers_by_year(fact(spark, data_dir))


def season_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.season_category_sales(fact(spark, data_dir))


def store_type_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.store_type_season_metrics(fact(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.promo_lift(fact(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.basket_size_histogram(fact(spark, data_dir))


def payment_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.payment_share_by_city(fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    return breakdowns.customer_rfm(fact(spark, data_dir), as_of)


# Data quality ----------------------------------------------------------------


def dedupe_fact_rows(spark: SparkSession, data_dir: str, table: str = "raw.pos_transactions_dedup") -> DataFrame:
    """Write the fact table without exact repeat rows and return it."""
    deduped = quality.dedupe_fact_rows(fact(spark, data_dir))
    return catalog.summary_replace(deduped, table, ["transaction_id"])


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_load_audit(fact(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_column_profile(fact(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_variants(fact(spark, data_dir))


def standardize_labels(spark: SparkSession, data_dir: str, table: str = "raw.pos_transactions_clean") -> DataFrame:
    """Write the fact table with standard label spellings to ``table`` and return it."""
    return catalog.summary_replace(labels.standardize_labels(fact(spark, data_dir)), table, ["transaction_id"])


def item_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.item_count_mismatch(fact(spark, data_dir))


# Baskets and sketches --------------------------------------------------------


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.top_products(fact(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pairs(fact(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.005) -> DataFrame:
    return baskets.frequent_itemsets(fact(spark, data_dir), min_support)


def approx_distinct_customers_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_city_day(fact(spark, data_dir))


def approx_distinct_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_year(fact(spark, data_dir))


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_basket_value_quantiles(fact(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_items(fact(spark, data_dir))


def sample_transactions_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.sample_transactions_by_city(fact(spark, data_dir))


def _known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.known_items(spark.read.parquet(fact_path(data_dir, "member_purchases")))


def basket_lines(spark: SparkSession, data_dir: str, table: str = "raw.basket_lines") -> DataFrame:
    """Write the item-level sales to ``table`` and return them: one row per item bought."""
    lines = items.basket_lines(fact(spark, data_dir), _known_items(spark, data_dir))
    return catalog.summary_replace(lines, table, ["transaction_id", "line_no"])


def item_seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's monthly baskets, split into trend, season and rest."""
    return items.seasonal_trends(items.monthly_baskets(fact(spark, data_dir), _known_items(spark, data_dir)))


def item_revenue(spark: SparkSession, data_dir: str, learn_before: str = "2024-01-01") -> DataFrame:
    """What each item sold and is estimated to have brought in, the best seller first.

    Prices are learned from rows dated before ``learn_before``.
    """
    found = revenue.item_revenue(fact(spark, data_dir), _known_items(spark, data_dir), learn_before)
    return found.orderBy(F.desc("revenue"), "item")


# Models ----------------------------------------------------------------------


def _model_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one trained model under ``<warehouse>/models/<name>/``."""
    from tillsight.session import unique_suffix

    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/models/{name}/v_{unique_suffix()}"


def customer_segments_kmeans(spark: SparkSession, data_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Four k-means customer segments over standardized RFM features."""
    from tillsight.operators.segmentation import customer_features, kmeans_segments

    return kmeans_segments(customer_features(fact(spark, data_dir), as_of), k=4)


def promo_uptake_model(spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01") -> DataFrame:
    """Train and save the promotion uptake model; score rows from ``cutoff`` on."""
    from tillsight.operators.promo_model import promo_uptake

    return promo_uptake(fact(spark, data_dir), _model_folder(spark, "promo_uptake"), cutoff)


def customer_churn_model(spark: SparkSession, data_dir: str, horizon_days: int = 90) -> DataFrame:
    """Churn probability per customer for the next ``horizon_days``; the model is saved."""
    from tillsight.operators.churn import churn_model

    model, _auc, scored = churn_model(fact(spark, data_dir), horizon_days)
    model.write().save(_model_folder(spark, "churn"))
    return scored


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Each city's daily revenue forecast for the next ``horizon_days`` days."""
    from tillsight.operators.forecasting import daily_revenue_forecast as forecast

    return forecast(fact(spark, data_dir), horizon_days)


def item_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: tuple[str, ...] = ("2024-04-29", "2024-05-27")
) -> DataFrame:
    """Baskets expected to contain each item in the four weeks from each Monday in ``as_of``."""
    return demand.item_demand_forecast(fact(spark, data_dir), [dt.date.fromisoformat(day) for day in as_of])


def purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """What many loyalty-card members buy together and after one another."""
    return sequences.frequent_sequences(spark.read.parquet(fact_path(data_dir, "member_purchases")), min_support)


def item_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` items per customer from ALS over basket counts."""
    from tillsight.operators.recommend import item_recommendations as recommend

    return recommend(fact(spark, data_dir), k)
