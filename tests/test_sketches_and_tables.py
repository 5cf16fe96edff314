"""Sketch error bounds, sampling, item sets, table safety and plan shape."""

from __future__ import annotations

import csv
import dataclasses
import itertools
import math
import json
import tempfile
import threading
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tillsight.operators import baskets, reports, summaries
from tillsight.plans import catalog, dashboard, jobs
from tillsight.session import unique_suffix


@pytest.fixture(scope="module")
def tx(spark, sf001):
    return jobs.fact(spark, sf001).cache()


def test_frequent_itemsets_match_brute_force(tx):
    rows = [set(r.product.split(", ")) if r.product else set() for r in tx.select("product").collect()]
    n = len(rows)
    need = 0.005 * n
    singles = Counter(i for s in rows for i in s)
    frequent = {frozenset([i]): c for i, c in singles.items() if c >= need}
    level = [s for s in frequent]
    while level:
        cands = {a | b for a, b in itertools.combinations(level, 2) if len(a | b) == len(a) + 1}
        counted = {c: sum(1 for s in rows if c <= s) for c in cands}
        level = [c for c, v in counted.items() if v >= need]
        frequent.update({c: counted[c] for c in level})
    got = {frozenset(r["items"]): r.baskets for r in baskets.frequent_itemsets(tx).collect()}
    assert got == frequent


def test_item_sets_of_any_size_come_from_rows_counted_together(spark):
    products = ["d, c, b, a", "a, b, c", "a, b, a, e", "", None, "f"] * 50
    rows = spark.createDataFrame([(p,) for p in products], "product string")
    got = {tuple(r["items"]): (r.set_size, r.baskets) for r in baskets.frequent_itemsets(rows, 1 / 6).collect()}
    held = [sorted(set(p.split(", "))) if p else [] for p in products]
    every = Counter(s for b in held for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))
    assert got == {s: (len(s), count) for s, count in every.items()} and ("a", "b", "c", "d") in got
    later = spark.createDataFrame([([], b, 1) for b in held], "items array<string>, later array<string>, baskets long")
    assert sorted((r.later, r.baskets) for r in baskets._counted(later).collect()) == [
        (["a", "b", "c"], 50), (["a", "b", "c", "d"], 50), (["a", "b", "e"], 50)
    ]


def test_replace_keeps_old_table_when_rebuild_fails(spark, tx):
    table = f"replace_{unique_suffix()}.daily_city_metrics"
    catalog.summary_replace(summaries.daily_city_metrics(tx), table, ["metric_date", "city"])
    before = spark.table(table).count()
    broken = tx.select(F.raise_error(F.lit("rebuild failed")).alias("metric_date"), "city")
    with pytest.raises(Exception):
        catalog.summary_replace(broken, table, ["metric_date", "city"])
    assert spark.table(table).count() == before
    # A second refresh on the same input gives the same rows.
    again = catalog.summary_replace(summaries.daily_city_metrics(tx), table, ["metric_date", "city"])
    assert again.count() == before


def test_readers_find_a_table_at_any_time(spark, tx):
    table = f"replace_{unique_suffix()}.daily_city_metrics"
    daily = summaries.daily_city_metrics(tx).cache()
    sizes = {daily.count(), daily.where("total_transactions > 1").count()}
    catalog.summary_replace(daily, table, ["metric_date"], "a")
    stop, seen, errors = threading.Event(), [], []

    def read():
        while not stop.is_set():
            try:
                seen.append(spark.read.table(table).count())
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for k in range(6):
        rows = daily if k % 2 else daily.where("total_transactions > 1")
        catalog.summary_replace(rows, table, ["metric_date"], "ab"[k % 3 == 0])
    stop.set()
    reader.join()
    assert not errors and len(seen) > 5 and set(seen) <= sizes
    assert catalog.saved_summary(spark, table, "a").count() == daily.count()
    assert catalog.saved_summary(spark, table, "b") is None


def test_sql_reads_saved_summaries(spark, sf001):
    database = f"adhoc_{unique_suffix()}"
    jobs.daily_city_metrics(spark, sf001, database)
    sql = f"""
        SELECT (SELECT sum(total_transactions) FROM {database}.daily_city_metrics) AS summary,
               (SELECT count(*) FROM pos_transactions) AS fact"""
    (row,) = jobs.adhoc_sql_query(spark, sf001, sql).collect()
    assert row.summary == row.fact > 0


def test_table_create_keeps_existing_rows(spark, tx):
    table = f"create_{unique_suffix()}.pos_transactions"
    created = catalog.table_create(spark, table)
    assert created.count() == 0 and created.columns == tx.columns
    catalog.table_append(tx, table)
    catalog.table_append(tx, table)
    assert catalog.table_create(spark, table).count() == 2 * tx.count()


def test_snapshot_fallback_serves_what_there_is(spark, sf001):
    schema = StructType.fromDDL(jobs.REPORT_SCHEMAS["payment_metrics"])

    def missing():
        return spark.read.parquet(f"{sf001}/no_such_table.parquet")

    def report(build, snapshots):
        return dashboard.with_fallback(spark, build, snapshots, "payment_metrics", schema)

    rows, source = report(missing, lambda: jobs.snapshots(spark, sf001))
    assert source == "snapshot"
    assert rows.count() and all(r.payment_method and r.transaction_count > 0 for r in rows.collect())
    rows, source = report(lambda: jobs.payment_metrics(spark, sf001), missing)
    assert source == "live" and rows.count()
    rows, source = report(missing, missing)
    assert source == "empty" and rows.count() == 0 and rows.columns == schema.names
    with pytest.raises(AnalysisException):
        report(lambda: reports.payment_metrics(jobs.fact(spark, sf001).drop("total_items")), missing)


def test_tab_returns_the_rows_of_its_panels(spark, sf001):
    rows = jobs.payment_behavior_tab(spark, sf001).where("panel = 'payment_metrics'").collect()
    expected = [r.asDict() for r in jobs.payment_metrics(spark, sf001).collect()]
    assert sorted((json.loads(r.row) for r in rows), key=str) == sorted(expected, key=str)


def test_export_writes_labelled_snapshots(spark, sf001):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    out = {r.report_name: r.row_count for r in jobs.export_report_snapshots(spark, sf001, folder).collect()}
    assert out["payment_metrics"] == jobs.payment_metrics(spark, sf001).count()
    jobs.export_report_snapshots(spark, sf001, folder)  # replaces the first ones
    with open(f"{folder}/yoy_city.csv", newline="") as file:
        header, *lines = csv.reader(file)
    assert header == dashboard.DISPLAY_LABELS["yoy_city"]
    want = jobs.yoy_city(spark, sf001).collect()
    assert [(a, int(b), int(c), float(d)) for a, b, c, d in lines] == [tuple(r) for r in want]


def test_city_totals_read_the_summary_saved_for_their_data(spark, sf001):
    database = f"totals_{unique_suffix()}"
    want = jobs.city_metrics(spark, sf001, database).collect()
    assert not spark.catalog.databaseExists(database)
    jobs.daily_city_metrics(spark, sf001, database)
    files = spark.table(f"{database}.daily_city_metrics").inputFiles()
    saved = jobs.city_metrics(spark, sf001, database)
    assert set(saved.inputFiles()) == set(files) and saved.collect() == want
