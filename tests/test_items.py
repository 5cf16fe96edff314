"""Items cut from basket texts, and their seasons, against plain restatements."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tillsight.operators import items
from tillsight.plans import jobs
from tillsight.schema import FACT_SCHEMA


def _best(product, known):
    """Try every way to cut a product."""
    pieces, ways = product.split(", "), []
    for cuts in itertools.product((False, True), repeat=len(pieces) - 1):
        groups = [[pieces[0]]]
        for cut, piece in zip(cuts, pieces[1:], strict=True):
            groups.append([piece]) if cut else groups[-1].append(piece)
        names = [", ".join(g) for g in groups]
        if all(len(g) == 1 or n in known for g, n in zip(groups, names, strict=True)):
            ways.append((sum(n not in known for n in names), len(names), [-len(g) for g in groups], names))
    return [(name, name in known) for name in min(ways)[3]] if product else []


@pytest.mark.parametrize("block", [1_000_000, 4])
def test_baskets_are_cut_the_best_way(spark, monkeypatch, block):
    monkeypatch.setattr(items, "BLOCK_NAMES", block)
    known = {"a", "b", "a, b", "b, c", "c, a, b", "d, a", "", "e"}
    draw = random.Random(7)
    products = ["", None, ", ", "a, ", *(", ".join(draw.choices("abcde", k=draw.randint(1, 8))) for _ in range(200))]
    rows = spark.createDataFrame(list(enumerate(products)), "i int, product string").withColumn("item", F.lit(1))
    names = spark.createDataFrame([(n,) for n in sorted(known)], "item string")
    got = {r.i: [tuple(line) for line in r.basket] for r in items.with_items(rows, names).collect()}
    assert got == {i: _best(product or "", known) for i, product in enumerate(products)}


def test_lines_give_back_their_products(spark, sf001):
    tx = jobs.fact(spark, sf001)
    known = items.known_items(spark.read.parquet(f"{sf001}/member_purchases.parquet"))
    lines = items.basket_lines(tx.dropDuplicates(["transaction_id"]), known)
    back = lines.groupBy("transaction_id").agg(F.array_sort(F.collect_list(F.struct("line_no", "item"))).alias("l"))
    back = back.select("transaction_id", F.array_join("l.item", ", ").alias("back"))
    joined = tx.dropDuplicates(["transaction_id"]).join(back, "transaction_id", "left")
    assert joined.where("product <> coalesce(back, '')").count() == 0
    assert lines.where("known and item like '%, %'").count() > 0


def test_a_planted_season_is_found(spark):
    """Made-up sales with a straight trend, a yearly pattern and one odd month."""
    pattern = [5, -5, 0, 0, 10, -10, 3, -3, 0, 0, 20, -20]
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(53)]
    flat = [100 + 2 * k + (7 if k == 20 else 0) for k in range(53)]
    rows = [("flat", m, b) for m, b in zip(months, flat, strict=True)]
    rows += [("seasonal", m, b + pattern[m.month - 1]) for m, b in zip(months, flat, strict=True)]
    rows += [("short", m, 4) for m in months[:14]]
    found = items.seasonal_trends(spark.createDataFrame(rows, "item string, month date, baskets long")).collect()
    by = {(r["item"], r.month): r for r in found}
    assert len(found) == len(rows)
    for k, month in enumerate(months):
        plain, seasonal = by["flat", month], by["seasonal", month]
        assert (plain.trend is None) == (k < 6 or k > 46)
        assert math.isclose(seasonal.season - plain.season, pattern[month.month - 1], abs_tol=1e-8)
        if plain.trend is not None:
            window = flat[k - 5 : k + 6]
            assert math.isclose(plain.trend, (sum(window) + (flat[k - 6] + flat[k + 6]) / 2) / 12, abs_tol=1e-8)
            assert math.isclose(seasonal.trend, plain.trend, abs_tol=1e-8)
            assert math.isclose(seasonal.rest, plain.rest, abs_tol=1e-8)
            assert math.isclose(plain.rest + plain.season + plain.trend, flat[k], abs_tol=1e-8)
    assert all(r.season is None and r.rest is None for r in found if r["item"] == "short")


def test_rows_are_dealt_out_anew_and_cut_once(spark):
    known = spark.createDataFrame([("a, b",)], "item string")
    rows = spark.createDataFrame([("a, b, c",)], "product string")
    plan = items.with_items(rows, known)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "RebalancePartitions" in plan and "spans" not in plan
    monthly = items.monthly_baskets(spark.createDataFrame([], FACT_SCHEMA), known)
    assert "MapInArrow" not in monthly._jdf.queryExecution().optimizedPlan().toString()
