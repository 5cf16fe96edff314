"""Item revenue estimated from basket costs, with made-up prices that it has to find."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa

from tillsight.operators.item_revenue import _shares, item_revenue

SCHEMA = "product string, total_cost decimal(12,2), transaction_ts timestamp_ntz, item string"
PRICES = {"Tea": 3.0, "Beans, Black": 7.5, "Oil": 12.0, "Salt": 1.0, "Rice": 5.0}


def _sales(spark, rows):
    """Fact rows with one extra column that clashes with a result's name."""
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def _known(spark):
    return spark.createDataFrame([(name,) for name in PRICES], "item string")


def test_planted_prices_are_found_and_costs_shared_by_them(spark):
    draw = random.Random(5)
    early, late = dt.datetime(2023, 5, 1), dt.datetime(2024, 2, 1)
    rows = []
    for k in range(3000):
        basket = draw.choices(list(PRICES), k=draw.randint(1, 6))
        cost = round(sum(PRICES[i] for i in basket) * draw.uniform(0.9, 1.1), 2)
        rows.append((", ".join(basket), 9999.99 if k % 500 == 0 else cost, early))
    # Later rows cost ten times as much, which no price may show.
    rows += [("Tea, Tea, Oil", 180.0, late), ("Soap, Oil", 50.0, late), ("", 9.0, late), (None, 9.0, late)] * 50
    rows = [(p, Decimal(str(c)), t) for p, c, t in rows]
    found = {r["item"]: r for r in item_revenue(_sales(spark, rows), _known(spark), "2024-01-01").collect()}
    assert set(found) == {*PRICES, "Soap"}
    for item, price in PRICES.items():
        assert math.isclose(found[item].unit_price, price, rel_tol=0.1), item

    units, revenue = Counter(), defaultdict(float)
    for product, cost, _time in rows:
        if product:
            basket = [i.replace("Beans; ", "Beans, ") for i in product.replace("Beans, ", "Beans; ").split(", ")]
            worth = sum(found[i].unit_price for i in basket)
            for i in basket:
                units[i] += 1
                revenue[i] += float(cost) * found[i].unit_price / worth
    assert {i: r.units for i, r in found.items()} == units
    assert all(math.isclose(found[i].revenue, revenue[i], rel_tol=1e-9) for i in found)
    assert math.isclose(sum(r.revenue for r in found.values()), float(sum(c for p, c, _ in rows if p)), rel_tol=1e-9)


def test_tables_without_earlier_or_any_rows(spark):
    assert item_revenue(_sales(spark, []), _known(spark), "2024-01-01").count() == 0
    late = [("Tea, Oil", Decimal("8.00"), dt.datetime(2024, 3, 1)), ("Tea", None, dt.datetime(2024, 3, 1))]
    found = {r["item"]: tuple(r)[1:] for r in item_revenue(_sales(spark, late), _known(spark), "2024-01-01").collect()}
    assert found == {"Tea": (2, 1.0, 4.0), "Oil": (1, 1.0, 4.0)}
    free = [("Tea, Oil", Decimal("0.00"), dt.datetime(2023, 3, 1))]
    found = item_revenue(_sales(spark, free), _known(spark), "2024-01-01").collect()
    assert all(r.unit_price > 0 and r.revenue == 0 for r in found) and len(found) == 2


def test_a_batch_of_baskets_is_summed_up_by_item():
    batch = pa.RecordBatch.from_pydict({"cost": [8.0, 3.0], "items": [["Tea", "Oil", "Tea"], ["Tea", "Soap"]]})
    found = _shares(batch, {"Tea": 1.0, "Oil": 2.0}, mean=0.5).to_pylist()
    assert {r["item"]: (r["units"], r["revenue"]) for r in found} == {"Tea": (3, 6.0), "Oil": (1, 4.0), "Soap": (1, 1.0)}
    assert len(found) == 3
