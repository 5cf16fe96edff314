"""The demand forecast by its laws, purchase sequences against a level-wise search."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tillsight.operators import sequences
from tillsight.operators.demand import forecast_demand, item_demand_forecast, weekly_demand
from tillsight.plans import jobs


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf001):
    tx = jobs.fact(spark, sf001)
    day, later = dt.date(2024, 4, 29), dt.date(2024, 5, 27)
    rows = item_demand_forecast(tx, [day, later]).collect()
    assert len({(r.as_of, r["item"], r.week_start) for r in rows}) == len(rows)
    assert all(r.forecast_baskets >= 0 and (r.actual_baskets is None) == (r.as_of == later) for r in rows)
    baskets = {
        (r["item"], r.week): r.baskets
        for r in weekly_demand(tx).collect()
    }
    items = {item for item, week in baskets if week < day}
    tested = [r for r in rows if r.as_of == day]
    assert {(r["item"], (r.week_start - day).days) for r in tested} == set(itertools.product(items, (0, 7, 14, 21)))
    assert all(r.actual_baskets == baskets.get((r["item"], r.week_start), 0) for r in tested)
    error = sum((r.forecast_baskets - r.actual_baskets) ** 2 for r in tested)
    last = sum((baskets.get((r["item"], day - dt.timedelta(7)), 0) - r.actual_baskets) ** 2 for r in tested)
    assert error <= 0.75 * last
    past = forecast_demand(weekly_demand(tx.where(F.col("transaction_ts") < F.lit(day))), [day])
    assert {(r["item"], r.week_start): pytest.approx(r.forecast_baskets) for r in tested} == {
        (r["item"], r.week_start): r.forecast_baskets for r in past.collect()
    }


def test_a_yearly_season_is_forecast(spark):
    """Made-up demand: one item sells four times as much from May to July."""
    monday = dt.date(2024, 4, 29)
    weeks = [monday - dt.timedelta(7 * k) for k in range(1, 200)]
    rows = [("a", w, 400 if w.month in (5, 6, 7) else 100) for w in weeks] + [("b", w, 100) for w in weeks]
    found = forecast_demand(spark.createDataFrame(rows, "item string, week date, baskets long"), [monday]).collect()
    assert len(found) == 8
    assert all((r.forecast_baskets > 250) if r["item"] == "a" else (80 < r.forecast_baskets < 130) for r in found)


def _has(baskets, pattern):
    rest = iter(baskets)
    return all(any(set(wanted) <= basket for basket in rest) for wanted in pattern)


def _by_levels(members, least):
    """All frequent sequences, each grown by one item from a frequent one."""
    def count(pattern):
        return sum(_has(baskets, pattern) for baskets in members)

    items = sorted({i for baskets in members for b in baskets for i in b})
    level = {((i,),): n for i in items if (n := count(((i,),))) >= least}
    singles, found = [p[0][0] for p in level], {}
    while level:
        found |= level
        grown = {(*p, (i,)) for p in level for i in singles}
        grown |= {(*p[:-1], (*p[-1], i)) for p in level for i in singles if i > p[-1][-1]}
        level = {p: n for p in grown if (n := count(p)) >= least}
    return found


@pytest.mark.parametrize("busiest", [0, 3])
def test_sequences_equal_a_search_by_levels(spark, sf0001, monkeypatch, busiest):
    purchases = spark.read.parquet(f"{sf0001}/member_purchases.parquet")
    odd = spark.createDataFrame(
        [(-1, -1, dt.datetime(2021, 1, 1), ["x", None, "x"]), (-2, -2, dt.datetime(2021, 1, 1), None)], purchases.schema
    )
    purchases = purchases.unionByName(odd)
    by_member = {}
    for r in sorted(purchases.collect(), key=lambda r: (r.purchase_ts, r.purchase_id)):
        by_member.setdefault(r.member_id, []).append({i for i in r["items"] or [] if i is not None})
    least = -(-len(by_member) * 15 // 100)
    longest = sorted(map(len, by_member.values()))[-1 - busiest]
    monkeypatch.setattr(sequences, "LONGEST", longest)  # members with more purchases are searched in stretches
    want = _by_levels(list(by_member.values()), least)
    got = sequences.frequent_sequences(purchases, 0.15).collect()
    assert {tuple(map(tuple, r.sequence)): r.members for r in got} == want and len(got) == len(want)
    assert all(r.support == r.members / len(by_member) for r in got)
    assert (0 < sum(len(b) > longest for b in by_member.values()) < least) == (busiest > 0)


def test_sequences_are_searched_in_many_small_tasks(spark, sf0001, monkeypatch):
    parts = []

    class Watched(sequences.PrefixSpan):
        def findFrequentSequentialPatterns(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            return super().findFrequentSequentialPatterns(dataset)

    monkeypatch.setattr(sequences, "PrefixSpan", Watched)
    purchases = spark.read.parquet(f"{sf0001}/member_purchases.parquet")
    whole = sequences.frequent_sequences(purchases, 0.3).collect()
    monkeypatch.setattr(sequences, "TASK_ITEMS", 50)  # fewer than follow most beginnings
    assert whole and sorted(sequences.frequent_sequences(purchases, 0.3).collect()) == sorted(whole)
    assert min(parts) >= 200
