"""Purchasing patterns over time: what many members buy together and after one another.

Patterns come from PrefixSpan over each member's purchases in order. A card that is lent to
anyone can hold a large share of all purchases, too many for one task. Such members are left
out at first; each pattern that needs them is then looked for in stretches of their purchases,
side by side, and the stretches are put together.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root

#: Purchases up to which a member is searched in one piece, and that one stretch has about.
LONGEST = 10_000
#: Tasks among which members are shared out, and then patterns by how they begin. With many tasks,
#: each holds the purchases that follow few beginnings.
PARTS = 200
#: Items bought after one beginning that a task may hold. Where there are more, they stay with their members.
TASK_ITEMS = 16_000_000

Pattern = list[list[str]]


def frequent_sequences(purchases: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of item sets that at least ``min_support`` of all members have, of any length.

    Takes purchase_id, member_id, purchase_ts and items. A member has a sequence if different
    purchases of theirs, in its order, contain its sets; others may lie between. Repeats
    within a purchase and null items don't count. Returns ``sequence``, each set sorted,
    ``members`` who have it and ``support``, their share.
    """
    checkpoint_root(purchases.sparkSession)
    members = purchases.agg(F.count_distinct("member_id")).first()[0]
    least = max(1, math.ceil(min_support * members - 1e-9))
    baskets = _frequent_items(purchases, least).checkpoint()
    busy = baskets.groupBy("member_id").count().where(F.col("count") > LONGEST).select("member_id").checkpoint()
    n_busy = busy.count()
    if n_busy >= least:  # then so many purchases are usual
        busy, n_busy = busy.limit(0), 0

    short = baskets.join(F.broadcast(busy), "member_id", "left_anti")
    in_order = F.array_sort(F.collect_list(F.struct("purchase_ts", "purchase_id", "items")))
    by_member = short.repartition(PARTS, "member_id").groupBy("member_id").agg(in_order.alias("s"))
    sequences = by_member.select(F.col("s.items").alias("sequence")).checkpoint()
    # Busy members can lift a pattern by their number at most.
    share = (max(1, least - n_busy) - 0.5) / max(1, sequences.count())
    span = PrefixSpan(minSupport=min(1.0, share), maxPatternLength=2**31 - 1, maxLocalProjDBSize=TASK_ITEMS)
    found = span.findFrequentSequentialPatterns(sequences)
    found = found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("sequence"), F.col("freq").alias("members"))
    if n_busy:
        found = found.checkpoint()
        patterns = [r.sequence for r in found.collect()]
        more = _members_with(baskets.join(F.broadcast(busy), "member_id", "left_semi"), patterns)
        found = found.join(more, "sequence", "left").select(
            "sequence", (F.col("members") + F.coalesce("more", F.lit(0))).alias("members")
        )
    return found.where(F.col("members") >= least).withColumn("support", F.col("members") / members)


def _frequent_items(purchases: DataFrame, least: int) -> DataFrame:
    """Purchases reduced to the items that at least ``least`` members have bought."""
    bought = purchases.select("member_id", F.explode(F.array_distinct("items")).alias("item")).where("item is not null")
    # Dealt out before repeats are dropped: a task that reads many purchases would hold all their items.
    bought = bought.repartition(PARTS, "member_id", "item").distinct()
    items = bought.groupBy("item").count().where(F.col("count") >= least).select("item")
    # Each is bought by a share of all members, so they are few, however many items there are.
    frequent = [r["item"] for r in items.collect()]
    bought_often = F.filter("items", lambda item: item.isin(frequent))
    kept = purchases.withColumn("items", F.array_sort(F.array_distinct(bought_often)))
    return kept.where(F.size("items") > 0).select("purchase_id", "member_id", "purchase_ts", "items")


def _members_with(baskets: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """How many members of ``baskets`` have each pattern (``more``), however many purchases they have."""
    shared = baskets.sparkSession.sparkContext.broadcast(patterns)

    def advance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for member, rows in pd.concat([pd.DataFrame({"member_id": []}), *frames]).groupby("member_id"):
            places = _places(rows["items"], shared.value)
            reached = [_reached(pattern, places) for pattern in shared.value]
            first = rows.iloc[0]
            yield pd.DataFrame({"number": range(len(reached)), "reached": reached}).assign(
                member_id=int(member), ts=first["purchase_ts"], id=first["purchase_id"]
            )

    # Stretches follow one another: each has the purchases of some range of time.
    order = ["member_id", "purchase_ts", "purchase_id"]
    stretches = baskets.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        advance, "number int, reached array<int>, member_id long, ts timestamp_ntz, id long"
    )
    steps = F.array_sort(F.collect_list(F.struct("ts", "id", "reached")))
    matched = F.aggregate(steps, F.lit(0), lambda done, step: F.get(step["reached"], done))
    ends = stretches.groupBy("member_id", "number").agg(matched.alias("done"), F.max(F.size("reached")).alias("size"))
    more = ends.where(F.col("done") == F.col("size") - 1).groupBy("number").agg(F.count("*").alias("more"))
    numbered = baskets.sparkSession.createDataFrame(
        list(enumerate(patterns)), "number int, sequence array<array<string>>"
    )
    return more.join(numbered, "number").drop("number")


def _places(purchases: pd.Series, patterns: list[Pattern]) -> dict[tuple[str, ...], list[int]]:
    """Where each set of the patterns lies in the purchases."""
    by_item: dict[str, set[int]] = {}
    for place, items in enumerate(purchases):
        for item in items:
            by_item.setdefault(item, set()).add(place)
    wanted = {tuple(items) for pattern in patterns for items in pattern}
    return {items: sorted(set.intersection(*(by_item.get(item, set()) for item in items))) for items in wanted}


def _reached(pattern: Pattern, places: dict[tuple[str, ...], list[int]]) -> list[int]:
    """How many sets are matched after these purchases, by how many were matched before."""
    out = []
    for matched in range(len(pattern) + 1):
        after = 0
        while matched < len(pattern):
            found = places[tuple(pattern[matched])]
            next_ = bisect_left(found, after)
            if next_ == len(found):
                break
            after, matched = found[next_] + 1, matched + 1
        out.append(matched)
    return out
