"""Basket analysis: item popularity, item pairs and frequent item sets.

A basket's items are the pieces of ``product`` split at each ``', '``. Work is
per basket (one fact row) followed by aggregations that combine partially
before their shuffles; no job groups whole customers or emits pairs across
rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import n
from tillsight.functions.text import basket_items
from tillsight.session import checkpoint_root


def item_counts(tx: DataFrame) -> DataFrame:
    """Per item: baskets listing it at least once, and total listings.

    Each basket explodes its distinct items; an item's listings in that
    basket are the basket size minus the size left after removing the item.
    """
    with_items = tx.select(basket_items("product").alias("listed"))
    per_item = with_items.select("listed", F.explode(F.array_distinct("listed")).alias("item"))
    counted = per_item.select(
        "item",
        F.size(F.array_remove(F.col("listed"), F.col("item"))).alias("_rest"),
        F.size("listed").alias("_all"),
    )
    return counted.groupBy("item").agg(
        n().alias("baskets"), F.sum(F.col("_all") - F.col("_rest")).cast("long").alias("occurrences")
    )


def top_products(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items in most baskets, ties by item text."""
    return item_counts(tx).orderBy(F.desc("baskets"), F.asc("item")).limit(k)


def product_pairs(tx: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` pairs of different items bought together in most baskets.

    Each basket emits each unordered pair of its distinct items once (item_a
    the smaller by code point): every item is exploded with its position in
    the sorted distinct list, then paired with the items after it by a second
    explode. A basket of m distinct items emits m(m-1)/2 pairs, bounded by
    that one row's size; large baskets count in full. Both explodes run as
    generated code, and pair counts combine on each partition before the
    shuffle.
    """
    distinct_sorted = tx.select(
        F.array_sort(F.array_distinct(basket_items("product"))).alias("items")
    )
    firsts = distinct_sorted.select("items", F.posexplode("items").alias("pos", "item_a"))
    pairs = firsts.select(
        "item_a",
        F.explode(F.slice("items", F.col("pos") + 2, F.greatest(F.size("items"), F.lit(1)))).alias("item_b"),
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(n().alias("baskets"))
        .orderBy(F.desc("baskets"), F.asc("item_a"), F.asc("item_b"))
        .limit(k)
    )


def frequent_itemsets(tx: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every item set contained in at least ``min_support`` of all baskets.

    Sets grow by one item at a time. Each frequent set keeps the later items of the baskets
    that hold it, as far as they extend it to a frequent set, and equal rows are counted
    together. Every row counts, empty baskets included. Output: items (sorted by code point),
    set_size, baskets and support.
    """
    checkpoint_root(tx.sparkSession)
    total = tx.count()
    least = min_support * total
    listed = tx.select(F.array_distinct(basket_items("product")).alias("listed"))
    single = listed.select(F.explode("listed").alias("item")).groupBy("item").agg(n().alias("baskets"))
    single = single.where(F.col("baskets") >= least).checkpoint()
    levels = [single.select(F.array("item").alias("items"), "baskets")]
    # Each is in a share of all baskets, so they are few, however many items there are.
    frequent = [row["item"] for row in single.select("item").collect()]
    later = F.sort_array(F.filter("listed", lambda item: item.isin(frequent)))
    rows = _counted(listed.select(F.array().cast("array<string>").alias("items"), later.alias("later"), F.lit(1).alias("baskets")))
    while True:
        rows = rows.select("items", "later", "baskets", F.posexplode("later").alias("place", "item")).select(
            F.concat("items", F.array("item")).alias("items"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
            "baskets",
        )
        extended = rows.select("items", F.explode("later").alias("item"), "baskets").groupBy("items", "item")
        found = extended.agg(F.sum("baskets").alias("baskets")).where(F.col("baskets") >= least).checkpoint()
        if found.isEmpty():
            break
        levels.append(found.select(F.concat("items", F.array("item")).alias("items"), "baskets"))
        more = F.broadcast(found.groupBy("items").agg(F.collect_list("item").alias("more")))
        rows = _counted(rows.join(more, "items").select("items", F.array_intersect("later", "more").alias("later"), "baskets"))
    return reduce(DataFrame.unionByName, levels).select(
        "items",
        F.size("items").cast("long").alias("set_size"),
        "baskets",
        (F.col("baskets") / F.lit(float(total))).alias("support"),
    )


def _counted(rows: DataFrame) -> DataFrame:
    """Put equal rows together, without those that can't make a set larger by two items."""
    # The one-element explode keeps the filter above it, so that ``later`` is worked out once.
    rows = rows.select("items", F.explode(F.array("later")).alias("later"), "baskets").where("size(later) > 1")
    return rows.groupBy("items", "later").agg(F.sum("baskets").alias("baskets")).checkpoint()


TOP_PRODUCTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid,
                  CASE WHEN product = '' THEN [] ELSE string_split(product, ', ') END AS items
           FROM pos_transactions),
     e AS (SELECT rid, unnest(items) AS item FROM r)
SELECT item, count(DISTINCT rid) AS baskets, count(*) AS occurrences
FROM e GROUP BY item ORDER BY baskets DESC, item LIMIT 20
"""

PRODUCT_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid,
                  CASE WHEN product = '' THEN [] ELSE string_split(product, ', ') END AS items
           FROM pos_transactions),
     e AS (SELECT DISTINCT rid, unnest(items) AS item FROM r)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets
FROM e a JOIN e b ON a.rid = b.rid AND a.item < b.item
GROUP BY 1, 2 ORDER BY baskets DESC, item_a, item_b LIMIT 50
"""
