"""Item-level sales: the items of each basket, told apart although names may hold the separator.

The fact table keeps a basket as its item names joined by ``", "``. Names that loyalty-card
baskets list one by one show which of the pieces belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from tillsight.operators.quality import dedupe_fact_rows
from tillsight.session import checkpoint_root

SEPARATOR = ", "
#: Item names that every task gets at once.
BLOCK_NAMES = 1_000_000
_ITEMS = "array<struct<item: string, known: boolean>>"
_BASKET = pa.list_(pa.struct([("item", pa.string()), ("known", pa.bool_())]))
#: A run of pieces is kept as one number: its start times this, plus its length.
_START = 1 << 20


def known_items(purchases: DataFrame) -> DataFrame:
    """Distinct item names of purchases that list their ``items`` one by one."""
    return purchases.select(F.explode("items").alias("item")).where("item is not null").distinct()


def with_items(tx: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``basket`` to each row: the items of its ``product`` in order, and whether each is known.

    ``known`` has the item names that are certain. A product is cut at separators only, and
    several pieces stay together only as a known item. Of all ways to cut it, the one
    with the fewest unknown items counts, then the one with the fewest items, then the one
    whose first item that differs is longer. The items joined by ``", "`` give the product
    back; the empty product, and null, have none.
    """
    checkpoint_root(tx.sparkSession)
    tx = tx.hint("rebalance", "product")  # tasks of one size, however the table's files are cut
    known = known.select("item").checkpoint()
    blocks = max(1, -(-known.count() // BLOCK_NAMES))
    # Array columns are slow to hand to Python, so the first block gets the rows without them.
    out, between = tx, StructType([*tx.schema, StructField("spans", ArrayType(LongType()))])
    done = StructType([*tx.schema, StructField("basket", DataType.fromDDL(_ITEMS))])
    for number in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).collect()
        names = tx.sparkSession.sparkContext.broadcast(_sizes({row["item"] for row in rows}))
        first, last = number == 0, number + 1 == blocks

        def find(batches: Iterator[pa.RecordBatch], names=names, first=first, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if first:
                    batch = batch.append_column("spans", pa.nulls(len(batch), pa.list_(pa.int64())))
                yield _cut(batch, names.value) if last else _with_spans(batch, names.value)

        out = out.mapInArrow(find, done if last else between)
        if not last:
            out = out.checkpoint()  # one block of names in memory at a time
    return out


#: Names, and how many pieces the names of several pieces have, by their first piece.
Names = tuple[set[str], dict[str, list[int]]]


def _sizes(names: set[str]) -> Names:
    sizes: dict[str, set[int]] = {}
    for name in names:
        if SEPARATOR in name:
            sizes.setdefault(name.split(SEPARATOR, 1)[0], set()).add(name.count(SEPARATOR) + 1)
    return names, {piece: sorted(found) for piece, found in sizes.items()}


def _rows(batch: pa.RecordBatch, known: Names) -> Iterator[tuple[list[str], list[int]]]:
    """The pieces of each product, and the runs of them that are known items."""
    names, sizes = known
    products, earlier = batch.column("product").to_pylist(), batch.column("spans").to_pylist()
    for product, found in zip(products, earlier, strict=True):
        pieces = product.split(SEPARATOR) if product else []
        spans = [start * _START + 1 for start, piece in enumerate(pieces) if piece in names]
        for start, piece in enumerate(pieces):
            for size in sizes.get(piece, ()):
                if start + size <= len(pieces) and SEPARATOR.join(pieces[start : start + size]) in names:
                    spans.append(start * _START + size)
        yield pieces, [*(found or ()), *spans]


def _with_spans(batch: pa.RecordBatch, known: Names) -> pa.RecordBatch:
    at = batch.schema.get_field_index("spans")
    found = [spans for _pieces, spans in _rows(batch, known)]
    return batch.set_column(at, batch.schema.field(at), pa.array(found, batch.schema.field(at).type))


def _cut(batch: pa.RecordBatch, known: Names) -> pa.RecordBatch:
    names, sizes = known
    product = batch.column("product")
    pieces = pc.split_pattern(product, SEPARATOR)
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(pieces), 0)).to_pylist()
    single = pieces.flatten().dictionary_encode()
    different = single.dictionary.to_pylist()
    baskets = _baskets([0, *ends], single.dictionary_decode(), _each(single, [piece in names for piece in different]))
    # Only empty products, and those with a piece that longer names begin with or with names found before, differ.
    begins = _each(single, [piece in sizes for piece in different])
    row = pc.list_parent_indices(pieces)
    found = pc.fill_null(pc.greater(pc.list_value_length(batch.column("spans")), 0), False)
    longer = {*row.filter(begins).to_pylist(), *pc.indices_nonzero(found).to_pylist()}
    longer.update(pc.indices_nonzero(pc.equal(product, "")).to_pylist())
    if longer:
        rows = sorted(longer)
        places = list(range(len(batch)))
        for place, changed in enumerate(rows, len(batch)):
            places[changed] = place
        baskets = pa.concat_arrays([baskets, _best_baskets(batch.take(pa.array(rows)), known)]).take(pa.array(places))
    return batch.drop_columns("spans").append_column("basket", baskets)


def _each(pieces: pa.DictionaryArray, values: list[bool]) -> pa.Array:
    """The value of each piece, from those of the different ones."""
    return pa.array(values, pa.bool_()).take(pieces.indices)


def _baskets(ends: list[int], items: pa.Array, sure: pa.Array) -> pa.ListArray:
    lines = pa.StructArray.from_arrays([items, sure], fields=list(_BASKET.value_type))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines, _BASKET)


def _best_baskets(batch: pa.RecordBatch, known: Names) -> pa.ListArray:
    ends, items, sure = [0], [], []
    for pieces, spans in _rows(batch, known):
        names, flags = _best_items(pieces, spans)
        items += names
        sure += flags
        ends.append(len(items))
    return _baskets(ends, pa.array(items, pa.string()), pa.array(sure, pa.bool_()))


def _best_items(pieces: list[str], spans: list[int]) -> tuple[list[str], list[bool]]:
    """The items of the best way to cut the pieces, and which of them are known."""
    known: dict[int, list[int]] = {}
    for span in spans:
        known.setdefault(span // _START, []).append(span % _START)
    # Best way to cut the rest from each piece on: unknown items, then items.
    best, choice = [(0, 0)] * (len(pieces) + 1), [0] * len(pieces)
    for start in range(len(pieces) - 1, -1, -1):
        sizes = known.get(start, [])
        ways = [(best[start + size][0], best[start + size][1] + 1, -size) for size in sizes]
        if 1 not in sizes:
            ways.append((best[start + 1][0] + 1, best[start + 1][1] + 1, -1))
        unknown, items, size = min(ways)
        best[start], choice[start] = (unknown, items), -size
    names, flags, start = [], [], 0
    while start < len(pieces):
        size = choice[start]
        names.append(SEPARATOR.join(pieces[start : start + size]))
        flags.append(size in known.get(start, []))
        start += size
    return names, flags


def basket_lines(tx: DataFrame, known: DataFrame) -> DataFrame:
    """One row per fact row and item: transaction_id, transaction_ts, line_no (from 1), item and known."""
    rows = with_items(tx.select("transaction_id", "transaction_ts", "product"), known)
    lines = rows.select("transaction_id", "transaction_ts", F.posexplode("basket").alias("place", "line"))
    return lines.select(
        "transaction_id", "transaction_ts", (F.col("place") + 1).cast("long").alias("line_no"), "line.item", "line.known"
    )


def monthly_baskets(tx: DataFrame, known: DataFrame) -> DataFrame:
    """item, month and baskets for every item and month of the table, 0 where none lists the item.

    Fact rows that repeat another exactly count once.
    """
    month = F.trunc("transaction_ts", "month").alias("month")
    items = F.explode(F.array_distinct(F.transform("basket", lambda line: line["item"]))).alias("item")
    listed = dedupe_fact_rows(tx).select("product", "transaction_ts")
    counts = with_items(listed, known).select(items, month).groupBy("item", "month")
    counts = counts.agg(F.count("*").alias("baskets")).checkpoint()  # used twice below
    ends = tx.select(month).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    # A row for every month of each item, without baskets, and the one row of the table's ends.
    every = counts.select("item").distinct().crossJoin(F.broadcast(ends)).select("item", months, F.lit(0).alias("baskets"))
    return counts.unionByName(every).groupBy("item", "month").agg(F.sum("baskets").alias("baskets"))


def seasonal_trends(monthly: DataFrame) -> DataFrame:
    """Split each item's ``monthly_baskets`` into trend, season and rest.

    The trend is the mean of a year centred on the month, whose first and last half months
    count half. The season is how far a month of the year lies from the trend on average,
    less the average of all twelve. Both are null where the table is too short for them.
    """
    order = Window.partitionBy("item").orderBy("month")
    around, ends = order.rowsBetween(-5, 5), F.lag("baskets", 6).over(order) + F.lead("baskets", 6).over(order)
    off = F.col("baskets") - F.col("trend")
    twelfth = Window.partitionBy("item", F.month("month"))
    item = Window.partitionBy("item")
    rows = monthly.withColumn("trend", (F.sum("baskets").over(around) + ends / 2) / 12)
    rows = rows.withColumn("mean", F.avg(off).over(twelfth)).withColumn("first", F.min("month").over(twelfth) == F.col("month"))
    once = F.when(F.col("first"), F.col("mean"))
    season = F.when(F.count(once).over(item) == 12, F.col("mean") - F.avg(once).over(item))
    rows = rows.withColumn("season", season).withColumn("rest", off - F.col("season"))
    return rows.select("item", "month", "baskets", *[F.round(name, 9).alias(name) for name in ("trend", "season", "rest")])
