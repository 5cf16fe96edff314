"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles. Its signature holds 80
symbols: the low 16 bits of the least hash of the set under 80 hash functions. Two
signatures differ in about as many positions as the Jaccard distance of the sets
says, a quarter of them at a similarity of 0.75. Documents are candidates for each other
if their signatures differ in at most 40 positions.

The 80 positions form 16 chunks of 5. If two signatures differ in at most 31
positions, then by the pigeonhole principle some chunk differs in at most one. Each
document is therefore filed under every chunk with each one of its positions left
out: 80 keys of four symbols. All pairs within 31 errors meet under a common key, and
candidates beyond that usually do too: at a similarity of 0.75 all but 1 in 2,000,000 pairs
meet and are candidates, and fewer are missed above it.

Documents with equal sets count as one from the start, so copies cost nothing. Under each key,
documents are compared by signature, first with one of them, then only those that this did not
join with it. Documents that candidates join are compared on their full sets, in blocks
of bounded size. A block returns a spanning forest of its links, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.words import SPACED, find_words, mix, shingles, text_slices
from tillsight.session import checkpoint_root

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS, CHUNK_ERRORS = 16, 5, 1
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Text signed at a time: its hashes, gone through once per symbol, then stay in the processor's cache.
SIGNED_BYTES = 1 << 20
#: Positions in which the signatures of candidates may differ.
MOST_ERRORS = 40
#: Documents of one group that a task compares with another such block.
BLOCK_DOCUMENTS = 400
#: Signatures under one key that a task compares with another such block.
BLOCK_SIGNATURES = 2000

_SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64)).reshape(2, SYMBOLS)
_FACTORS, _MASKS = _SEEDS[0] | np.uint64(1), _SEEDS[1]


def near_duplicates(documents: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least the given percentage.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id
    reachable over links) and ``kept`` (whether the row's id is that one).

    A text of one to four words is one shingle. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows that repeat an id are judged by their
    own texts and are kept or dropped together if those are equal. A row without an
    id is kept only where its group has no id at all.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    ).checkpoint()
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.any_value("signature").alias("signature")
    )
    signatures = classes.where("first_id is not null").select(F.col("first_id").alias("id"), "signature")
    links = _confirmed(candidates(signatures), texts, similarity_percent)
    found = components(links)
    by_class = (
        classes.select("set_a", "set_b", "first_id")
        .join(found, F.col("node") == F.col("first_id"), "left")
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    )
    linked = filled.select("doc_id", "n_shingles", "set_a", "set_b").join(by_class, ["set_a", "set_b"])
    alone = signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (
        linked.select(columns)
        .unionByName(alone.select(columns))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def candidates(signatures: DataFrame) -> DataFrame:
    """Groups of documents joined by signatures that differ in few positions: ``node``, ``component``.

    ``signatures`` has ``id`` and ``signature``. Documents without a candidate are left out.
    """
    keys = signatures.mapInArrow(_keys, "key long, id long")
    pivots = keys.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    met = keys.join(pivots, "key").checkpoint()
    # Each document against the first one under the same key.
    pairs = met.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(signatures.select(F.col("id").alias(side), F.col("signature").alias(f"of_{side}")), side)
    joined = components(pairs.mapInArrow(_close, "a long, b long")).checkpoint()
    # What the first one did not join is compared with everything under the key.
    placed = (
        met.where("n > 2")
        .join(joined, F.col("id") == F.col("node"), "left")
        .select("key", "id", "n", (F.col("id") == F.col("pivot")).alias("first"), F.coalesce("component", "id").alias("side"))
    )
    homes = placed.where("first").select("key", F.col("side").alias("home")).distinct()
    placed = placed.join(homes, "key").select("key", "id", "n", (F.col("side") != F.col("home")).alias("apart")).checkpoint()
    parts = placed.where("apart").groupBy("key").agg(
        F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("rows"),
        F.ceil(F.max("n") / BLOCK_SIGNATURES).cast("int").alias("columns"),
    )
    placed = placed.join(parts, "key")

    def dealt(own: str, other: str) -> list:
        part = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return [part, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)]

    rows = placed.where("apart").select("key", "id", F.lit(True).alias("apart"), *dealt("rows", "columns"))
    columns = placed.select("key", "id", F.lit(False).alias("apart"), *dealt("columns", "rows"))
    cells = rows.unionByName(columns).join(signatures, "id").groupBy("key", "rows", "columns")
    more = cells.applyInArrow(_close_forest, "a long, b long")
    return components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def _confirmed(groups: DataFrame, texts: DataFrame, similarity_percent: int) -> DataFrame:
    """Links between the documents of each group, as a forest: columns ``a``, ``b``.

    A group larger than a block is split at random, and each pair of its parts is
    one task's work.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("parts"))
    placed = (
        groups.join(sizes, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", "node", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    rows = texts.where("text is not null").join(placed, F.col("doc_id") == F.col("node"))

    def link(block: pa.Table) -> pa.Table:
        return _links(block.combine_chunks(), similarity_percent)

    return rows.select("component", "i", "j", "node", "text").groupBy("component", "i", "j").applyInArrow(
        link, "a long, b long"
    )


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in text_slices(column):
        hashes, first = shingles(find_words(texts, SPACED), SHINGLE_WORDS)
        for start, end in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashes[start:end])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for texts in text_slices(batch.column("text"), SIGNED_BYTES):
            hashes, first = shingles(find_words(texts, SPACED), SHINGLE_WORDS)
            sizes, digests = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.uint64)
            for k, (start, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
                distinct = np.unique(hashes[start:end])
                sizes[k] = len(distinct)
                digests[0, k], digests[1, k] = distinct.sum(), mix(distinct ^ _MASKS[0]).sum()
            filled = np.flatnonzero(sizes)
            signature = np.zeros((len(texts), SYMBOLS), np.uint16)
            if len(filled):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(SYMBOLS):
                    hashed = (short ^ _MASKS[k].astype(np.uint32)) * _FACTORS[k].astype(np.uint32)
                    signature[filled, k] = np.minimum.reduceat(hashed, first[filled]).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(texts.first_row, len(texts)),
                    pa.array(sizes),
                    pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature's chunks, each with every choice of allowed errors left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id")
        symbols = _symbols(batch.column("signature")).reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
        kept = combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - CHUNK_ERRORS)
        for number, positions in enumerate(kept):
            for chunk in range(CHUNKS):
                packed = np.full(batch.num_rows, number * CHUNKS + chunk, np.uint64)
                packed = mix(packed + np.uint64(1))
                for p in positions:
                    packed = mix(packed ^ symbols[:, chunk, p])
                yield pa.RecordBatch.from_arrays([pa.array(packed.view(np.int64)), ids], ["key", "id"])


def _symbols(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures differ in few positions."""
    for batch in batches:
        errors = (_symbols(batch.column("of_a")) != _symbols(batch.column("of_b"))).sum(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(errors <= MOST_ERRORS))


def _close_forest(cell: pa.Table) -> pa.Table:
    """Join the documents set apart with all others of the cell whose signatures are close."""
    apart = cell.column("apart").to_numpy()
    nodes, symbols = cell.column("id").to_numpy(), _symbols(cell.column("signature"))
    rows, columns = nodes[apart], nodes[~apart]
    errors = np.zeros((len(rows), len(columns)), np.uint8)
    for k in range(SYMBOLS):
        errors += symbols[apart, k][:, None] != symbols[~apart, k][None, :]
    close = errors <= MOST_ERRORS
    none = len(columns)
    least = np.arange(none, dtype=np.int32)
    while True:
        of_rows = np.where(close, least[None, :], none).min(axis=1, initial=none)
        lower = np.minimum(least, np.where(close, of_rows[:, None], none).min(axis=0, initial=none))
        if (lower == least).all():
            break
        least = lower
    found = of_rows < none
    a, b = np.concatenate([rows[found], columns]), np.concatenate([columns[of_rows[found]], columns[least]])
    return pa.table({"a": pa.array(a[a != b], pa.int64()), "b": pa.array(b[a != b], pa.int64())})


def _links(block: pa.Table, similarity_percent: int) -> pa.Table:
    """Compare all sets of a block and return a spanning forest of its links."""
    nodes = block.column("node").to_numpy()
    sets = [s for chunk in block.column("text").chunks for s in _shingle_sets(chunk)]
    sizes = np.array([len(s) for s in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = copies[column] > 1  # a shingle of one document adds to no intersection
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        present = np.zeros((len(sets), 2048), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= similarity_percent * union
    least = np.arange(len(sets))
    while True:
        lower = np.where(linked, least[None, :], len(sets)).min(axis=1, initial=len(sets))
        lower = np.minimum(least, lower)
        if (lower == least).all():
            break
        least = lower
    joined = np.flatnonzero(least != np.arange(len(sets)))
    return pa.table({"a": pa.array(nodes[joined], pa.int64()), "b": pa.array(nodes[least[joined]], pa.int64())})


def mark_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which document of each group of near copies in ``documents`` to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
