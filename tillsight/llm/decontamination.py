"""Find the passages that documents share with benchmark items.

Each task indexes its shard of the documents with an FM-index and searches it for all
benchmark phrases: ten consecutive words of an item, or the whole item if it is
shorter. The benchmark goes to the tasks in blocks of bounded size; the documents stay
where they are read, so nothing is shuffled.

A word that no item has can't be part of an occurrence. The index of a shard therefore
holds only the stretches of benchmark words that are long enough for the shortest
phrase, which leaves a small part of ordinary text and loses no occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.phrase_index import PhraseIndex
from tillsight.llm.words import ALPHANUMERIC, Texts, find_words, shingles, text_slices

PHRASE_WORDS = 10
#: Text of benchmark items that tasks hold at a time.
BLOCK_BYTES = 16 << 20

OVERLAP = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


@dataclass
class Phrases:
    """The distinct phrases of some items, over the numbered words of those items."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    #: Items of phrase k: ``items[first[k]:first[k + 1]]``.
    items: np.ndarray
    first: np.ndarray


def _phrases(items: list[tuple[str, str]]) -> Phrases | None:
    """Cut items into phrases; None if they have no words at all."""
    (texts,) = text_slices(pa.array([text for _, text in items], pa.string()), 1 << 62)
    words = find_words(texts, ALPHANUMERIC)
    if not len(words.hashes):
        return None
    hashes, made = shingles(words, PHRASE_WORDS)
    counts = np.diff(made)
    item = np.repeat(np.arange(len(items)), counts)
    length = np.minimum(words.counts, PHRASE_WORDS)[item]
    start = words.first[item] + np.arange(len(item)) - made[item]
    vocabulary, number = np.unique(words.hashes, return_inverse=True)
    at = np.minimum(start[:, None] + np.arange(PHRASE_WORDS), len(number) - 1)
    matrix = np.where(np.arange(PHRASE_WORDS) < length[:, None], number[at] + 1, 0)
    _, first, phrase = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(phrase, kind="stable")
    names = np.array([name for name, _ in items], object)
    bounds = np.searchsorted(phrase[order], np.arange(len(first) + 1))
    return Phrases(vocabulary, matrix[first], length[first], names[item[order]], bounds)


def _blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark's phrases, a bounded part of the items at a time."""
    items: list[tuple[str, str]] = []
    size = 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    for item, text in rows.toLocalIterator():
        items.append((item or "", text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield from filter(None, [_phrases(items)])
            items, size = [], 0
    if items:
        yield from filter(None, [_phrases(items)])


def _runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of True; none goes on into the next text."""
    begins, closes = flags.copy(), flags.copy()
    begins[1:] &= ~flags[:-1]
    closes[:-1] &= ~flags[1:]
    filled = first[:-1] < first[1:]
    edges = first[:-1][filled]
    begins[edges] = flags[edges]
    edges = first[1:][filled] - 1
    closes[edges] = flags[edges]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def _search(texts: Texts, phrases: Phrases) -> tuple[np.ndarray, list, list]:
    """Of each text: its number of words, the spans of hit words, the items found."""
    words = find_words(texts, ALPHANUMERIC)
    spans: list = [[] for _ in range(len(texts))]
    items: list = [[] for _ in range(len(texts))]
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
    starts, ends = _runs(number > 0, words.first)
    long_enough = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long_enough], (ends - starts)[long_enough]
    if not len(starts):
        return words.counts, spans, items
    # The indexed passages, each closed by a 0, and the word that each place stands for.
    places = np.cumsum(sizes + 1) - sizes - 1
    source = np.repeat(starts - places, sizes + 1) + np.arange((sizes + 1).sum())
    indexed = number[np.minimum(source, len(number) - 1)]
    indexed[places + sizes] = 0
    phrase, position = PhraseIndex(indexed, len(phrases.vocabulary)).search(phrases.words, phrases.lengths)
    word = source[position]
    depth = np.zeros(len(number) + 1, np.int64)
    np.add.at(depth, word, 1)
    np.add.at(depth, word + phrases.lengths[phrase], -1)
    text_of = words.text_of
    for start, end in zip(*_runs(np.cumsum(depth[:-1]) > 0, words.first), strict=True):
        text = text_of[start]
        spans[text].append((int(start - words.first[text]), int(end - words.first[text])))
    found = np.unique(np.stack([text_of[word], phrase], axis=1), axis=0)
    for text, k in found:
        items[text].extend(phrases.items[phrases.first[k] : phrases.first[k + 1]])
    return words.counts, spans, [sorted(set(names)) for names in items]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, column: str = "overlap") -> DataFrame:
    """Add to each document what it shares with the benchmark's items.

    ``documents`` needs a ``text``; all its columns are returned, with ``column`` added
    (a column of that name is replaced): a struct of ``n_words``, the merged ``spans`` of
    hit words (from word number ``start``, counted from 0, up to ``end``) and the sorted
    ``items`` whose phrases occur. ``benchmark`` has ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Null, empty and wordless texts have no words and hit nothing; such items have no
    phrases. Items that repeat a text are all reported. With an empty benchmark nothing
    is hit.
    """
    out = documents.drop(column).withColumn(column, F.lit(None).cast(OVERLAP))
    blocks = _blocks(benchmark)
    phrases = next(blocks, None)
    while True:
        shared = documents.sparkSession.sparkContext.broadcast(phrases)

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _overlapping(batch, column, shared.value)

        out = out.mapInArrow(add, out.schema)
        phrases = next(blocks, None)
        if phrases is None:
            return out
        out = out.checkpoint()  # one block in memory at a time
        shared.destroy()


def _overlapping(batch: pa.RecordBatch, column: str, phrases: Phrases | None) -> Iterator[pa.RecordBatch]:
    at = batch.schema.get_field_index(column)
    for texts in text_slices(batch.column("text")):
        part = batch.slice(texts.first_row, len(texts))
        if phrases is None:
            counts, spans, items = find_words(texts, ALPHANUMERIC).counts, [[]] * len(texts), [[]] * len(texts)
        else:
            counts, spans, items = _search(texts, phrases)
        earlier = part.column(at).to_pylist()
        rows = [
            {
                "n_words": int(n),
                "spans": _merged([(x["start"], x["end"]) for x in old["spans"]] + found if old else found),
                "items": sorted({*old["items"], *names}) if old else names,
            }
            for n, found, names, old in zip(counts, spans, items, earlier, strict=True)
        ]
        yield part.set_column(at, part.schema.field(at), pa.array(rows, part.schema.field(at).type))


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: how many of its words repeat ``benchmark`` items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.items") > 0).alias("contaminated"),
    )
