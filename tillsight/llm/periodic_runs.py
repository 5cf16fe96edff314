"""Periodic runs: stretches of a text that repeat the same words over and over.

The suffixes of a text are united into classes by decreasing length of their common
prefix. Each class keeps its positions in order. Where a union makes two positions
neighbours that lie no further apart than the common prefix is long, the words between
them are the period of a run. Every run shows up once, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import text_slices

FOUND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>"
#: Odd factor for hashing neighbouring words together.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def collapse_runs(documents: DataFrame, column: str = "found", shortest: int = 12) -> DataFrame:
    """Find the periodic runs of each text and keep only the first period of each.

    ``documents`` needs a ``text``; all columns are returned, with ``column`` added (a
    column of that name is replaced): a struct of ``n_words``, the ``runs`` in order of start
    and period (word numbers count from 0), and the collapsed ``text``, its words joined by
    single spaces.

    Words are what stands between ASCII white space. A run has at least ``shortest`` words and two
    periods, and reaches as far as its period holds. A word goes if any run contains it after
    that run's first period. Null, empty and blank texts have no words and no runs. Every text is
    worked on whole, so a task needs memory in proportion to its longest text.
    """
    out = documents.drop(column).withColumn(column, F.lit(None).cast(FOUND))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for texts in text_slices(batch.column("text")):
                part = batch.slice(texts.first_row, len(texts))
                data, ends = texts.data.tobytes(), texts.offsets.tolist()
                rows = [_collapse(data[a:b].split(), shortest) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield part.set_column(at, part.schema.field(at), pa.array(rows, part.schema.field(at).type))

    return out.mapInArrow(add, out.schema)


def _collapse(words: list[bytes], shortest: int) -> dict[str, object]:
    runs = find_runs(words, shortest)
    kept = words
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        kept = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return {
        "n_words": len(words),
        "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
        "text": b" ".join(kept).decode(),
    }


def find_runs(words: list[bytes], shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in order of start and period."""
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(word, len(numbers)) for word in words]
    # A run of n words with period p has two suffixes in common for n - p words, at least
    # half of its length. Most texts repeat nothing that long and are done here.
    least = max(1, (shortest + 1) // 2)
    if len(codes) < max(shortest, 2) or not _repeats(np.array(codes, np.uint64), least):
        return []
    order, rank = _sorted_suffixes(np.array(codes))
    common = np.array(_common_prefixes(codes, order.tolist(), rank.tolist()))
    links = np.flatnonzero(common >= least)
    links = links[np.argsort(-common[links], kind="stable")]
    levels = zip(common[links].tolist(), order[links - 1].tolist(), order[links].tolist(), strict=True)
    return sorted(_runs_of_neighbours(codes, levels, shortest))


def _repeats(codes: np.ndarray, size: int) -> bool:
    """Whether any ``size`` consecutive words may occur twice: False is certain."""
    places = len(codes) - size + 1
    hashes = np.zeros(places, np.uint64)
    for k in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + codes[k : k + places]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and each one's rank; compares twice as many words in every step."""
    size, step, rank = len(codes), 1, codes
    while True:
        key = rank * (size + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order, rank
        step *= 2


def _common_prefixes(codes: list[int], order: list[int], rank: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in order."""
    codes = [*codes, -1]  # the end differs from every word
    common, length = [0] * len(order), 0
    for start, place in enumerate(rank):
        if place == 0:
            length = 0
            continue
        other = order[place - 1]
        # Of two suffixes the later ends first, and there the other one still has a word.
        while codes[start + length] == codes[other + length]:
            length += 1
        common[place] = length
        length = max(length - 1, 0)
    return common


def _runs_of_neighbours(
    codes: list[int], links: Iterator[tuple[int, int, int]], shortest: int
) -> Iterator[tuple[int, int, int]]:
    """Unite suffixes by decreasing common prefix and report the runs between neighbours."""
    parent: dict[int, int] = {}
    positions: dict[int, list[int]] = {}

    def root(suffix: int) -> int:
        while (above := parent.get(suffix, suffix)) != suffix:
            parent[suffix] = parent.get(above, above)
            suffix = above
        return suffix

    for level, left, right in links:
        left, right = root(left), root(right)
        large, small = positions.pop(left, [left]), positions.pop(right, [right])
        if len(large) < len(small):
            left, right, large, small = right, left, small, large
        parent[right] = left
        positions[left] = large
        for position in small:
            insort(large, position)
        moved = set(small)
        for position in small:
            place = bisect_left(large, position)
            for other in large[max(place - 1, 0) : place] + large[place + 1 : place + 2]:
                first, second = min(position, other), max(position, other)
                period = second - first
                if (
                    other not in moved
                    and period <= level
                    and period + level >= shortest
                    and (first == 0 or codes[first - 1] != codes[second - 1])
                ):
                    yield first, period + level, period
