"""Words of whole text batches as NumPy arrays over their UTF-8 bytes.

Arrow hands a task its texts as one byte buffer with offsets. Working on that
buffer finds and hashes every word of a batch with a few array operations
instead of a Python loop over words. Texts are taken a few megabytes at a time,
so the memory of a task is bounded by that size or by its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together.
SLICE_BYTES = 4 << 20

_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are what stands between ASCII white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of letters, digits and anything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(33))) * _MIX_A
    values = (values ^ (values >> np.uint64(33))) * _MIX_B
    return values ^ (values >> np.uint64(33))


#: A random 64-bit value for each byte; then the same with A-Z as a-z.
_EXACT_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES = _EXACT_BYTE_VALUES.copy()
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < size:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, factor in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, factor)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:size], _POWERS["down"][:size]


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Hashes of any ranges of the bytes, in constant time each; cases are told apart."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Texts:
    """Some texts of a batch: their bytes, and where each begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in order, a few megabytes at a time.

    Null counts as empty. A text longer than ``slice_bytes`` comes alone.
    """
    large = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(large).fill_null(b"" if large == pa.large_binary() else "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


@dataclass
class Words:
    """Every word of some texts in order; ``first`` has each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Find the runs of ``letters`` and hash each, with A-Z lower-cased."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = letters[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(words.first[:-1] - first[:-1], made) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64)
    for k in range(size):
        going = k < length
        word = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))]
        out = np.where(going, out * _BASE + word, out)
    return mix(out), first


def without_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut byte ranges out of the texts: what remains, and its new offsets.

    Ranges are given within the slice's bytes; they may overlap.
    """
    depth = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    stays = np.cumsum(depth[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(stays)])
    return texts.data[stays], left[texts.offsets]
