"""Deep-shallow sorting of the suffixes of many strings, up to a fixed depth.

A shallow phase is a multikey sort that takes eight bytes as one character. Suffixes that
still agree after ``SHALLOW`` bytes have long common prefixes, and a blind trie orders
each such group: a node compares its suffixes with one of them only, skips all the bytes
they share, and branches on the first that differs. All groups go through each step
together, as arrays.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, first most significant, and where equal ones begin."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def equal_prefixes(data: np.ndarray, starts: np.ndarray, classes: np.ndarray, depth: int) -> np.ndarray:
    """Group suffixes whose first ``depth`` bytes agree.

    ``starts`` are positions in ``data`` with at least ``depth`` bytes behind them. Only
    suffixes of one class can agree. Returns a group number for each suffix.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
    group = np.arange(len(starts))
    # Shallow: the suffixes still in company, refined by eight bytes at a time.
    active, key = group.copy(), classes
    for at in range(0, min(SHALLOW, depth - 7), 8):
        word = eight[starts[active] + at].astype(np.uint64)
        order, first = _groups(key, word)
        active, sizes = active[order], np.diff(np.append(first, len(order)))
        key = np.repeat(np.arange(len(first)), sizes)
        shared = np.repeat(sizes > 1, sizes)
        active, key = active[shared], key[shared]
    # Deep: every group is a node of its blind trie.
    while len(active):
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(first, len(key)))
        common = _common(eight, starts[active], np.repeat(starts[active[first]], sizes), depth)
        branch = np.repeat(np.minimum.reduceat(common, first), sizes)
        done = branch >= depth
        group[active[done]] = np.repeat(active[first], sizes)[done]
        active, key, branch = active[~done], key[~done], branch[~done]
        order, first = _groups(key, padded[starts[active] + branch])
        active, sizes = active[order], np.diff(np.append(first, len(order)))
        key = np.repeat(np.arange(len(first)), sizes)
        shared = np.repeat(sizes > 1, sizes)
        active, key = active[shared], key[shared]
    return group


def _common(eight: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, up to ``depth``."""
    length = np.full(len(left), depth)
    open_ = np.arange(len(left))
    for at in range(0, depth, 8):
        differ = eight[left[open_] + at].astype(np.uint64) ^ eight[right[open_] + at].astype(np.uint64)
        here = differ != 0
        # The highest byte that is not zero, counted from the left.
        bits = np.floor(np.log2(np.maximum(differ[here] >> np.uint64(8), 1).astype(np.float64))).astype(np.int64) + 8
        bits = np.where(differ[here] >> np.uint64(8) == 0, 0, bits)
        length[open_[here]] = np.minimum(at + 7 - bits // 8, depth)
        open_ = open_[~here]
    return length
