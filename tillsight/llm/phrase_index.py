"""An FM-index over word numbers, searched for many phrases at once.

The text is a sequence of small integers. The index keeps its Burrows-Wheeler
transform as a wavelet matrix, which answers how often a symbol occurs before a
position, and the suffix positions that are multiples of ``SAMPLE``. Every step
works on arrays, so thousands of phrases are searched together.
"""

from __future__ import annotations

import numpy as np

#: One in so many text positions keeps its place in the index.
SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        ahead = np.zeros(len(text), np.int64)
        ahead[:-width or None] = rank[width:] + 1 if width < len(text) else 0
        pair = rank * (len(text) + 1) + ahead
        order = np.argsort(pair, kind="stable")
        steps = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank[order] = steps
        if steps[-1] == len(text) - 1:
            return order
        width *= 2


class PhraseIndex:
    """Index of a text of integers from 1 to ``symbols``; 0 may separate passages."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        # The closing symbol 0 is smaller than all others, which move up by one.
        text = np.concatenate([text + 1, [0]])
        order = suffix_order(text)
        self.levels = max(int(symbols + 1).bit_length(), 1)
        self.before = np.searchsorted(np.sort(text), np.arange((1 << self.levels) + 1))
        last = text[order - 1]
        self.sampled = order % SAMPLE == 0
        self.places = order[self.sampled]
        self.sampled_before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (last >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])

    def _rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        start = np.zeros_like(position)
        for k, level in enumerate(reversed(range(self.levels))):
            ones, one = self.ones[k], (symbol >> level) & 1 == 1
            start = np.where(one, self.zeros[k] + ones[start], start - ones[start])
            position = np.where(one, self.zeros[k] + ones[position], position - ones[position])
        return position - start

    def _symbol(self, position: np.ndarray) -> np.ndarray:
        """The transform's symbol at each position."""
        symbol = np.zeros_like(position)
        for k in range(self.levels):
            ones = self.ones[k]
            one = ones[position + 1] > ones[position]
            symbol = symbol * 2 + one
            position = np.where(one, self.zeros[k] + ones[position], position - ones[position])
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find phrases, the rows of a matrix padded on the right.

        Returns a phrase number and a text position for each occurrence.
        """
        number = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for step in range(phrases.shape[1]):
            going = lengths[number] > step
            symbol = phrases[number, np.maximum(lengths[number] - 1 - step, 0)] + 1
            low = np.where(going, self.before[symbol] + self._rank(symbol, low), low)
            high = np.where(going, self.before[symbol] + self._rank(symbol, high), high)
            found = low < high
            number, low, high = number[found], low[found], high[found]
        counts = high - low
        number = np.repeat(number, counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return number, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back to the next sampled suffix."""
        position = np.zeros(len(row), np.int64)
        open_, steps = np.arange(len(row)), 0
        while len(open_):
            here = self.sampled[row]
            position[open_[here]] = self.places[self.sampled_before[row[here]]] + steps
            open_, row = open_[~here], row[~here]
            symbol = self._symbol(row)
            row = self.before[symbol] + self._rank(symbol, row)
            steps += 1
        return position
