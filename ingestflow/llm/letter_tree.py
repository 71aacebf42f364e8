"""K-d trees over how often each letter stands in a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Letters are counted in this many classes (the code point modulo it), each up to ``MOST``.
CLASSES = 32
MOST = 127


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32),
            np.fromiter(map(len, words), np.int64, len(words)))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word with its count of letters of every class."""
    points, lengths = code_points(words)
    place = np.repeat(np.arange(len(words)), lengths) * CLASSES + points % CLASSES
    counts = np.bincount(place, minlength=len(words) * CLASSES).reshape(len(words), CLASSES)
    return np.minimum(counts, MOST).astype(np.int8)


class LetterTree:
    """Splits ``counts`` at medians, one letter class at a time, into leaves of about ``leaf_size`` rows.

    Boxes shrink to the rows they hold if ``tight``; else they cover all possible words.
    """

    def __init__(self, counts: np.ndarray, leaf_size: int, tight: bool):
        self.leaves: list[np.ndarray] = []
        self.nodes: list[tuple] = []  # lowest and highest counts, then the two children or a leaf's number
        self._grow(counts, np.arange(len(counts)), leaf_size, tight, np.zeros(CLASSES, np.int8),
                   np.full(CLASSES, MOST, np.int8))

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: int, tight: bool, low: np.ndarray,
              high: np.ndarray) -> int:
        here, own = len(self.nodes), counts[rows]
        if tight and len(rows):
            low, high = own.min(axis=0), own.max(axis=0)
        self.nodes.append((low, high, -1, len(self.leaves)))
        if len(rows) > leaf_size:
            middle = np.median(own, axis=0)
            # Of "up to the median" and "below it", the more even cut; then the letter with the most even one.
            cuts = np.stack([np.floor(middle), np.ceil(middle) - 1])
            share = np.abs((own[None] <= cuts[:, None]).mean(axis=1) - 0.5)
            way, letter = np.unravel_index(np.argmin(share), share.shape)
            if share[way, letter] < 0.5:
                cut = int(cuts[way, letter])
                left = own[:, letter] <= cut
                below, above = high.copy(), low.copy()
                below[letter], above[letter] = cut, cut + 1
                first = self._grow(counts, rows[left], leaf_size, tight, low, below)
                second = self._grow(counts, rows[~left], leaf_size, tight, above, high)
                self.nodes[here] = (low, high, first, second)
                return here
        self.leaves.append(rows)
        return here

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf, the rows of ``counts`` that may have at most ``more`` letters beyond those of a
        word in its box, and at most ``fewer`` missing."""
        todo = [(0, np.arange(len(counts)))]
        while todo:
            node, rows = todo.pop()
            low, high, first, second = self.nodes[node]
            own = counts[rows]
            near = ((np.maximum(own, high) - high).sum(axis=1, dtype=np.int64) <= more) & (
                (low - np.minimum(own, low)).sum(axis=1, dtype=np.int64) <= fewer)
            rows = rows[near]
            if len(rows) and first < 0:
                yield second, rows
            elif len(rows):
                todo += [(first, rows), (second, rows)]
