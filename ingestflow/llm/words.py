"""Words of Arrow text columns as arrays of 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                  np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: An odd multiplier and its inverse modulo 2**64, for hashes of word sequences.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


class Words(NamedTuple):
    """``hashes`` of all words; text ``i`` has those from ``first[i]`` up to ``first[i + 1]``. The
    bytes of word ``j`` begin at ``at[j]`` of all texts' bytes."""

    hashes: np.ndarray
    first: np.ndarray
    at: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins, with the end; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    at = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``size`` text bytes, to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word (a run of anything but ASCII white space), A-Z lower-cased if ``lower``."""
    data, at = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), at[:0])
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    places = np.flatnonzero(begins)
    first = np.searchsorted(places, at)
    letters = (_LOWER[data] if lower else data)[inside]
    start = np.flatnonzero(begins[inside])
    if not len(start):
        return Words(np.zeros(0, np.uint64), first, places)
    length = np.diff(start, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(start, length)
    weight = mix(np.arange(1, length.max() + 1))[place]
    sums = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * weight, start)
    return Words(mix(sums + length.astype(np.uint64)), first, places)


class Spans:
    """Hashes of word sequences, each from the same prefix sums, so that equal sequences hash alike
    wherever they stand."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        steps, self.back = (np.concatenate([np.ones(1, np.uint64), np.cumprod(
            np.full(n, x, np.uint64))]) for x in (_STEP, _BACK))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * steps[:n])])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        value = (self.sums[start + length] - self.sums[start]) * self.back[start]
        return mix(value + np.asarray(length, np.uint64))


def owners(first: np.ndarray) -> np.ndarray:
    """Per word the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every ``size``-word shingle, ascending and distinct within a text; a
    shorter text has its whole word sequence as its only one."""
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][text]
    values = Spans(words.hashes)(start, np.minimum(counts, size)[text])
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return text[new], values[new]
