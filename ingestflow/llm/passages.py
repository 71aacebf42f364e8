"""Passages of texts and what their characters and words look like, as vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ingestflow.llm.words import hash_words, owners, pieces, text_bytes

#: Bytes of a passage.
PASSAGE = 400
_CODES = np.arange(256)
_LETTER = (_CODES | 32) - 97
_UPPER = (_CODES >= 65) & (_CODES <= 90)
#: 26 letters, digits, 12 kinds of non-ASCII bytes, 16 kinds of other signs.
_KIND = np.select([_UPPER | ((_CODES >= 97) & (_CODES <= 122)), (_CODES >= 48) & (_CODES <= 57),
                   _CODES >= 128], [_LETTER, 26, 27 + _CODES % 12], 39 + _CODES % 16)
N_KINDS = 55
WIDTH = N_KINDS + 3
#: Bins for hashed words, and as many for hashed runs of three characters.
BINS = 256
WORD_WIDTH = WIDTH + 2 * BINS


def _shares(passage: np.ndarray, hashes: np.ndarray, total: int) -> np.ndarray:
    """Per passage the square root of each bin's share of its hashes; the top 8 of 32 bits name a bin."""
    counts = np.bincount(passage * BINS + (hashes >> 24).astype(np.int64), minlength=total * BINS).reshape(total, BINS)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))


def _encode(texts: pa.Array, words_too: bool) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(texts)
    n = np.maximum(1, -(-np.diff(at) // PASSAGE))
    start = np.cumsum(n) - n
    of_byte = np.repeat(start, np.diff(at)) + (
        np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))) // PASSAGE
    total = int(n.sum())
    length = np.maximum(1, np.bincount(of_byte, minlength=total))
    vectors = np.zeros((total, WIDTH), np.float32)
    vectors[:, :N_KINDS] = np.bincount(of_byte * N_KINDS + _KIND[data], minlength=total * N_KINDS
                                       ).reshape(total, N_KINDS)
    vectors[:, N_KINDS] = np.bincount(of_byte, _UPPER[data], minlength=total)
    words = hash_words(texts)
    text = owners(words.first)
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    vectors[:, N_KINDS + 1] = np.bincount(of_byte[words.at], minlength=total)
    vectors[:, N_KINDS + 2] = np.bincount(of_byte[words.at], again, minlength=total)
    vectors /= length[:, None]
    if words_too:
        lower = np.where(_UPPER[data], data + 32, data).astype(np.uint32)
        whole = np.flatnonzero(of_byte[2:] == of_byte[:-2])  # runs that lie in one passage
        runs = (lower[whole] << 16 | lower[whole + 1] << 8 | lower[whole + 2]) * np.uint32(0x9E3779B1)
        vectors = np.hstack([vectors, _shares(of_byte[words.at], words.hashes >> np.uint64(32), total),
                             _shares(of_byte[whole], runs, total)]).astype(np.float32)
    return vectors, np.repeat(np.arange(len(n)), n)


def encode_passages(texts: pa.Array, words_too: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One vector per passage and the number of its text; every text has at least one passage.

    A vector holds the share of each kind of byte, of capitals, of words, and of words that repeat
    the one before. With ``words_too`` it also tells which words and which runs of three characters
    there are, each hashed into ``BINS`` bins.
    """
    width = WORD_WIDTH if words_too else WIDTH
    vectors, numbers, done = [np.zeros((0, width), np.float32)], [np.zeros(0, np.int64)], 0
    for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"])):
        found, text = _encode(piece.column("text"), words_too)
        vectors.append(found)
        numbers.append(text + done)
        done += piece.num_rows
    return np.concatenate(vectors), np.concatenate(numbers)
