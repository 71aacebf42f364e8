"""Spelling variants against comparing all words, on words made up for the test."""

import collections
import random

import pytest

from ingestflow.llm import spelling


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(counts):
    rows = []
    best = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        top = min(close, key=lambda w: (-counts[w], w), default=None)
        best[word] = top if top and counts[top] >= 5 * n else None
        rows.append((word, len(close)))
    result = []
    for word, n_near in rows:
        root = word
        while best[root]:
            root = best[root]
        result.append((word, best[word], root, counts[word], n_near, counts.get(best[word])))
    return sorted(result, key=str)


@pytest.mark.parametrize("cell_words", [10_000, 40])
def test_variants(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(5)
    counts = collections.Counter({"étageré": 5, "etageré": 26, "etagere": 130, "etageres": 700, "aaaaaaaa": 6, "aaaaaaab": 40,
                                  "x" * 5000: 5, "x" * 4999 + "y": 30})
    for _ in range(400):
        counts["".join(rng.choice("abcé") for _ in range(rng.randint(6, 9)))] += rng.choice([5, 6, 30, 40])
    words = [word.upper() if i % 3 == 0 and word.isascii() else word for word, n in counts.items() for i in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "short a1b2", "seldom"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = spelling.spelling_variants(docs).collect()
    assert sorted(map(tuple, got), key=str) == expected(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
