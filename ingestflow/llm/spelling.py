"""Group words that differ by one letter under the most common spelling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.letter_tree import LetterTree, code_points, letter_counts
from ingestflow.llm.scratch import Scratch
from ingestflow.llm.text import ascii_lower

#: About how many words of one length go to one task at a time.
CELL_WORDS = 10_000
#: Words from which the borders of these cells are derived, at most; they decide how even the cells are.
SAMPLE_WORDS = 100_000
#: Pairs compared at once.
BLOCK = 1 << 20


def count_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """Words of Latin letters in ASCII lower case with their number of occurrences ``n``."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(ascii_lower(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _cells(words: DataFrame) -> dict[int, LetterTree]:
    """For each length with many words, how their letter counts are cut into cells."""
    sizes = words.groupBy(F.char_length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).toPandas()
    share = min(1.0, SAMPLE_WORDS / max(1, sizes["count"].sum()) / 2)
    sample = words.where(F.char_length("word").isin(sizes["length"].tolist())
                         & (F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)))).select(
        "word").limit(SAMPLE_WORDS).toPandas()["word"]
    by_length = sample.groupby(sample.str.len())
    return {length: LetterTree(letter_counts(group.tolist()), max(20, int(share * CELL_WORDS)), tight=False)
            for length, group in by_length}


def _deal(trees: dict[int, LetterTree], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send every word to its own cell, and to all cells with words it may be one edit away from: of its
    own length, and one letter shorter."""
    def placed(words: pd.DataFrame, length: int, more: int, fewer: int, home: bool) -> Iterator[pd.DataFrame]:
        if length not in trees:
            yield words.assign(length=length, cell=0, home=home)
            return
        for cell, rows in trees[length].search(letter_counts(words["word"].tolist()), more, fewer):
            yield words.iloc[rows].assign(length=length, cell=cell, home=home)

    for batch in batches:
        for length, words in batch.groupby(batch["word"].str.len()):
            yield from placed(words, length, 0, 0, True)
            yield from placed(words, length, 1, 1, False)
            yield from placed(words, length - 1, 1, 0, False)


def _one_edit(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one replaced letter, or by one more letter in ``long``."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (long != short).sum(axis=1) == 1
    begin = np.logical_and.accumulate(long[:, :width] == short, axis=1).sum(axis=1)
    end = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= width


def _bits(counts: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers per word in which words differ by at most as many bits as by letters."""
    steps = counts[:, :, None] > np.arange(4)
    return np.packbits(steps.reshape(len(counts), -1), axis=1).view(np.uint64)


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Per word, how many words of this cell are one edit away, and the most common one."""
    width = int(cell["length"].iloc[0])
    cell = cell.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = cell["word"].tolist()
    home = np.flatnonzero(cell["home"])
    others = ~cell["home"].to_numpy() & (len(home) > 0)
    counts = letter_counts(words)
    bits, (points, lengths) = _bits(counts), code_points(words)
    starts = np.cumsum(lengths) - lengths
    tree = LetterTree(counts[home], 48, tight=True)
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for longer in (0, 1):
        asking = np.flatnonzero(others & (lengths == width + longer))
        for leaf, found in tree.search(counts[asking], 1, 1 - longer) if len(asking) else ():
            inside = home[tree.leaves[leaf]]
            step = max(1, BLOCK // len(inside))
            for start in range(0, len(found), step):
                rows = asking[found[start:start + step]]
                apart = np.bitwise_count(bits[rows][:, None] ^ bits[inside][None]).sum(axis=2, dtype=np.uint8)
                a, b = np.nonzero(apart <= 2 - longer)
                a, b = rows[a], inside[b]
                same = _one_edit(points[starts[a][:, None] + np.arange(width + longer)],
                                 points[starts[b][:, None] + np.arange(width)])
                a, b = a[same], b[same]
                for one, other in ((a, b), (b, a)) if longer else ((a, b),):
                    n_near += np.bincount(one, minlength=len(words))
                    np.minimum.at(best, one, other)
    out = cell[["word", "n"]].assign(n_near=n_near)
    near = np.flatnonzero(n_near)
    out["form"] = pd.Series(cell["word"].to_numpy()[best[near]], near, dtype=object)
    out["form_n"] = pd.Series(cell["n"].to_numpy()[best[near]], near, dtype="Int64")
    return out[cell["home"] | (n_near > 0)]


def _roots(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow forms to the last one; every round doubles the steps taken."""
    step, open_ends = 0, True
    roots = scratch.table("roots-0", words.where("form is not null").select("word", F.col("form").alias("root")))
    while open_ends:
        step += 1
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.table(f"roots-{step}", roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        open_ends = bool(roots.where("moved").take(1))
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """One row per word with its likely right spelling.

    Words are runs of Latin letters (A-Z in lower case) of at least ``min_length`` letters that occur at
    least ``min_count`` times (``n``) in all texts. Two words are near when one letter inserted, deleted
    or replaced makes them equal; ``n_near`` counts a word's near words. Its ``form`` is the most common
    of them (of equally common ones the first in code-point order) if that is at least ``ratio`` times
    as common (``form_n``), else NULL. ``root`` is where following the forms ends, or the word itself.

    One edit changes letter counts by at most two, so near words lie close together in a k-d tree over
    these counts. Its upper part deals words to tasks, also to neighbouring cells they may reach; each
    task searches a tree of its own cell per pair of lengths and then compares the order of letters.

    NULL and empty texts have no words; repeated rows count again; other columns are ignored; an empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.table("words", count_words(docs, text_col, min_length, min_count))
    trees = _cells(words)
    dealt = words.mapInPandas(lambda batches: _deal(trees, batches),
                              "word string, n long, length long, cell long, home boolean")
    compared = dealt.groupBy("length", "cell").applyInPandas(
        _compare, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))))
    known = compared.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    likelier = -F.col("best.n") >= ratio * F.col("n")
    forms = scratch.table("forms", known.select("word", F.when(likelier, F.col("best.word")).alias("form"), "n", "n_near",
                                                F.when(likelier, -F.col("best.n")).alias("form_n")))
    return forms.join(_roots(forms, scratch), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
