"""Find benchmark passages in training documents, also with some words replaced."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.scratch import Scratch, broadcast_if_small
from ingestflow.llm.text import ascii_lower, split_words

#: Sets of spaced seeds, from few chance hits to many: words at a 1 must agree, words at a 0 may differ.
MASK_SETS = (("1110111", "11011011"), ("1110111", "11011011", "111101"), ("1111", "11101"), ("111",),
             ("11",), ("1",))


def _always_hit(masks: tuple[str, ...], width: int, misses: int) -> bool:
    """Whether some mask fits on ``width`` words wherever up to ``misses`` of them differ."""
    longest = max(map(len, masks))
    fewest = {0: 0}  # which of the last words differ, as bits -> fewest differing words without a fit
    for n in range(1, width + 1):
        following = {}
        for before, count in fewest.items():
            for differs in (0, 1):
                last = (before << 1 | differs) & ((1 << longest) - 1)
                if (count + differs <= misses
                        and all(n < len(mask) or last & int(mask, 2) for mask in masks)):
                    following[last] = min(count + differs, following.get(last, misses))
        fewest = following
    return not fewest


def _masks_for(width: int, min_overlap: float) -> tuple[str, ...]:
    """Masks that find every ``width`` words of which at least ``min_overlap``, and one word, agree."""
    misses = max((n for n in range(width) if (width - n) / width >= min_overlap), default=0)
    if misses == 0:
        return ("1" * min(width, 8),)
    return next(masks for masks in MASK_SETS if _always_hit(masks, width, misses))


def _seeds(rows: DataFrame, keys: list[str], masks: dict[str, Column]) -> DataFrame:
    """One row per word position and mask of ``rows.words``: ``keys``, ``at`` and the seed's hash.
    ``masks`` has for each mask which rows use it, by their ``hashes`` (one per word)."""
    hashed = rows.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    placed = hashed.select(*keys, "hashes", F.posexplode("hashes").alias("at", "first"))
    seeds = []
    for mask, used in masks.items():
        agree = [F.get("hashes", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        fits = F.col("at") + len(mask) <= F.size("hashes")
        seeds.append(F.when(used & fits, F.xxhash64(F.lit(mask), *agree)))
    return (placed.select(*keys, "at", F.explode(F.array(*seeds).cast("array<long>")).alias("seed"))
            .where(F.col("seed").isNotNull()))


def _best_window(agree: Column, width: Column) -> Column:
    """Most agreeing words in any ``width`` words in a row; ``agree`` has a 0 or 1 per word."""
    return F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(agree) - width + 1),
        lambda i: F.aggregate(F.slice(agree, i, width), F.lit(0), lambda total, x: total + x)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               window: int = 20, min_overlap: float = 0.8) -> DataFrame:
    """Document and benchmark item pairs where the document holds (part of) the item.

    Both sides are hashed at every word position under spaced seeds. Equal hashes give an alignment
    of document and item, which is then checked word by word: it is a leak when, in some ``window``
    item words in a row (the whole item, if shorter), at least ``min_overlap`` of the words agree.
    The seeds are chosen by the items' lengths so that no leak goes without a hit, whichever of its
    words were replaced. Words are compared in ASCII lower case.

    Returns ``doc_id, item_id, start_word`` (where the item's first word falls in the document, may
    be negative), ``n_agree`` and ``n_item_words``, and ``overlap`` of the best window; one row per
    pair, for its best alignment. NULL and empty texts leak nothing. Repeated rows give their pair once. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "leaks")

    def worded(table: DataFrame, key: str, text: str, name: str) -> DataFrame:
        return table.select(F.col(key).alias(name), split_words(ascii_lower(
            F.coalesce(F.col(text), F.lit("")))).alias("words"))

    items = worded(benchmark, item_col, item_text_col, "item_id")
    documents = worded(docs, id_col, text_col, "doc_id")
    widths = [r.width for r in items.select(F.least(F.lit(window), F.size("words")).alias("width"))
              .where("width > 0").distinct().collect()]
    users = defaultdict(list)
    for found in sorted(widths):
        for mask in _masks_for(found, min_overlap):
            users[mask].append(found)
    item_masks = {mask: F.least(F.lit(window), F.size("hashes")).isin(used)
                  for mask, used in users.items()}
    seeds = scratch.table("seeds", _seeds(items, ["item_id"], item_masks)
                          .withColumnRenamed("at", "item_at").distinct())
    hits = scratch.table("hits", _seeds(documents, ["doc_id"], dict.fromkeys(users, F.lit(True)))
                         .join(broadcast_if_small(seeds), "seed")
                         .select("doc_id", "item_id", (F.col("at") - F.col("item_at"))
                                 .alias("start_word")).distinct())
    agree = F.transform("item_words", lambda word, i: F.coalesce(
        (F.get("words", F.col("start_word") + i) == word).cast("int"), F.lit(0)))
    width = F.least(F.lit(window), F.size("item_words"))
    checked = (documents.join(broadcast_if_small(hits), "doc_id")
               .join(items.withColumnRenamed("words", "item_words"), "item_id")
               .select("doc_id", "item_id", "start_word", agree.alias("agree"), width.alias("width"))
               .select("doc_id", "item_id", "start_word",
                       F.aggregate("agree", F.lit(0), lambda total, x: total + x).alias("n_agree"),
                       F.size("agree").alias("n_item_words"),
                       (_best_window(F.col("agree"), F.col("width")) / F.col("width"))
                       .alias("overlap"))
               .where(F.col("overlap") >= min_overlap))
    best = F.max(F.struct("overlap", "n_agree", "n_item_words", "start_word")).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.start_word", "best.n_agree", "best.n_item_words", "best.overlap")
