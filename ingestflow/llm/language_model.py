"""Score texts with an n-gram language model counted over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.scratch import Scratch
from ingestflow.llm.words import hash_words, mix, pieces

#: Stands for the end of a text, which is a token of its own.
_END = np.uint64(0x5851F42D4C957F2D)
#: Tokens of a shard: what one task holds in memory.
SHARD_TOKENS = 1_250_000
#: Weight of the shorter context's estimate, in tokens.
_PRIOR = 20.0
#: Tokens that one lane of the traversal reads.
_LANE = 256
#: Bits of a word's hash. Longer n-grams have fewer, as many as keep clashes rare in the whole corpus.
_WORD_BITS = 61


class Grams(NamedTuple):
    """N-grams of a shard's texts. ``words`` and ``longer``: the distinct ones, as ascending hashes.
    ``ids[k, t]``: the place among all of them of the one of ``k + 1`` tokens that ends at token ``t``,
    or -1 where the text has fewer tokens before. ``n``: tokens per text."""

    words: np.ndarray
    longer: np.ndarray
    ids: np.ndarray
    n: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, each text closed by an end, and how many each has."""
    words = hash_words(texts)
    n = np.diff(words.first) + 1
    tokens = np.full(int(n.sum()), _END)
    is_word = np.ones(len(tokens), bool)
    is_word[np.cumsum(n) - 1] = False
    tokens[is_word] = words.hashes
    return tokens, n


def _grams(table: pa.Table, order: int, bits: int) -> Grams:
    parts = [_tokens(piece.column("text")) for batch in table.to_batches() for piece in pieces(batch)]
    tokens, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n)
    gram = mix(tokens)
    ids = np.full((order, len(tokens)), -1, np.int32)
    words, ids[0] = np.unique(gram >> np.uint64(64 - _WORD_BITS), return_inverse=True)
    hashes = [gram[:0]]
    for length in range(2, order + 1):
        gram = mix(np.roll(gram, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens)  # the one before, and this token
        hashes.append(gram[place >= length - 1] >> np.uint64(64 - bits))
    longer, found = np.unique(np.concatenate(hashes), return_inverse=True)
    ids[1:][place >= np.arange(1, order)[:, None]] = found + len(words)
    return Grams(words, longer, ids, n)


def _pack(keys: np.ndarray, counts: np.ndarray, bits: int, shards: int) -> pa.Table:
    """Ascending hashes with their counts, cut into ranges, in about four bytes each.

    A hash is sent as the step from the one before. The lowest two bits of ``low`` hold counts up to 2;
    3 stands for the next of ``counts``. Few steps are so long that they need ``high``.
    """
    bucket = ((keys >> np.uint64(bits - 32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
    used, start = np.unique(bucket, return_index=True)
    steps = np.diff(keys, prepend=keys[:1])
    steps[start] = 0
    steps = steps << np.uint64(2) | np.minimum(counts, 3).astype(np.uint64)
    ends, many = np.append(start, len(keys)), counts > 2
    lists = {"low": (ends, (steps & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)),
             "high": (ends, (steps >> np.uint64(32)).astype(np.int32)),
             "counts": (np.append(0, np.cumsum(many))[ends], counts[many].astype(np.int32))}
    return pa.table({"bucket": pa.array(used), "first": pa.array(keys[start].astype(np.int64)), **{
        name: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values)) for name, (at, values) in lists.items()}})


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and counts of all rows made by :func:`_pack`, and where each row begins, with the end."""
    low, high, many = (table.column(name).combine_chunks() for name in ("low", "high", "counts"))
    length = low.value_lengths().to_numpy()
    ends = np.concatenate([[0], np.cumsum(length)])
    steps = (high.flatten().to_numpy().astype(np.int64) << 32) + low.flatten().to_numpy().view(np.uint32)
    counts, way = steps & 3, np.cumsum(steps >> 2)
    counts[counts == 3] = many.flatten().to_numpy()
    return way + np.repeat(table.column("first").to_numpy() - way[ends[:-1]], length), counts, ends


def _ask(order: int, shards: int, bits: int):
    """A shard's distinct n-grams with their counts in its training texts; words have buckets of their own."""
    def ask(table: pa.Table) -> pa.Table:
        words, longer, ids, n = _grams(table, order, bits)
        learned = ids[:, np.repeat(table.column("train").to_numpy(zero_copy_only=False), n)]
        counts = np.bincount(learned[learned >= 0], minlength=len(words) + len(longer))
        parts = [_pack(words, counts[:len(words)], _WORD_BITS, shards)]
        if len(longer):
            part = _pack(longer, counts[len(words):], bits, shards)
            parts.append(part.set_column(0, "bucket", pc.add(part.column("bucket"), pa.scalar(shards, pa.int32()))))
        packed = pa.concat_tables(parts)
        return packed.add_column(0, "shard", pa.array(np.full(len(packed), table.column("shard")[0].as_py()), pa.int32()))
    return ask


def _answer(shards: int):
    """For every shard's n-grams of one range, in the same order, their counts in all shards. One row
    also tells how many known words the range has."""
    def answer(table: pa.Table) -> pa.Table:
        keys, counts, ends = _unpack(table)
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        n_words = np.zeros(len(table), np.int64)
        if table.column("bucket")[0].as_py() < shards:
            n_words[0] = np.count_nonzero(totals)
        return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "n_words": pa.array(n_words),
                         "totals": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(totals[at]))})
    return answer


class Automaton:
    """A weighted automaton of the n-grams that a shard's texts can meet.

    States are the contexts known from training, up to ``order - 1`` tokens long; the empty one is the
    root. Known n-grams are the arcs: from the context that they begin with, over their last token,
    to the longest known context that they end with. A state without an arc for a token has a failure
    arc to the context without its first token. Every arc has a log10 weight.
    """

    def __init__(self, grams: Grams, totals: np.ndarray, n_train: int, n_distinct: int):
        self.ids, self.order, self.known = grams.ids, len(grams.ids), totals > 0
        self.shorter = np.zeros(len(totals), np.int32)  # the n-gram without its first token
        self.failure = np.log10(_PRIOR / (totals + _PRIOR))
        self.arc = np.log10((totals + 0.1) / (n_train + 0.1 * (n_distinct + 1)))
        for size in range(1, self.order):
            at = np.flatnonzero(self.ids[size] >= 0)
            gram, context, rest = self.ids[size, at], self.ids[size - 1, at - 1], self.ids[size - 1, at]
            self.shorter[gram] = rest
            self.arc[gram] = np.log10((totals[gram] + _PRIOR * 10 ** self.arc[rest]) / (totals[context] + _PRIOR))

    def walk(self, n: np.ndarray) -> np.ndarray:
        """Read texts of ``n`` tokens each from left to right; the log10 probability of every token.

        Many lanes walk side by side. A long text is cut into several: as a state holds at most
        ``order - 1`` tokens, a lane that reads that many tokens ahead is in the right state.
        """
        lanes = -(-n // _LANE)
        text = np.repeat(np.arange(len(n)), lanes)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * _LANE
        ahead = np.minimum(place, self.order - 1)
        length = np.minimum(n[text] - place, _LANE) + ahead
        longest = np.argsort(-length, kind="stable")
        start, ahead, length = ((np.cumsum(n) - n)[text] + place - ahead)[longest], ahead[longest], length[longest]
        state, size = np.zeros(len(start), np.int32), np.zeros(len(start), np.int32)
        scores = np.zeros(int(n.sum()))
        for step in range(length[0]):
            going = np.searchsorted(-length, -step)
            at, state, size = start[:going] + step, state[:going], size[:going]
            score, arc = np.zeros(going), self.ids[size, at]
            for _ in range(self.order - 1):
                fails = np.flatnonzero(~self.known[arc] & (size > 0))
                if not len(fails):
                    break
                score[fails] += self.failure[state[fails]]
                state[fails] = self.shorter[state[fails]]
                size[fails] -= 1
                arc[fails] = self.ids[size[fails], at[fails]]
            score += self.arc[arc]
            counted = ahead[:going] <= step
            scores[at[counted]] = score[counted]
            full = size == self.order - 1
            state = np.where(full, self.shorter[arc], arc)
            size = np.where(self.known[arc], size + ~full, 0)
        return scores


def _score(order: int, bits: int, n_train: int, n_distinct: int):
    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        grams = _grams(docs, order, bits)
        totals = totals.sort_by("bucket").column("totals").combine_chunks().flatten().to_numpy()
        automaton, start = Automaton(grams, totals, n_train, n_distinct), np.cumsum(grams.n) - grams.n
        words = grams.ids[0]
        return pa.table({
            "doc_id": docs.column("id"), "train": docs.column("train"), "n_tokens": pa.array(grams.n),
            "n_known": pa.array(np.add.reduceat(automaton.known[words].astype(np.int64), start)),
            "train_tokens": pa.array(np.full(len(grams.n), n_train)),
            "base_score": pa.array(np.add.reduceat(automaton.arc[words], start)),
            "score": pa.array(np.add.reduceat(automaton.walk(grams.n), start))})
    return score


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many tokens there are in all texts and in those to learn from."""
    for piece in (piece for batch in batches for piece in pieces(batch)):
        n = np.diff(hash_words(piece.column("text")).first) + 1
        learned = n[piece.column("train").to_numpy(zero_copy_only=False)]
        yield pa.RecordBatch.from_arrays([pa.array([int(n.sum())]), pa.array([int(learned.sum())])], ["n", "n_train"])


def score_by_language_model(docs: DataFrame, train_col: str, id_col: str = "doc_id",
                            text_col: str = "text", order: int = 3) -> DataFrame:
    """Per document its log10 probability under an ``order``-gram model of the training documents.

    ``train_col`` is TRUE for documents to learn from. Tokens are words in ASCII lower case, then one
    end per text. Returns ``doc_id, train, n_tokens, n_known`` (tokens met in training),
    ``train_tokens, base_score`` (single tokens only, add-0.1 smoothing) and ``score``.

    A context's estimate is its counts plus ``_PRIOR`` times that of the next shorter context, so
    the probabilities of all next tokens add up to 1. All n-grams of all training documents count,
    so the model grows with the corpus and no machine holds it whole: documents are dealt into
    shards, each shard asks for the counts of the n-grams it has, makes them an :class:`Automaton`
    and reads its texts with that.

    A NULL or empty text has only its end. A NULL in ``train_col`` is FALSE. Repeated rows count and
    are scored each. An empty table gives an empty result. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(train_col), F.lit(False)).alias("train"))
    n, n_train = (x or 0 for x in docs.select("text", "train").mapInArrow(
        _count_tokens, "n long, n_train long").agg(F.sum("n"), F.sum("n_train")).first())
    shards = 1 + n // SHARD_TOKENS
    bits = min(_WORD_BITS, 43 + shards.bit_length())
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards)).cast("int"))

    asked = dealt.groupBy("shard").applyInArrow(
        _ask(order, shards, bits),
        "shard int, bucket int, first long, low array<int>, high array<int>, counts array<int>")
    totals = scratch.table("totals", asked.groupBy("bucket").applyInArrow(
        _answer(shards), "shard int, bucket int, n_words long, totals array<long>"), compression="zstd")
    n_distinct = totals.agg(F.sum("n_words")).first()[0] or 0
    return dealt.groupBy("shard").cogroup(totals.drop("n_words").groupBy("shard")).applyInArrow(
        _score(order, bits, n_train, n_distinct),
        "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")
