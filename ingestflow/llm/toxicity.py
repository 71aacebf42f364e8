"""Toxicity by a string-subsequence kernel, which also knows insults with letters put in between."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.quality import score_texts
from ingestflow.llm.training import descend, labelled_sample, sigmoid
from ingestflow.llm.words import hash_words, mix, owners, text_bytes

#: Kernel: subsequences of three letters within five; each letter in between halves the weight.
_STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_DECAY = 0.5
#: Share of the kernel that only equal words have, apart from signs.
_EQUAL = 0.7
_CODES = np.arange(256)
_SIGN = np.select([((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) & (_CODES < 128), _CODES >= 128],
                  [(_CODES | 32) - 96, 27 + _CODES % 4], 31)
N_CODES = 32**3
#: Three or more words of one character each, as in "i d i o t".
_SPACED = r"[^\t-\r ](?:[\t-\r ]+[^\t-\r ]){2,}"
_SPACED_OUT = re.compile(rf"(?<![^\t-\r ]){_SPACED}(?![^\t-\r ])")


def _together(spaced: re.Match) -> str:
    word = re.sub(r"[\t-\r ]+", "", spaced[0])
    # The first letter may be a word of its own, as in "a f o o l".
    return f"{word} {word[1:]}" if word[0] in "aAiI" else word


def join_letters(texts: pa.Array) -> pa.Array:
    """``texts`` with words written letter by letter put together."""
    spaced = pc.fill_null(pc.match_substring_regex(texts, rf"(?:^|[\t-\r ]){_SPACED}(?:[\t-\r ]|$)"), False)
    joined = [_SPACED_OUT.sub(_together, text) for text in texts.filter(spaced).to_pylist()]
    return pc.replace_with_mask(texts, spaced, pa.array(joined, texts.type)) if joined else texts


class Parts:
    """The distinct words of some texts, as weighted three-letter subsequences."""

    def __init__(self, texts: pa.Array):
        texts = join_letters(texts)
        data, _ = text_bytes(texts)
        words = hash_words(texts)
        self.n_texts, text = len(texts), owners(words.first)
        length = np.zeros(len(words.at), np.int64)
        if len(text):
            gap = np.append(np.flatnonzero(np.isin(data, [0x20, *range(0x09, 0x0E)])), len(data))
            end = np.minimum(gap[np.searchsorted(gap, words.at)],
                             np.append(words.at[1:], len(data)))
            length = end - words.at
        _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.text, self.word = text, word
        at, length = words.at[first], length[first]
        self.n_words = len(first)
        self.spelled = lambda i: data[at[i]:at[i] + length[i]].tobytes().decode(errors="replace")
        owner = np.repeat(np.arange(self.n_words), length)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
        sign = _SIGN[data[at[owner] + place]]
        letter = sign != 31
        nth = np.cumsum(letter)
        nth -= np.repeat(nth[np.cumsum(length) - length], length)
        value = mix(nth + 99) * sign.astype(np.uint64) * letter
        self.key = np.add.reduceat(value, np.cumsum(length) - length) if len(length) else value
        self.steps, square = [], np.zeros(self.n_words)
        owner, sign = owner.astype(np.int32), sign.astype(np.int32)
        for j, k in _STEPS:
            i = np.flatnonzero(place + k < length[owner])
            weight = _DECAY ** (k - 2)
            self.steps.append(((sign[i] * 32 + sign[i + j]) * 32 + sign[i + k], owner[i], weight))
            square += weight**2 * np.bincount(owner[i], minlength=self.n_words)
        self.norm = np.sqrt(np.maximum(square, 1e-9))

    def dot(self, table: np.ndarray) -> np.ndarray:
        """Per word the sum of its subsequences' values."""
        return sum(weight * np.bincount(of, table[codes], minlength=self.n_words)
                   for codes, of, weight in self.steps) / self.norm

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Per subsequence the sum of its words' values."""
        return sum(weight * np.bincount(codes, (values / self.norm)[of], minlength=N_CODES)
                   for codes, of, weight in self.steps)

    def dense(self, words: np.ndarray) -> np.ndarray:
        """The chosen words as rows with a column per subsequence."""
        row = np.full(self.n_words, -1)
        row[words] = np.arange(len(words))
        out = np.zeros((len(words), N_CODES), np.float32)
        for codes, of, weight in self.steps:
            pick = row[of] >= 0
            np.add.at(out, (row[of[pick]], codes[pick]), weight / self.norm[of[pick]])
        return out

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Per text the highest value of its words, -2 without any."""
        out = np.full(self.n_texts, -2.0)
        np.maximum.at(out, self.text, values[self.word])
        return out


class ToxicityModel:
    """A support vector machine on words of labelled sentences, with the kernel approximated from
    landmark words (Nystroem). A text is as toxic as its most toxic word."""

    def __init__(self, texts: list[str], labels: np.ndarray, landmarks: int = 400, rounds: int = 4):
        parts, toxic = Parts(pa.array(texts, pa.string())), np.asarray(labels) == 1
        fit = np.arange(len(texts)) % 4 > 0  # the others tell how to read the values of unseen texts
        pairs = np.unique(parts.text * parts.n_words + parts.word)
        text, word = pairs // parts.n_words, pairs % parts.n_words
        _, same = np.unique(parts.key, return_inverse=True)
        held = np.unique(text * parts.n_words + same[word])
        in_toxic, in_clean = (np.bincount(held % parts.n_words, kind[held // parts.n_words],
                                          minlength=parts.n_words)[same] for kind in (toxic & fit, ~toxic & fit))
        n_toxic, n_clean = toxic.sum(), (~toxic).sum()
        # To begin with, a subsequence counts by how much more often toxic sentences' words have it.
        own = parts.spread(in_toxic / n_toxic)
        other = parts.spread(in_clean / n_clean)
        self.table = np.log((own + 1 / n_toxic) / (other + 1 / n_toxic)) / 4
        self.keys, self.extra, self.offset = np.zeros(1, np.uint64), np.zeros(1), 0.0
        rng = np.random.default_rng(1)
        for _ in range(rounds):
            # A word that several toxic documents share is a likelier insult than a name used once.
            value = np.where(in_clean > 0, -9.0, self._words(parts) + np.log(np.maximum(in_toxic, 1)))
            top = np.lexsort((-value[word], text))
            lead = top[np.append(True, np.diff(text[top]) != 0)]
            good = np.unique(word[lead][(toxic & fit)[text[lead]] & (value[word[lead]] > -9)])
            if np.sum(in_toxic[good] > 1) > 20:
                good = good[in_toxic[good] > 1]
            clean = np.flatnonzero(in_clean > 0)
            hard = clean[np.argsort(-self._words(parts)[clean])[:1200]]
            bad = np.concatenate([hard, rng.choice(clean, min(len(clean), 800), replace=False)])
            if not len(good) or not len(bad):
                break
            self._fit(parts, good, bad, landmarks, in_toxic)
        worst = parts.worst(self._words(parts))
        balance = ~fit * np.where(toxic, 1 / max(n_toxic, 1), 2 / max(n_clean, 1))
        self.line = np.array([4.0, 0.0])

        def gradients(line):
            error = (sigmoid(line[0] * worst + line[1]) - toxic) * balance
            return [np.array([error @ worst, error.sum()]) + 1e-4 * line]

        descend([self.line], gradients, 400, 0.05)

    def _words(self, parts: Parts) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, parts.key), len(self.keys) - 1)
        equal = np.where(self.keys[at] == parts.key, self.extra[at], 0)
        return parts.dot(self.table) + equal + self.offset

    def _fit(self, parts: Parts, good, bad, landmarks, in_toxic) -> None:
        half = landmarks // 2
        marks = np.concatenate([good[np.argsort(-in_toxic[good], kind="stable")[:half]], bad[:half]])
        marks = marks[np.unique(parts.key[marks], return_index=True)[1]]
        basis, keys = parts.dense(marks), parts.key[marks]
        values, vectors = np.linalg.eigh((1 - _EQUAL) * basis @ basis.T + _EQUAL * np.eye(len(marks)))
        root = vectors / np.sqrt(np.maximum(values, 1e-2))
        chosen = np.concatenate([good, bad])
        kernel = np.concatenate([parts.dense(chosen[i:i + 100]) @ basis.T for i in range(0, len(chosen), 100)])
        kernel = (1 - _EQUAL) * kernel + _EQUAL * (parts.key[chosen][:, None] == keys)
        x, y = kernel @ root, np.where(np.arange(len(chosen)) < len(good), 1.0, -1.0)
        share = np.where(y > 0, 0.5 / len(good), 0.5 / len(bad))
        plane, offset = np.zeros(x.shape[1]), np.zeros(1)

        def gradients(plane, offset):
            short = np.maximum(0, 1 - y * (x @ plane + offset)) * y * share
            return [1e-3 * plane - x.T @ short, np.array([-short.sum()])]

        descend([plane, offset], gradients, 400, 0.05)
        weight = root @ plane
        self.table, self.offset = (1 - _EQUAL) * basis.T @ weight, float(offset[0])
        self.keys, self.extra = keys, _EQUAL * weight

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = Parts(texts)
        return sigmoid(self.line[0] * parts.worst(self._words(parts)) + self.line[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", sample_per_label: int = 800) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is toxic.

    Words are compared by the short letter sequences that they share, gaps allowed, so an insult is
    also known with other endings or with characters or spaces put in. Only documents carry labels (0 or 1, in
    ``labels``): all sentences of a clean one teach clean words, and of a toxic one the word that
    looks most toxic counts, found anew in each round. At most ``sample_per_label`` documents of each
    label are used for learning.

    NULL texts count as empty and score low; rows with a NULL label teach nothing; repeated rows
    score alike. Without labelled rows of both kinds every score is 0. A column ``score`` is replaced.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, text_col, sample_per_label, [0, 1])
    if sample["label"].nunique() < 2:
        return docs.withColumn("score", F.lit(0.0))
    return score_texts(docs, ToxicityModel(list(sample["text"]), sample["label"].to_numpy()), text_col, "score")
