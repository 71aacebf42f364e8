"""Text quality by attention over passages (multiple-instance learning)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.passages import WIDTH, WORD_WIDTH, encode_passages
from ingestflow.llm.training import descend, labelled_sample, sigmoid
from ingestflow.llm.words import pieces


def scramble(text: str, seed: int = 1) -> str:
    """The text with all characters but white space in random order."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    inked = np.flatnonzero(~np.isin(codes, [0x20, *range(0x09, 0x0E)]))
    codes[inked] = np.random.default_rng(seed).permutation(codes[inked])
    return codes.tobytes().decode("utf-32-le")


def _forward(vectors: np.ndarray, text: np.ndarray, n_texts: int, encoder, gate, look, weigh, out):
    """Scores of the texts, with what the gradients need."""
    hidden = np.tanh(vectors @ encoder.astype(np.float32))
    seen, opened = np.tanh(hidden @ look), sigmoid(hidden @ gate)
    power = np.exp(np.clip((seen * opened) @ weigh, -20, 20))
    attention = power / np.bincount(text, power, minlength=n_texts)[text]
    pooled = np.zeros((n_texts, hidden.shape[1]))
    np.add.at(pooled, text, attention[:, None] * hidden)
    return hidden, seen, opened, attention, pooled, sigmoid(pooled @ out[:-1] + out[-1])


class QualityModel:
    """Gated attention over the encoded passages of a text, and a logistic score of their mean."""

    def __init__(self, texts: list[str], labels: np.ndarray, width: int = 24, steps: int = 250):
        vectors, text = encode_passages(pa.array(texts, pa.string()), words_too=True)
        self.mean, self.scale = vectors.mean(0), vectors.std(0) + 0.01
        self.scale[WIDTH:] = 0.1  # alike for all words, so that rare ones don't outweigh the others
        vectors -= self.mean
        vectors /= self.scale
        x, n, y = vectors, len(texts), np.asarray(labels, float)
        rng = np.random.default_rng(1)
        shapes = [(WORD_WIDTH, width), (width, width), (width, width), (width,), (width + 1,)]
        self.weights = [rng.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes]
        balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / n

        def gradients(encoder, gate, look, weigh, out):
            hidden, seen, opened, attention, pooled, score = _forward(
                x, text, n, encoder, gate, look, weigh, out)
            error = (score - y) * balance
            d_pooled = (error[:, None] * out[:-1])[text]
            along = (d_pooled * hidden).sum(1)
            mean_along = np.bincount(text, attention * along, minlength=n)
            d_power = attention * (along - mean_along[text])
            d_seen = d_power[:, None] * weigh * opened * (1 - seen**2)
            d_opened = d_power[:, None] * weigh * seen * opened * (1 - opened)
            d_hidden = attention[:, None] * d_pooled + d_seen @ look.T + d_opened @ gate.T
            d_out = np.append(pooled.T @ error, error.sum())
            found = [x.T @ (d_hidden * (1 - hidden**2)).astype(np.float32), hidden.T @ d_opened, hidden.T @ d_seen,
                     (seen * opened).T @ d_power, d_out]
            return [g + 1e-4 * w for g, w in zip(found, (encoder, gate, look, weigh, out), strict=True)]

        descend(self.weights, gradients, steps)

    def score(self, texts: pa.Array) -> np.ndarray:
        vectors, text = encode_passages(texts, words_too=True)
        return _forward((vectors - self.mean) / self.scale, text, len(texts), *self.weights)[-1]


def score_texts(docs: DataFrame, model, text_col: str, name: str) -> DataFrame:
    """``docs`` with the model's score of each whole text as column ``name``."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.score(piece.column("text")) for piece in pieces(
                pa.RecordBatch.from_arrays([batch], ["text"]))]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return docs.withColumn(name, score(F.coalesce(F.col(text_col), F.lit(""))))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", sample_per_label: int = 800) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is a good one.

    Every passage of a text is encoded; learned gated attention weighs the passages, so that a few
    telling ones can decide; their weighted mean is scored. Only documents carry labels (0 or 1, in
    ``labels``); at most ``sample_per_label`` of each are used for learning. So that words count and
    not just letters, scrambled copies of the good texts are learned as bad ones.

    NULL texts count as empty; rows with a NULL label teach nothing; repeated rows score alike. With
    no labelled row of either kind every score is 0.5. A column named ``score`` is replaced.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, text_col, sample_per_label, [0, 1])
    if sample["label"].nunique() < 2:
        return docs.withColumn("score", F.lit(0.5))
    scrambled = [new for old in sample["text"][sample["label"] == 1] if (new := scramble(old)) != old]
    labels = np.append(sample["label"].to_numpy(), np.zeros(len(scrambled)))
    return score_texts(docs, QualityModel([*sample["text"], *scrambled], labels), text_col, "score")
