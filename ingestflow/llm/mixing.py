"""Weigh documents so that a corpus meets target shares of domains that are only known softly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.passages import WIDTH, encode_passages
from ingestflow.llm.scratch import Scratch
from ingestflow.llm.training import descend, labelled_sample
from ingestflow.llm.words import hash_words, pieces


class DomainModel:
    """Multinomial logistic regression on a text's mean passage vector."""

    def __init__(self, texts: list[str], labels: list, domains: list, steps: int = 400):
        x, y = self._encode(pa.array(texts, pa.string())), np.array([[d == l for d in domains] for l in labels], float)
        self.mean, self.scale = x.mean(0), x.std(0) + 0.01
        x = (x - self.mean) / self.scale
        self.plane, self.offset = np.zeros((WIDTH, len(domains))), np.zeros(len(domains))
        share = 1 / (y.sum(0)[y.argmax(1)] * len(domains))

        def gradients(plane, offset):
            error = (self._softmax(x @ plane + offset) - y) * share[:, None]
            return [x.T @ error + 1e-3 * plane, error.sum(0)]

        descend([self.plane, self.offset], gradients, steps)

    @staticmethod
    def _encode(texts: pa.Array) -> np.ndarray:
        vectors, text = encode_passages(texts)
        start = np.flatnonzero(np.diff(text, prepend=-1))
        return np.add.reduceat(vectors, start) / np.bincount(text)[:, None]

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        power = np.exp(x - x.max(1, keepdims=True))
        return power / power.sum(1, keepdims=True)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        return self._softmax((self._encode(texts) - self.mean) / self.scale @ self.plane + self.offset)


def _domains_of(model: DomainModel, text_col: str) -> Column:
    """Per text ``n_tokens`` (words) and ``p``, the probability of each domain."""
    @F.arrow_udf("n_tokens long, p array<double>")
    def domains_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, found = [np.zeros(0, np.int64)], [np.zeros((0, len(model.offset)))]
            for piece in pieces(pa.RecordBatch.from_arrays([batch], ["text"])):
                counts.append(np.diff(hash_words(piece.column("text")).first))
                found.append(model.posteriors(piece.column("text")))
            p = np.concatenate(found)
            ends = pa.array(np.arange(len(p) + 1) * p.shape[1], pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(ends, pa.array(p.ravel()))],
                ["n_tokens", "p"])

    return domains_of(F.coalesce(F.col(text_col), F.lit("")))


def _rate(p: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after the descent's steps so far: each moves it along its domains and
    cuts it off at zero."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.lit([[float(x) for x in step] for step in steps]), F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - sum((F.get(p, F.lit(i)) * F.get(step, F.lit(i)) for i in range(len(steps[0]))), F.lit(0.0))))


def fit_rates(known: DataFrame, overlap: np.ndarray, target: np.ndarray, tolerance: float, max_steps: int) -> list[np.ndarray]:
    """The steps that lead from rates of 1 to the nonnegative least-squares fit.

    ``known`` has ``n_tokens`` and ``p`` per document, ``overlap`` the summed products of its domains.
    Step lengths follow Barzilai and Borwein; one that leads further away than the last ten is halved. The
    fit is done when the targets are met, or when a plain gradient step would hardly change a rate.
    """
    p, n = F.col("p"), F.col("n_tokens")
    plain = 1 / np.linalg.eigvalsh(overlap)[-1]
    size, now, steps, length = overlap.sum(), overlap.sum(1), [], plain
    distances = [float(np.sum((now - target) ** 2))]
    for _ in range(max_steps):
        if np.abs(now - target).sum() <= tolerance * target.sum():
            return steps
        step = length * (now - target)
        rates = known.select(n, p, _rate(p, steps).alias("old"), _rate(p, [*steps, step]).alias("new"),
                             _rate(p, [*steps, plain * (now - target)]).alias("plain"))
        *sums, moved, left = rates.agg(
            *(F.sum(n * F.col("new") * F.get(p, F.lit(i))) for i in range(len(target))),
            F.sum(n * (F.col("new") - F.col("old")) ** 2), F.sum(n * (F.col("plain") - F.col("old")) ** 2)).first()
        if left <= tolerance ** 2 * size:
            return steps
        sums = np.array(sums)
        distance = float(np.sum((sums - target) ** 2))
        if distance > max(distances[-10:]):
            length /= 2
            continue
        change = float(np.sum((sums - now) ** 2))
        length = moved / change if change else plain
        now = sums
        steps.append(step)
        distances.append(distance)
    raise RuntimeError(f"the mix didn't converge in {max_steps} steps")


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                   domain_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", total_tokens: float | None = None,
                   sample_per_domain: int = 500, tolerance: float = 1e-4, max_steps: int = 1000) -> DataFrame:
    """``docs`` with ``n_tokens``, ``rate`` and ``copies``: how often to train on each document.

    A classifier learned from ``labels`` (at most ``sample_per_domain`` documents per domain) gives
    each document a probability for each domain of ``targets``. A document read ``rate`` times adds
    its words to every domain by those. Rates of zero or more are fitted by projected gradient
    descent on the squared distance between the domains' expected words and their targets, starting
    from 1, until they no longer change; if ``max_steps`` don't suffice, an error is raised. A step needs
    a few sums over all documents; these are all the driver sees. Targets within reach take a handful of
    steps. Others are met as nearly as possible, which can take some hundred.

    ``total_tokens`` is the size of the mix in words. Unless given, it is the smallest at which no
    domain must be thinned out, so that every document is used. ``copies`` is ``rate`` rounded up or
    down by a fixed draw of the text, right on average. No row is dropped, also at 0 copies.

    NULL and empty texts have no words and don't count; rows with a NULL domain teach nothing but
    are weighed like others. Repeated rows are weighed alike. Domains without labelled documents are
    left out, and the other targets fill the mix. Without any, or without words, every rate is 1.
    Columns named like a result are replaced.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sample = labelled_sample(docs, labels, domain_col, id_col, text_col, sample_per_domain, list(targets))
    domains = [d for d in targets if (sample["label"] == d).any()]
    if not domains:
        count = F.size(F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")).cast("long")
        return docs.withColumns({"n_tokens": count, "rate": F.lit(1.0), "copies": F.lit(1).cast("long")})
    found = _domains_of(DomainModel(list(sample["text"]), list(sample["label"]), domains), text_col)
    named = scratch.table("named", docs.select("*", found.alias("_domains")))
    known = named.select("_domains.n_tokens", "_domains.p").where("n_tokens > 0")

    def totals(weights: list[Column]) -> np.ndarray:
        return np.array([x or 0.0 for x in known.agg(*(F.sum(F.col("n_tokens") * w) for w in weights)).first()])

    p = [F.get("p", F.lit(i)) for i in range(len(domains))]
    overlap = totals([a * b for a in p for b in p]).reshape(len(p), len(p))
    now = overlap.sum(1)
    weights = np.array([targets[d] for d in domains], float)
    weights /= weights.sum()
    target = weights * (total_tokens or (now / np.maximum(weights, 1e-12)).max())
    steps = fit_rates(known, overlap, target, tolerance, max_steps) if now.any() else []
    draw = F.pmod(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.lit(7)), F.lit(1 << 20)) / (1 << 20)
    rate = F.when(F.col("_domains.n_tokens") > 0, _rate(F.col("_domains.p"), steps)).otherwise(1.0)
    return (named.withColumns({"n_tokens": F.col("_domains.n_tokens"), "rate": rate})
            .withColumn("copies", F.floor(F.col("rate") + draw).cast("long")).drop("_domains"))
