"""Remove long word sequences that occur more than once, by compacting a De Bruijn graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.scratch import Scratch
from ingestflow.llm.words import Spans, hash_words, owners, pieces, text_bytes

#: Words of an anchor. Short enough for many windows to share one, long enough to be rare.
ANCHOR = 8
_PATHS = "id long, mark long, at int, n int, anchor long, path long"
_EDGES = "anchor long, path long, at int, edge long"


def _anchor_places(anchors: np.ndarray, width: int) -> np.ndarray:
    """Per position the place of the smallest of the ``width`` values from there on, leftmost first."""
    best, covered, last = np.arange(len(anchors)), 1, len(anchors) - 1
    while covered < width:
        step = min(covered, width - covered)
        other = best[np.minimum(np.arange(len(anchors)) + step, last)]
        best = np.where(anchors[other] < anchors[best], other, best)
        covered += step
    return best


def _paths(window: int):
    """Cut every text's edges (windows of ``window`` words) into paths: stretches of neighbours with
    the same anchor, the smallest hash of ``ANCHOR`` words in them."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = hash_words(piece.column("text"), lower=False)
                total, text = len(words.hashes), owners(words.first)
                edge = np.flatnonzero(np.arange(total) + window <= words.first[1:][text])
                if not len(edge):
                    continue
                spans = Spans(words.hashes)
                anchors = spans(np.arange(total - ANCHOR + 1), ANCHOR)
                place = _anchor_places(anchors, window - ANCHOR + 1)[edge]
                begins = np.ones(len(edge), bool)
                begins[1:] = (np.diff(place) != 0) | (np.diff(text[edge]) != 0)
                start = np.flatnonzero(begins)
                n = np.diff(start, append=len(edge))
                of, at = text[edge[start]], edge[start]
                yield pa.RecordBatch.from_arrays([
                    piece.column("id").take(pa.array(of)), piece.column("mark").take(pa.array(of)),
                    pa.array((at - words.first[of]).astype(np.int32)), pa.array(n.astype(np.int32)),
                    pa.array(anchors[place[start]].view(np.int64)),
                    pa.array(spans(at, n + window - 1).view(np.int64))],
                    ["id", "mark", "at", "n", "anchor", "path"])
    return find


def _edges(window: int):
    """The single edges of the paths listed in ``paths``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = hash_words(piece.column("text"), lower=False)
                listed = piece.column("paths")
                of = np.repeat(np.arange(piece.num_rows), listed.value_lengths().to_numpy())
                at, n, anchor, path = (x.to_numpy() for x in listed.flatten().flatten())
                row = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                edge = Spans(words.hashes)(words.first[of[row]] + at[row] + offset, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[row]), pa.array(path[row]), pa.array(offset.astype(np.int32)),
                     pa.array(edge.view(np.int64))], ["anchor", "path", "at", "edge"])
    return split


def _cut(window: int):
    """Take the words out of each text that the repeated edges in ``repeats`` cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, ends = text_bytes(piece.column("text"))
                data, texts, n_words, n_removed = data.tobytes(), [], [], []
                for row, repeats in enumerate(piece.column("repeats")):
                    words = data[ends[row]:ends[row + 1]].split()
                    n_words.append(len(words))
                    if repeats.is_valid and len(repeats):
                        at, edges = (x.to_numpy() for x in repeats.values.flatten())
                        path, offset = np.nonzero(edges[:, None] >> np.arange(window - ANCHOR + 1) & 1)
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, at[path] + offset, 1)
                        np.add.at(change, at[path] + offset + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    n_removed.append(n_words[-1] - len(words))
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"])
    return cut


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 35) -> DataFrame:
    """Per document ``doc_id``, ``text`` without repeated spans, ``n_words`` and ``n_removed``.

    A word goes when it lies in ``window`` words in a row that also start at another place, in the
    same document or another one. Words are taken as they are; those that stay are joined by spaces.

    Every window is an edge of a De Bruijn graph. Neighbouring edges with a common anchor form a
    path. An anchor met only once can't lie in a repeated window. Where an anchor always has the
    same path, the path doesn't branch and is repeated as a whole. Only where paths differ is one
    occurrence of each, found by its coordinates, split into edges to see which of them repeat.

    A NULL text has no words; shorter texts than a window keep all. Repeated rows repeat each other.
    Ids must be integers or NULL. Other columns are ignored. ``window`` may be 9 to 70 words.
    """
    if not ANCHOR < window <= ANCHOR + 62:
        raise ValueError(f"window must be {ANCHOR + 1} to {ANCHOR + 62} words, not {window}")
    scratch = Scratch(docs.sparkSession, "repeated-spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"))

    def at_text(found: DataFrame, how: str) -> DataFrame:
        """``docs`` with what was found in each."""
        found = found.withColumnsRenamed({"id": "of_id", "mark": "of_mark"})
        return docs.join(found, docs.id.eqNullSafe(found.of_id) & (docs.mark == found.of_mark), how)

    paths = scratch.table("paths", docs.mapInArrow(_paths(window), _PATHS))
    anchors = scratch.table("anchors", paths.groupBy("anchor").agg(
        F.count("*").alias("places"), (F.min("path") != F.max("path")).alias("branches"))
        .where(F.col("places") > 1).drop("places"))
    met = scratch.table("met", paths.join(anchors, "anchor"))
    scratch.drop("paths")

    branching = scratch.table("branching", met.where("branches").groupBy("anchor", "path").agg(
        F.count("*").alias("places"), F.min(F.struct("id", "mark", "at", "n")).alias("one")))
    single = branching.groupBy("one.id", "one.mark").agg(
        F.collect_list(F.struct("one.at", "one.n", "anchor", "path")).alias("paths"))
    edges = scratch.table("edges", at_text(single, "inner").select("text", "paths")
                          .mapInArrow(_edges(window), _EDGES))
    repeated = edges.groupBy("anchor", "edge").agg(F.count("*").alias("paths")).where("paths > 1")
    bits = edges.join(scratch.table("repeated", repeated), ["anchor", "edge"]).groupBy(
        "anchor", "path").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("edges"))
    some = scratch.table("some", branching.where("places = 1").select("anchor", "path").join(
        bits, ["anchor", "path"], "left").withColumn("edges", F.coalesce("edges", F.lit(0))))
    scratch.drop("edges")

    repeats = (met.join(some, ["anchor", "path"], "left")
               .withColumn("edges", F.coalesce("edges", F.expr("shiftleft(1L, n) - 1")))
               .where("edges != 0").groupBy("id", "mark")
               .agg(F.collect_list(F.struct("at", "edges")).alias("repeats")))
    return at_text(repeats, "left").select("id", "text", "repeats").mapInArrow(
        _cut(window), "doc_id long, text string, n_words long, n_removed long")
