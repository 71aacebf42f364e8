"""Join documents whose sets of word shingles are alike (Jaccard similarity)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.components import components
from ingestflow.llm.scratch import Scratch, broadcast_if_small
from ingestflow.llm.words import hash_words, mix, pieces, shingles

#: Slots of the table that estimates how common a shingle is; its size doesn't grow with the data.
SLOTS = 1 << 18
#: Bits of the signature that bounds the difference of two sets.
BITS = 256


def _slot_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall in each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                values = shingles(hash_words(piece.column("text")), size)[1]
                total += np.bincount((values % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    summed = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[summed["slot"]] = summed["n"]
    return counts


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: size and hash of its shingle set, parity bits, and its rarest shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(_slot_counts(docs, size))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                text, values = shingles(hash_words(piece.column("text")), size)
                n_texts = piece.num_rows
                n = np.bincount(text, minlength=n_texts)
                starts = np.cumsum(n) - n
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
                parity = np.bincount(text * BITS + (values >> np.uint64(56)).astype(np.int64),
                                     minlength=n_texts * BITS).reshape(n_texts, BITS) & 1
                bits = np.packbits(parity.astype(np.uint8), axis=1).view(np.int64)
                common = counts.value[(values % np.uint64(SLOTS)).astype(np.int64)]
                order = np.lexsort((values, common, text))
                # Sets as similar as asked for share one of this many rarest shingles.
                head = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                rare = order[np.arange(len(text)) - starts[text] < head[text]]
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), piece.column("mark"), pa.array(n),
                    pa.array((sums[starts + n] - sums[starts]).view(np.int64)),
                    *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(BITS // 64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(head)]), pa.int32()),
                                             pa.array(values[rare].view(np.int64)))],
                    ["id", "mark", "n", "set_hash", "bits0", "bits1", "bits2", "bits3", "rare"])

    return docs.mapInArrow(profile, "id long, mark long, n long, set_hash long, bits0 long, "
                                    "bits1 long, bits2 long, bits3 long, rare array<long>")


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, by their sizes and parity bits.

    The sizes give the least overlap of similar sets, hence the largest difference; every odd bit
    in which the signatures differ stands for at least one shingle that only one set has.
    """
    size_a, size_b = F.col("a.n"), F.col("b.n")
    differ = sum((F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}")))
                  for i in range(BITS // 64)), F.lit(0))
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & (differ * (100 + percent) <= (100 - percent) * (size_a + size_b)))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch,
              name: str) -> DataFrame:
    """Those of the written, distinct ``a, b`` pairs whose texts really are similar."""
    ids = scratch.table(f"{name}-ids", pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = docs.select("id", "text").join(broadcast_if_small(ids), "id", "left_semi")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text_a"):
                keys, counts = [], []
                for column in ("text_a", "text_b"):
                    row, values = shingles(hash_words(piece.column(column)), size)
                    counts.append(np.bincount(row, minlength=piece.num_rows))
                    keys.append((row, values))
                row = np.concatenate([keys[0][0], keys[1][0]])
                values = np.concatenate([keys[0][1], keys[1][1]])
                order = np.lexsort((values, row))
                row, values = row[order], values[order]
                twice = (row[1:] == row[:-1]) & (values[1:] == values[:-1])
                shared = np.bincount(row[1:][twice], minlength=piece.num_rows)
                keep = pa.array(100 * shared >= percent * (counts[0] + counts[1] - shared))
                yield piece.select(["a", "b"]).filter(keep)

    joined = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
              .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))
    return scratch.table(name, joined.select("a", "b", "text_a", "text_b")
                         .mapInArrow(similar, "a long, b long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Two documents link when their sets of ``shingle_words``-word shingles (ASCII lower case) have a
    Jaccard similarity of at least ``percent`` / 100. A text with fewer words is one shingle; a text
    without words links with nothing.

    1. Every set lists its shingles from rare to common, by counts over all documents. Similar sets
       share a shingle among the first of each, so only those (the prefix) are joined. Documents with
       equal sets go on as one.
    2. In each prefix shingle's group every document is compared with one other, the one where the
       shingle comes first. That links most of a large group with few comparisons.
    3. Documents of one group that are still apart are then paired, if their sizes, the shingle's
       positions in both and the sets' signatures allow the similarity.
    4. Every pair is verified once, on the whole texts. So no link between components is missed.

    Ids must be integers; a NULL id links with nothing and keeps a NULL component. Rows that share
    an id link with each other if they have words, however different they are. Other columns are
    ignored, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "similar-texts")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"))
    profiles = scratch.table("profiles", _profiles(docs, shingle_words, percent))
    known = profiles.where(F.col("id").isNotNull() & (F.col("n") > 0))

    same = scratch.table("same", known.groupBy("n", "set_hash").agg(F.min("id").alias("leader")))
    leaders = scratch.table("leaders", known.join(same, ["n", "set_hash"]).where(
        F.col("id") == F.col("leader")).dropDuplicates(["id", "set_hash"]).drop("leader", "set_hash", "mark"))
    slim = leaders.drop("rare")
    rare = leaders.select("id", "n", F.posexplode("rare").alias("at", "shingle"))
    shared = scratch.table("shared", rare.groupBy("shingle").agg(
        F.count("*").alias("members"), F.min_by("id", F.struct("at", "id")).alias("first"))
        .where(F.col("members") > 1).drop("members"))
    groups = scratch.table("groups", rare.join(shared, "shingle"))

    def checked(pairs: DataFrame) -> DataFrame:
        return (pairs.join(slim.select(F.col("id").alias("a"), F.struct("*").alias("sa")), "a")
                .join(slim.select(F.col("id").alias("b"), F.struct("*").alias("sb")), "b")
                .select("a", "b", F.col("sa"), F.col("sb")))

    def allowed(pairs: DataFrame) -> DataFrame:
        both = checked(pairs).select(F.col("a").alias("id_a"), F.col("b").alias("id_b"),
                                     F.col("sa").alias("a"), F.col("sb").alias("b"))
        return both.where(_may_link(percent)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()

    # An id with several sets ties their groups together.
    several = scratch.table("several", known.groupBy("id").agg(
        F.min("set_hash").alias("low"), F.max("set_hash").alias("high")).where("low < high").select("id"))
    ties = known.join(broadcast_if_small(several), "id", "left_semi").join(same, ["n", "set_hash"]).select(
        F.col("id").alias("a"), F.col("leader").alias("b")).distinct()

    stars = groups.where(F.col("id") != F.col("first")).select(
        F.greatest("id", "first").alias("a"), F.least("id", "first").alias("b")).distinct()
    tried = scratch.table("star-pairs", allowed(stars))
    links = scratch.table("links", _verified(tried, docs, shingle_words, percent, scratch, "stars").unionByName(ties))
    label = components(links, scratch, "star-components")

    labelled = scratch.table("labelled", groups.select("shingle", "id", "n", "at").join(
        label, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                            ).where(F.col("low") < F.col("high")).select("shingle")
    apart = scratch.table("apart", labelled.join(mixed, "shingle", "left_semi").join(
        slim, ["id", "n"]))
    a, b = apart.alias("a"), apart.alias("b")
    least_overlap = F.col("a.n") + F.col("b.n")
    after = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    rest = (a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.component") < F.col("b.component"))
                   & (after * (100 + percent) >= percent * least_overlap) & _may_link(percent))
            .select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = _verified(scratch.table("rest-pairs", rest), docs, shingle_words, percent, scratch, "rest")
    label = scratch.table("components", components(links.unionByName(more), scratch, "all-components"))

    placed = same.join(label, same.leader == label.id, "left").select(
        "n", "set_hash", F.coalesce("component", "leader").alias("component"))
    return (profiles.join(placed, ["n", "set_hash"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
