"""Exact duplicates: frequent texts are settled by a broadcast, the rest by a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.scratch import Scratch


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = 0.001) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their SHA-256 digests are; a NULL text counts as empty. Of equal texts the
    largest id stays. A Misra-Gries pass lists every digest that holds more than ``support`` of all
    rows (and perhaps some others), at most ``1 / support`` of them. Their exact counts and winners
    are broadcast, so a text that fills a third of the corpus is never gathered in one task. All
    other digests are grouped and joined by shuffling.

    Rows that share the winning id all stay. A NULL id loses to any other; if all ids of a text are
    NULL, all of its rows stay. An empty table gives an empty result. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    digests = scratch.table("digests", docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256")))

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                               F.count("*").alias("group_size"))

    candidates = digests.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = F.broadcast(scratch.table("frequent", winners(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi"))))
    rest = digests.join(frequent, "text_sha256", "left_anti")
    settled = digests.join(frequent, "text_sha256").unionByName(
        rest.join(winners(rest), "text_sha256"))
    return settled.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
