"""Clean a corpus for training: toxic documents, shared lines, near-duplicates and benchmark leaks
go, and what stays is weighed to the languages' target shares.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last return the
columns of ``docs``. A NULL or empty text is a clean document and stays; so do rows that share an id,
unless the id goes. ``run`` writes each stage's result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.decontamination import find_leaks
from ingestflow.llm.line_dedup import drop_shared_lines
from ingestflow.llm.mixing import mix_to_targets
from ingestflow.llm.queries import LANGUAGE_SHARES
from ingestflow.llm.scratch import Scratch
from ingestflow.llm.similar_texts import similar_groups
from ingestflow.llm.toxicity import score_toxicity
from ingestflow.storage import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are toxic at a score of 0.7 or more. A column ``score`` of theirs stays."""
    scored = score_toxicity(docs.withColumnsRenamed({"score": "_own_score"}), read_table(spark, sf_dir, "labels")).where("score < 0.7")
    return scored.drop("score").withColumnsRenamed({"_own_score": "score"}).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one has."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(
        *docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of similar documents the one with the smallest id."""
    others = similar_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark passage."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def weigh_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with how often to train on it."""
    return mix_to_targets(docs, docs, LANGUAGE_SHARES)


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("language mix", weigh_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of a folder."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = scratch.table(f"stage-{step}", stage(spark, docs, sf_dir))
    return docs
