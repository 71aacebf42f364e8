"""The operators with their usual parameters over the tables of one folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm import (decontamination, exact_dedup, language_model, line_dedup, mixing,
                            personal_data, quality, similar_texts, toxicity)
from ingestflow.llm import repeated_spans as spans
from ingestflow.storage import read_table


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"),
                                      read_table(spark, sf_dir, "benchmark"))


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many lines go because an earlier document has them, and what stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the group of documents it is linked with by similar five-word shingles."""
    return similar_texts.similar_groups(read_table(spark, sf_dir, "documents"))


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words lie in long repeated sequences, and what stays without them."""
    return spans.remove_repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _scored(spark: SparkSession, sf_dir: str, score: Callable, folds: int, fold: int) -> DataFrame:
    """Documents with a score learned from the labelled ones outside of one fold."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    return score(docs, read_table(spark, sf_dir, "labels").where(~held_out)).select("doc_id", held_out.alias("held_out"), "score",
                                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the quality score of its text; a quarter is kept out of the learning."""
    return _scored(spark, sf_dir, quality.score_quality, 4, 2)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the toxicity score of its text; a third is kept out of the learning."""
    return _scored(spark, sf_dir, toxicity.score_toxicity, 3, 1)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its probability under a model of nine tenths of the corpus."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 10 != 0).alias("train"))
    return language_model.score_by_language_model(docs, "train").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


#: Shares of the training mix by language.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to train on each document for the mix to meet the languages' target shares."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return mixing.mix_to_targets(docs, docs, LANGUAGE_SHARES).drop("text")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much personal data its text holds and where."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s.kind.isin(*kinds))

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.CERTAIN),
                        F.sha2(joined(of(*personal_data.CERTAIN)), 256).alias("base_sha256"),
                        joined(F.col("personal_data")).alias("spans"))
