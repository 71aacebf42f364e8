"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.scratch import Scratch
from ingestflow.llm.text import SPACES, ascii_lower, replace_columns


def _keys(text: Column) -> Column:
    """Per line its key: lower-cased, without white space at both ends."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(SPACES)))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``: the stretches between them
    are cut out and put together, which takes time in proportion to the lines."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(dropped) + 1), lambda i: F.slice(
        lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines taken out of the text, and the columns ``n_lines`` (before) and
    ``n_dropped``.

    Lines are split at line feeds and compared by their key: ASCII lower case, white space stripped.
    A key of at least ``min_chars`` characters found in at least ``min_documents`` documents keeps
    its lines only in the document with the smallest id. All other lines stay in their order.

    A NULL text is one empty line and comes back empty. Rows with equal ids count as documents of
    their own but all keep the lines that their id wins; NULL ids lose to any other. Columns of
    ``docs`` named like a result column are replaced, all others are passed through.
    """
    scratch = Scratch(docs.sparkSession, "shared-lines")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"))
    long_enough = F.char_length("key") >= min_chars

    shared = scratch.table("shared", rows
                           .select("id", F.explode(F.array_distinct(_keys(F.col("text")))).alias("key"))
                           .where(long_enough).select("id", F.md5("key").alias("key"))
                           .groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("keep"))
                           .where(F.col("n") >= min_documents).select("key", "keep"))
    dropped = (rows.select("id", "mark", F.posexplode(_keys(F.col("text"))).alias("at", "key"))
               .where(long_enough).select("id", "mark", "at", F.md5("key").alias("key"))
               .join(shared, "key").where(~F.col("id").eqNullSafe(F.col("keep")))
               .groupBy("id", "mark").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
               .withColumnsRenamed({"id": "of_id", "mark": "of_mark"}))

    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        F.xxhash64(text).alias("mark"))
    lines = F.split(F.coalesce(F.col("row").getField(text_col), F.lit("")), "\n")
    return (whole.join(dropped, F.col("id").eqNullSafe(F.col("of_id"))
                       & (F.col("mark") == F.col("of_mark")), "left")
            .withColumn("lines", lines)
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
            .select(*replace_columns("row", docs.columns, {
                text_col: F.array_join(_without(F.col("lines"), F.col("dropped")), "\n"),
                "n_lines": F.size("lines").cast("long"),
                "n_dropped": F.size("dropped").cast("long")})))
