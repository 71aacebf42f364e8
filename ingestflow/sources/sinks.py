"""Writing tables: clustered layouts, per-batch appends and CSV run exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows range-partitioned and sorted on ``by`` so that equal keys sit together in few files.

    Range partitioning samples the keys to size the partitions; a row hash after the keys lets
    one very large key (a huge source file) continue over neighbouring partitions instead of
    filling one task, while rows stay ordered by key across and within files.
    """
    cols = [F.col(c) for c in by]
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_spread")
    return (df.withColumn("_spread", spread).repartitionByRange(*cols, F.col("_spread"))
              .sortWithinPartitions(*cols, "_spread").drop("_spread"))


def clustered_write(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    clustered(df, by).write.mode(mode).parquet(path)


def append_batch(df: DataFrame, table_path: str, batch_id: int, cluster_by: Sequence[str] = ()) -> None:
    """Write one micro-batch as ``batch_id=<id>`` under the table; a replay overwrites it."""
    out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
    out.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
                     "nullValue": "", "emptyValue": '""'}


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; fields with commas, quotes or line breaks are quoted, quotes doubled."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    # A NULL is written as nothing and empty text as two quotes, so no text may stand for NULL here.
    options = CSV_WRITE_OPTIONS | {"multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": "\x00"}
    return (spark.read.schema(schema).options(**options)
                 .csv(path))
