"""Landed files as streams of lines with lineage, and CSV files read by header."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from ingestflow.storage import make_dir

#: Lineage of every landed line: the source file's path, name, size, block and modification time.
FILE_METADATA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("file_size", T.LongType()), T.StructField("file_block_start", T.LongType()),
    T.StructField("file_block_length", T.LongType()), T.StructField("file_modification_time", T.TimestampType()),
])
RAW_LINES = T.StructType([T.StructField("file_metadata", FILE_METADATA), T.StructField("value", T.StringType())])


def file_lineage(df: DataFrame) -> DataFrame:
    """Add ``file_metadata`` from Spark's hidden ``_metadata`` column (six fields by name)."""
    md = F.col("_metadata")
    return df.withColumn("file_metadata", F.struct(
        md["file_path"].alias("file_path"), md["file_name"].alias("file_name"), md["file_size"].alias("file_size"),
        md["file_block_start"].alias("file_block_start"), md["file_block_length"].alias("file_block_length"),
        md["file_modification_time"].alias("file_modification_time")))


def unseen_files(spark: SparkSession) -> DataStreamReader:
    """A stream reader that takes every file once, however old: a copy may have lost its file time,
    and Spark would skip files much older than the newest one."""
    return spark.readStream.option("maxFileAge", "1000000d")


def ingest_lines(spark: SparkSession, path: str, streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` as one ``value`` row per line with ``file_metadata`` lineage.

    Lines split on ``\\n`` only, so a CRLF line keeps its ``\\r`` and blank lines stay rows.
    """
    reader = unseen_files(spark) if streaming else spark.read
    reader = reader.option("lineSep", "\n")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path)
    return file_lineage(lines).select("file_metadata", "value")


def resource_list(names: str | Iterable[str]) -> list[str]:
    """A comma-separated list of entity names, trimmed, empty items dropped."""
    items = names.split(",") if isinstance(names, str) else list(names)
    return [n.strip() for n in items if n and n.strip()]


def resource_path(root: str, name: str, sub_path: str | None = None) -> str:
    """``root[/sub_path]/name``; an empty sub path counts as absent."""
    parts = [root.rstrip("/")]
    if sub_path and sub_path.strip("/"):
        parts.append(sub_path.strip("/"))
    parts.append(name)
    return "/".join(parts)


def infer_csv_schema(spark: SparkSession, path: str) -> T.StructType:
    """Infer a CSV schema once, in batch (streams cannot infer): header, inferred types, trimmed."""
    return (spark.read.option("header", True).option("inferSchema", True)
                 .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
                 .option("escape", '"').csv(path).schema)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, mode: str = "FAILFAST",
               streaming: bool = True, corrupt_column: str | None = None) -> DataFrame:
    """CSV files by header with a fixed (inferred once) schema, strict parsing and trimming.

    ``enforceSchema=False`` checks each file's header against the schema, so a file whose columns
    are reordered fails instead of silently swapping values. With ``mode="PERMISSIVE"`` and a
    ``corrupt_column`` in the schema, malformed rows keep their raw text there.
    """
    schema = schema or infer_csv_schema(spark, path)
    reader = unseen_files(spark) if streaming else spark.read
    reader = (reader.schema(schema).option("header", True).option("enforceSchema", False).option("mode", mode)
                    .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
                    .option("escape", '"').option("multiLine", False))
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return file_lineage(reader.csv(path))


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended to a Parquet table folder since the last checkpointed read; none before its first batch."""
    make_dir(spark, path)
    return unseen_files(spark).schema(schema).parquet(path)

