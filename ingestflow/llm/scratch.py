"""Intermediate tables in the session's shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.storage import delete_own, workspace

#: Rows up to which a slim table (a few numbers a row) is sent to every executor.
BROADCAST_ROWS = 500_000


class Scratch:
    """Tables of one run. Each is written once, so that later steps neither recompute it nor depend
    on the executors that made it."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, workspace(spark, label)

    def table(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        df.write.options(**options).parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table of this run that no later step reads."""
        delete_own(self.spark, f"{self.folder}/{name}")


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a written slim table when it has at most ``rows`` rows; a larger one is
    joined by shuffling."""
    return F.broadcast(table) if table.count() <= rows else table
