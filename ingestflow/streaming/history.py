"""Keep every version of a record (SCD type 2) from the same stream that keeps silver current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestflow.operators.cdc import SEQ_TIME
from ingestflow.streaming.upsert import SilverFlow


class HistoryFlow(SilverFlow):
    """A silver flow whose rows are versions: one per key and sequence time, the newest file's.

    A late file adds its versions at their own time, so neither arrival order nor batching matters.
    """

    @property
    def row_keys(self) -> list[str]:
        return [*self.spec.pkeys, SEQ_TIME]

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def read_history(self) -> DataFrame:
        """Versions that changed something, each valid until the next one (``valid_to`` NULL: still valid)."""
        columns = self.spec.column_names
        in_time = Window.partitionBy(*self.spec.pkeys).orderBy(F.col("valid_from").asc_nulls_first())
        record = F.struct(*columns)
        return (self.read_versioned().withColumnRenamed(SEQ_TIME, "valid_from")
                .withColumn("_same", record.eqNullSafe(F.lag(record).over(in_time)))
                .where("NOT _same")
                .select(*columns, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")))

    def write_history(self) -> DataFrame:
        """Write the history table anew from all versions and return it."""
        self.read_history().write.mode("overwrite").parquet(self.history_path)
        return self.spark.read.parquet(self.history_path)
