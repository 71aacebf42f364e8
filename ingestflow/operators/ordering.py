"""Ordering operators: top-k with rank and newest-first event listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestflow.storage import workspace


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows under ``order_by`` with a 1-based ``rank``.

    The limit is the feature here (a top-k report). ``limit`` after ``orderBy`` becomes a
    per-task top-k followed by one merge of at most ``k * tasks`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def global_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Every row with its 1-based position under ``order_by`` (ties take consecutive ranks).

    A range-partitioned sort, per-partition row numbers and a broadcast of per-partition offsets
    (one small row per partition), so no single task holds the whole table. The sorted rows are
    written with their partition first: partition bounds are sampled, so counts and row numbers
    agree only when both come from the same sort.
    """
    # Identical rows tie on every column; the row id lets the range partitioner split such runs.
    full = [*order_by, F.col("_rid")]
    ordered = df.withColumn("_rid", F.monotonically_increasing_id()).orderBy(*full)
    placed = ordered.withColumn("_pid", F.spark_partition_id())
    folder = workspace(df.sparkSession, "rank")
    placed.write.parquet(folder)
    with_pid = df.sparkSession.read.schema(placed.schema).parquet(folder).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(*full)))
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (with_pid.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
                    .withColumn("rank", (F.col("_offset") + F.col("_pos")).cast("bigint"))
                    .drop("_pid", "_pos", "_offset", "_rid"))
