"""Typed stage tables, kept by a stream that reads each bronze table from where it last stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.parse import parse_stage
from ingestflow.plans.pipelines import land_lines
from ingestflow.sources.files import RAW_LINES
from ingestflow.specs import TableSpec, bundled_spec
from ingestflow.storage import make_dir, workspace
from ingestflow.streaming.bronze import refresh_entity, stream_bronze
from ingestflow.streaming.control import run_available
from ingestflow.streaming.replay import stream_arrivals


def refresh_stage(spark: SparkSession, spec: TableSpec, bronze_root: str, path: str) -> DataFrame:
    """Append the bronze lines not yet parsed to the stage table at ``path``; all of its rows."""
    staged = parse_stage(stream_bronze(spark, bronze_root, spec.name), spec)
    make_dir(spark, path)
    run_available(staged.writeStream.format("parquet").option("path", path)
                        .option("checkpointLocation", f"{path.rstrip('/')}_checkpoint"))
    return spark.read.schema(staged.schema).parquet(path)


def stage_from_lines(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Stage rows of one entity from its landed lines, by way of bronze, with the file's path and time."""
    work, spec = workspace(spark, f"{entity}-stage"), bundled_spec(entity)
    land_lines(spark, root, f"{work}/landing", entities=[entity])
    refresh_entity(stream_arrivals(spark, f"{work}/landing/_entity={entity}", RAW_LINES),
                   f"{work}/bronze/{entity}", f"{work}/bronze/_checkpoints/{entity}")
    return refresh_stage(spark, spec, f"{work}/bronze", f"{work}/stage").select(
        F.col("file_metadata.file_path").alias("file_path"),
        F.col("file_metadata.file_modification_time").alias("file_modification_time"), *spec.column_names)


def patients_stage_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed patient rows parsed by position from bronze."""
    return stage_from_lines(spark, root, "patients")


def encounters_stage_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed encounter rows parsed by position from bronze."""
    return stage_from_lines(spark, root, "encounters")


def conditions_stage_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed condition rows parsed by position from bronze."""
    return stage_from_lines(spark, root, "conditions")


def medications_stage_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed medication rows parsed by position from bronze."""
    return stage_from_lines(spark, root, "medications")


def claims_transactions_stage_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed claim transactions parsed by position from bronze. Their files' header starts with 'ID,',
    which is no header prefix, so header lines become junk rows."""
    return stage_from_lines(spark, root, "claims_transactions")
