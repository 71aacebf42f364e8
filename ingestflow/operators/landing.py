"""Drop folders and the landing zone: manifests, run order, new files, markers and copies.

A simulator run drops ``<drop_root>/<run>/<entity>.csv`` (or ``<run>/<entity>/part-*.csv``); landing
files each CSV as ``<landing_root>/<entity>/<run>_<entity>.csv`` so that one folder per entity
collects every run. Listings are DataFrames (``path, modification_time, length``), so planning is
a set of joins; the copies themselves run on executors.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice

import pandas as pd
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.operators.paths import file_name, run_parts, run_time
from ingestflow.storage import publish, storage_of, write_text

DROP_ROOT = "/data/output/csv/"
LANDING_ROOT = "/data/landing/"
MARKER = "data_quality_output/SUCCESS.txt"
#: Landed files that get their names at the same time.
PUBLISHERS = 32


def file_manifest(listing: DataFrame, drop_root: str = DROP_ROOT) -> DataFrame:
    """One row per listed path with run id, entity, file name, size, time and CSV/marker flags."""
    parts = run_parts("path", drop_root)
    name = file_name("path")
    return listing.select("path", parts["run_id"].alias("run_id"), parts["entity"].alias("entity"),
                          name.alias("file_name"), "length", "modification_time",
                          name.endswith(".csv").alias("is_csv"),
                          F.coalesce(parts["relative"] == MARKER, F.lit(False)).alias("is_marker"))


def order_runs(listing: DataFrame, drop_root: str = DROP_ROOT) -> DataFrame:
    """Runs with their time (from the folder name), file count and rank, earliest first."""
    from ingestflow.operators.ordering import global_rank

    runs = (listing.select(run_parts("path", drop_root)["run_id"].alias("run_id"))
                   .filter(F.col("run_id").isNotNull())
                   .groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
                   .withColumn("run_time", run_time("run_id")))
    ranked = global_rank(runs, [F.col("run_time").asc_nulls_last(), F.col("run_id").asc()])
    return ranked.select("run_id", "run_time", "files", F.col("rank").cast("int").alias("run_rank"))


def landing_candidates(listing: DataFrame, drop_root: str = DROP_ROOT, landing_root: str = LANDING_ROOT) -> DataFrame:
    """CSV sources of the drop with their landing destination and run time."""
    parts = run_parts("path", drop_root)
    name = file_name("path")
    lr = landing_root.rstrip("/")
    dest = F.when(parts["direct"],
                  F.concat_ws("", F.lit(lr + "/"), parts["entity"], F.lit("/"), parts["run_id"], F.lit("_"), parts["entity"], F.lit(".csv"))
                  ).otherwise(
                  F.concat_ws("", F.lit(lr + "/"), parts["entity"], F.lit("/"), parts["run_id"], F.lit("_"), parts["entity"], F.lit("_"), name))
    src = listing.select(F.col("path").alias("source_path"), parts["run_id"].alias("run_id"),
                         parts["entity"].alias("entity"), parts["relative"].alias("_rel"), name.alias("_name"),
                         dest.alias("destination_path"), "length", "modification_time")
    return (src.filter(F.col("run_id").isNotNull() & F.col("_name").endswith(".csv")
                       & ~F.col("_rel").startswith("data_quality_output/"))
               .drop("_rel", "_name")
               .withColumn("run_time", run_time("run_id")))


def new_files(listing: DataFrame, landed: DataFrame, drop_root: str = DROP_ROOT, landing_root: str = LANDING_ROOT) -> DataFrame:
    """Sources whose landing destination is not already present (paths compared exactly)."""
    cands = landing_candidates(listing, drop_root, landing_root)
    present = landed.select(F.col("path").alias("destination_path"))
    return cands.join(present, "destination_path", "left_anti")


def landing_plan(listing: DataFrame, landed: DataFrame, drop_root: str = DROP_ROOT, landing_root: str = LANDING_ROOT) -> DataFrame:
    """New files to copy, one source per destination (the smallest source path wins)."""
    fresh = new_files(listing, landed, drop_root, landing_root)
    first = fresh.groupBy("destination_path").agg(F.min("source_path").alias("source_path"))
    return fresh.join(first, ["destination_path", "source_path"], "left_semi")


def pending_runs(listing: DataFrame, drop_root: str = DROP_ROOT) -> DataFrame:
    """Runs without a processed marker, with their time and number of CSV files."""
    parts = run_parts("path", drop_root)
    files = listing.select(parts["run_id"].alias("run_id"), parts["relative"].alias("rel"),
                           file_name("path").alias("name")).filter(F.col("run_id").isNotNull())
    marked = files.filter(F.col("rel") == MARKER).select("run_id").distinct()
    runs = files.groupBy("run_id").agg(F.count_if(F.col("name").endswith(".csv")).alias("csv_files"))
    return runs.join(marked, "run_id", "left_anti").select("run_id", run_time("run_id").alias("run_time"), "csv_files")


def mark_run_processed(spark: SparkSession, drop_root: str, run_id: str) -> str:
    """Write the processed marker of one run; later selections skip it."""
    path = f"{drop_root.rstrip('/')}/{run_id}/{MARKER}"
    write_text(spark, path, "")
    return path


def mark_finished_runs(status: DataFrame, source_root: str = "", drop_root: str = DROP_ROOT) -> None:
    """Mark every run whose files are all landed; runs with a missing file stay pending."""
    runs = status.groupBy("run_id").agg(F.count_if(F.col("status") == "missing").alias("missing"))
    for row in runs.where("missing = 0").toLocalIterator():
        mark_run_processed(status.sparkSession, source_root + drop_root, row["run_id"])


def hidden_path(path: str) -> str:
    """Where a file lies while it is being copied; Spark's readers skip such names."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/._copying_{name}"


def _copy_hidden(source_root: str, destination_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (sources, source_base), (landing, landing_base) = storage_of(source_root), storage_of(destination_root)

        def copy(source: str, destination: str) -> str:
            source, destination = source_base + source, landing_base + destination
            if sources.get_file_info(source).type != FileType.File:
                return "missing"
            if landing.get_file_info(destination).type != FileType.NotFound:
                return "exists"
            landing.create_dir(destination.rpartition("/")[0], recursive=True)
            with (sources.open_input_stream(source) as data,
                  landing.open_output_stream(hidden_path(destination)) as copied):
                shutil.copyfileobj(data, copied, 1 << 20)
            return "copied"

        for pdf in batches:
            yield pdf.assign(status=[copy(*paths) for paths in zip(pdf["source_path"], pdf["destination_path"])])
    return run


def land_files(plan: DataFrame, status_path: str, source_root: str = "", destination_root: str = "") -> DataFrame:
    """Copy planned files and return the plan with a ``status`` per file, stored at ``status_path``:
    copied, exists (left alone) or missing.

    Executors copy all files at once under hidden names. Then the files appear in run-time order: each
    gets its run's time, so that later runs win downstream, and its name. That takes two calls a file and
    no data, and the files of one run get theirs at the same time. After a crash, landing again repeats what hadn't appeared yet.
    ``source_root`` and ``destination_root`` are put before the listed paths. Sources never change.
    """
    spark = plan.sparkSession
    columns = plan.select("run_id", "entity", "source_path", "destination_path", "length", "run_time")
    schema = T.StructType([*columns.schema.fields, T.StructField("status", T.StringType())])
    (columns.repartition("destination_path").mapInPandas(_copy_hidden(source_root, destination_root), schema)
            .write.mode("errorifexists").parquet(status_path))
    status = spark.read.parquet(status_path)
    copied = (status.where("status = 'copied'").withColumn("time", F.unix_millis("run_time"))
                    .orderBy(F.col("run_time").asc_nulls_last(), "run_id", "source_path"))

    def appear(row) -> None:
        destination = destination_root + row["destination_path"]
        publish(spark, hidden_path(destination), destination, row["time"])

    with ThreadPoolExecutor(PUBLISHERS) as pool:
        for _, files in groupby(copied.select("run_id", "destination_path", "time").toLocalIterator(), lambda row: row["run_id"]):
            while some := list(islice(files, 100 * PUBLISHERS)):
                list(pool.map(appear, some))
    return status
