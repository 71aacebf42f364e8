"""Pipeline jobs: streamed bronze, stage and silver layers built from the staged and raw tables.

The staged tables and raw lines are history; these jobs replay that history as arrival files
(one per source file or ingest) and run the real incremental flows over it with checkpoints, so
what they return is what the maintained tables hold after every drop has been ingested.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.operators.parse import drop_headers, parse_stage
from ingestflow.operators.paths import folder
from ingestflow.plans.lines import stage_parse_sql as _stage_sql
from ingestflow.plans.expected_sql import silver_sql as _silver_sql
from ingestflow.sources.files import RAW_LINES
from ingestflow.sources.sinks import clustered_write, export_csv, read_exported_csv
from ingestflow.specs import TableSpec, bundled_spec
from ingestflow.storage import STAGED_ENTITIES, list_dirs, read_table, workspace
from ingestflow.streaming.bronze import ingest_resources, read_bronze, refresh_entity, stream_bronze
from ingestflow.streaming.replay import (land_arrivals, stream_arrivals, time_key, utc_now_run_id,
                                         write_arrivals, write_batches)
from ingestflow.streaming.upsert import BATCH, SilverFlow


# ---------------------------------------------------------------------------------------------
# Silver flows over staged history
# ---------------------------------------------------------------------------------------------

def replay_staged(staged: DataFrame, flow: SilverFlow, path: str, by: Column) -> Iterator[str]:
    """Let a staged table arrive again in the order of ``by``, each of its values as one batch of ``flow``.

    A refresh follows each landing. It takes one batch, or several neighbouring ones of a long history.
    """
    write_batches(staged, f"{path}/waiting", by, BATCH)
    for name in land_arrivals(staged.sparkSession, f"{path}/waiting", f"{path}/landed"):
        flow.run(stream_batches(staged, path))
        yield name


def stream_batches(staged: DataFrame, path: str) -> DataFrame:
    """The landed rows of :func:`replay_staged` with the numbers of their batches, as a stream."""
    schema = T.StructType([*staged.schema.fields, T.StructField(BATCH, T.LongType())])
    return stream_arrivals(staged.sparkSession, f"{path}/landed", schema)


def run_silver(spark: SparkSession, root: str, entity: str, spec: TableSpec | None = None,
               by: Column | None = None, work: str | None = None) -> SilverFlow:
    """Build silver, quarantine and the event log of one staged entity from all of its drops, one
    batch per ingest time (or per value of ``by``)."""
    work = work or workspace(spark, f"{entity}-flow")
    flow = SilverFlow(spark, spec or bundled_spec(entity), f"{work}/{entity}")
    by = time_key(F.col("ingest_time")) if by is None else by
    for _ in replay_staged(read_table(spark, root, entity), flow, f"{work}/arrivals/{entity}", by):
        pass
    return flow


def encounters_silver_upsert(spark, root):
    """Current encounters after streaming every staged drop through the silver flow (drop rules, newest version per key)."""
    return run_silver(spark, root, "encounters").read_silver()


def patients_silver_upsert(spark, root):
    """Current patients after streaming every staged drop through the silver flow (drop rules, newest version per key)."""
    return run_silver(spark, root, "patients").read_silver()


def conditions_silver_upsert(spark, root):
    """Current conditions after streaming every staged drop through the silver flow (drop rules, newest version per key)."""
    return run_silver(spark, root, "conditions").read_silver()


def medications_silver_upsert(spark, root):
    """Current medications after streaming every staged drop through the silver flow (drop rules, newest version per key)."""
    return run_silver(spark, root, "medications").read_silver()


def claims_transactions_silver_upsert(spark, root):
    """Current claims_transactions after streaming every staged drop through the silver flow (drop rules, newest version per key)."""
    return run_silver(spark, root, "claims_transactions").read_silver()


def encounters_quarantine(spark, root):
    """The append-only review table of staged encounters that failed a drop rule."""
    return run_silver(spark, root, "encounters").read_quarantine()


def late_file_upsert(spark, root):
    """Current encounters with the sequence and source file that won, after applying files in arrival order."""
    flow = run_silver(spark, root, "encounters")
    return flow.read_versioned().select(
        "encounter_id", F.col("_seq_time").alias("sequence_time"), F.col("_seq_file").alias("source_file"),
        "patient_id", "payer_id", "total_claim_cost", "payer_coverage")


def rows_by_batch(flow: SilverFlow) -> DataFrame:
    """Per batch that readers of a silver table merge: the rows it stored and how many are current."""
    stored = flow.read_stored().groupBy("batch_id").agg(F.count("*").alias("stored_rows"))
    current = flow.read_versioned().groupBy("batch_id").agg(F.count("*").alias("current_rows"))
    return stored.join(current, "batch_id", "left").na.fill(0, ["current_rows"])


def silver_layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored and still current per batch of the encounter silver table, to tell when a snapshot pays."""
    return rows_by_batch(run_silver(spark, root, "encounters"))


EVENT_DETAILS = ("flow_progress struct<status string, metrics struct<num_output_records bigint, "
                 "num_input_records bigint>, data_quality struct<dropped_records bigint, warned_records bigint, "
                 "expectations array<struct<name string, action string, passed_records bigint, failed_records bigint>>>, "
                 "source_files array<string>>")


def flow_metrics(events: DataFrame) -> DataFrame:
    """One row per flow_progress event written by a silver flow: counts and per-rule failures."""
    d = F.from_json("details", EVENT_DETAILS)["flow_progress"]
    return events.filter(F.col("event_type") == "flow_progress").select(
        "flow_name", "timestamp", d["source_files"].alias("source_files"),
        d["metrics"]["num_input_records"].alias("input_records"),
        d["metrics"]["num_output_records"].alias("output_records"),
        d["data_quality"]["dropped_records"].alias("dropped_records"),
        d["data_quality"]["warned_records"].alias("warned_records"),
        d["data_quality"]["expectations"].alias("expectations"))


def rule_failures(expectations_col: str, name: str):
    """Sum of failed_records of the rule named ``name`` in an expectations array column."""
    return F.aggregate(F.filter(F.col(expectations_col), lambda e: e["name"] == name),
                       F.lit(0).cast("bigint"), lambda acc, e: acc + e["failed_records"])


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per staged encounter file (one micro-batch each): rule failures, dropped and output rows, as logged."""
    flow = run_silver(spark, root, "encounters", by=F.md5("file_metadata.file_path"))
    m = flow_metrics(flow.read_events())
    return m.select(F.get(F.col("source_files"), 0).alias("file_path"), "input_records",
                    rule_failures("expectations", "claim_cost_present").alias("claim_cost_present_failed"),
                    rule_failures("expectations", "encounter_patient_present").alias("patient_present_failed"),
                    rule_failures("expectations", "encounter_id_present").alias("encounter_id_present_failed"),
                    "dropped_records", "output_records")


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the valid rows of each staged entity and quarantine the rejected ones; counts of both."""
    work = workspace(spark, "split")

    def split(entity: str) -> DataFrame:
        flow = SilverFlow(spark, bundled_spec(entity), f"{work}/{entity}")
        flow.process(read_table(spark, root, entity), batch_id=0)
        return flow_metrics(flow.read_events()).select(
            F.lit(entity).alias("dataset"), "input_records", F.col("output_records").alias("valid_records"),
            F.col("dropped_records").alias("rejected_records"))

    # The entities don't depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(STAGED_ENTITIES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(split, STAGED_ENTITIES))


# ---------------------------------------------------------------------------------------------
# Bronze over landed lines
# ---------------------------------------------------------------------------------------------

def land_lines(spark: SparkSession, root: str, path: str, entities=None) -> list[str]:
    """Replay raw lines as landed files: one arrival per source file, grouped by entity folder."""
    lines = read_table(spark, root, "raw_lines").withColumn("_entity", folder("file_metadata.file_path"))
    if entities is not None:
        lines = lines.filter(F.col("_entity").isin(*entities))
    write_arrivals(lines, path, F.md5("file_metadata.file_path"), group="_entity")
    return [name.removeprefix("_entity=") for name in list_dirs(spark, path)]


def _line_streams(spark: SparkSession, landed: str, names) -> dict[str, DataFrame]:
    return {n: stream_arrivals(spark, f"{landed}/_entity={n}", RAW_LINES) for n in names}


def _bronze_rows(spark: SparkSession, bronze: str, names) -> DataFrame:
    parts = [read_bronze(spark, bronze, n).select(F.lit(n).alias("entity"),
                                                   F.col("file_metadata.file_path").alias("file_path"),
                                                   F.col("file_metadata.file_modification_time").alias("file_modification_time"),
                                                   "value") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed file of every entity into its bronze table; return all bronze rows."""
    work = workspace(spark, "bronze")
    names = land_lines(spark, root, f"{work}/landing")
    ingest_resources(spark, _line_streams(spark, f"{work}/landing", names), ", ".join(names), f"{work}/bronze")
    return _bronze_rows(spark, f"{work}/bronze", names)


def incremental_refresh_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Two bronze refreshes over the same landed files: rows appended per refresh and entity."""
    work = workspace(spark, "rerun")
    names = land_lines(spark, root, f"{work}/landing")
    rows = []
    seen: dict[str, int] = {}
    for refresh in (1, 2):
        ingest_resources(spark, _line_streams(spark, f"{work}/landing", names), ", ".join(names), f"{work}/bronze")
        for n in names:
            b = read_bronze(spark, f"{work}/bronze", n)
            total = b.count()
            rows.append((refresh, n, total - seen.get(n, 0)))
            seen[n] = total
    return spark.createDataFrame(rows, "refresh int, entity string, rows_added bigint")


def clustered_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze lines written clustered by source file path, read back with their file and part."""
    path = f"{workspace(spark, 'clustered')}/bronze"
    lines = read_table(spark, root, "raw_lines").withColumn("entity", folder("file_metadata.file_path"))
    clustered_write(lines, path, ["file_metadata.file_path"])
    back = spark.read.parquet(path)
    return back.select("entity", F.col("file_metadata.file_path").alias("file_path"),
                       F.col("file_metadata.file_modification_time").alias("file_modification_time"), "value",
                       F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int").alias("part"))


def encounters_lines_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Landed encounter lines -> bronze -> typed stage by position -> drop rules -> current encounters."""
    work = workspace(spark, "lines-to-silver")
    spec = bundled_spec("encounters")
    land_lines(spark, root, f"{work}/landing", entities=["encounters"])
    stream = stream_arrivals(spark, f"{work}/landing/_entity=encounters", RAW_LINES)
    refresh_entity(stream, f"{work}/bronze/encounters", f"{work}/bronze/_checkpoints/encounters")
    staged = parse_stage(drop_headers(stream_bronze(spark, f"{work}/bronze", "encounters")), spec)
    flow = SilverFlow(spark, spec, f"{work}/encounters")
    flow.run(staged)
    return flow.read_silver()


# ---------------------------------------------------------------------------------------------
# CSV export of a run
# ---------------------------------------------------------------------------------------------

def run_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export each staged table's entity columns as headed CSV into a new run folder; report rows and header."""
    base = out or f"{workspace(spark, 'export')}/csv"
    run = f"{base}/{utc_now_run_id()}"
    rows = []
    for entity in STAGED_ENTITIES:
        spec = bundled_spec(entity)
        export_csv(read_table(spark, root, entity).select(*spec.column_names), f"{run}/{entity}")
        written = read_exported_csv(spark, f"{run}/{entity}", spec.schema).count()
        rows.append((entity, written, ",".join(spec.column_names)))
    return spark.createDataFrame(rows, "entity string, rows_written bigint, header string")



# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------

_HEADER = "(value LIKE 'Id,%' OR value LIKE 'START,%')"
_FOLDER = "regexp_extract(file_metadata.file_path, '([^/]*)/[^/]*$', 1)"


def _drop_pred(entity: str) -> str:
    drops = bundled_spec(entity).rules_for("drop")
    return " AND ".join(f"coalesce(({r.constraint}), false)" for r in drops) or "TRUE"


SILVER_UPSERT_SQL = {e: _silver_sql(e) for e in STAGED_ENTITIES}
_ENC = bundled_spec("encounters").column_names
LATE_FILE_UPSERT_SQL = f"""
SELECT encounter_id, file_metadata.file_modification_time AS sequence_time, file_metadata.file_path AS source_file,
       patient_id, payer_id, total_claim_cost, payer_coverage
FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY file_metadata.file_modification_time DESC NULLS LAST,
             file_metadata.file_path DESC NULLS LAST, ingest_time DESC NULLS LAST, {', '.join(f'"{c}" DESC NULLS LAST' for c in _ENC)}) AS _rn
      FROM encounters WHERE {_drop_pred('encounters')}) WHERE _rn = 1"""
BRONZE_LINE_INGEST_SQL = f"""
SELECT {_FOLDER} AS entity, file_metadata.file_path AS file_path, file_metadata.file_modification_time AS file_modification_time, value
FROM raw_lines WHERE NOT {_HEADER}"""
INCREMENTAL_REFRESH_RERUN_SQL = f"""
SELECT r.refresh::INT AS refresh, entity, CASE WHEN r.refresh = 1 THEN n ELSE 0 END::BIGINT AS rows_added
FROM (SELECT {_FOLDER} AS entity, count(*) FILTER (WHERE NOT {_HEADER}) AS n FROM raw_lines GROUP BY 1),
     (VALUES (1), (2)) r(refresh)"""
ENCOUNTERS_LINES_TO_SILVER_SQL = f"""
SELECT {', '.join(_ENC)} FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST,
         {', '.join(f'"{c}" DESC NULLS LAST' for c in _ENC)}) AS _rn
  FROM ({_stage_sql('encounters')}) WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL) WHERE _rn = 1"""
