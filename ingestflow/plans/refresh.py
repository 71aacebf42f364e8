"""Jobs that keep every entity's catalog tables up to date from landed lines: refresh, rebuild and reset.

The raw lines are history; they land again as one arrival per source file, which the real streams take.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.paths import folder
from ingestflow.operators.specdocs import validate_specs
from ingestflow.plans.lines import stage_parse_sql
from ingestflow.sources.files import RAW_LINES
from ingestflow.sources.tables import new_database
from ingestflow.specs import TableSpec, bundled_spec, spec_from_json
from ingestflow.storage import STAGED_ENTITIES, read_table, workspace
from ingestflow.streaming.layers import LayerTables, table_name
from ingestflow.streaming.replay import stream_arrivals, write_arrivals

#: Files from this time on count as new in the reset drill.
SECOND_HALF = "2024-07-01T00:00:00Z"


def specs_from_table(spark: SparkSession, root: str, names=STAGED_ENTITIES) -> dict[str, TableSpec]:
    """Current specs ``specs/<entity>.json`` of the spec table, validated before use."""
    docs = read_table(spark, root, "table_specs").filter(F.col("file_path").rlike(r"^specs/[^/]+\.json$"))
    status = {r["file_path"]: r["status"] for r in validate_specs(docs).collect()}
    out = {}
    for r in docs.select("file_path", "content").collect():
        if status.get(r["file_path"]) != "ok":
            raise ValueError(f"spec {r['file_path']} is not usable: {status.get(r['file_path'])}")
        spec = spec_from_json(r["content"]).validate()
        out[spec.name] = spec
    missing = [n for n in names if n not in out]
    if missing:
        raise LookupError(f"no spec for {missing}")
    return {n: out[n] for n in names}


class LandedHistory:
    """The layer tables of all specs in a new database, and a landing folder that raw lines come to."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        self.spark, self.landing = spark, f"{workspace(spark, label)}/landing"
        self.specs = specs_from_table(spark, root)
        self.lines = read_table(spark, root, "raw_lines").withColumn("_entity", folder("file_metadata.file_path")).where(
            F.col("_entity").isin(*self.specs))
        self.tables = LayerTables(spark, self.specs, new_database(spark, label))

    def land(self, lines: DataFrame) -> None:
        """Let ``lines`` arrive, one arrival per source file."""
        write_arrivals(lines, self.landing, F.md5("file_metadata.file_path"), group="_entity", mode="append")

    def refresh(self) -> str:
        return self.tables.refresh({name: stream_arrivals(self.spark, f"{self.landing}/_entity={name}", RAW_LINES)
                                    for name in self.specs})

    def table_rows(self) -> DataFrame:
        """Per entity the rows that each of its tables holds."""
        layers = {"bronze_rows": "bronze", "stage_rows": "stage", "quarantine_rows": "quarantine", "silver_rows": ""}
        held = reduce(DataFrame.unionAll, [
            self.spark.table(self.tables.name(name, layer)).select(F.lit(name).alias("entity"), F.lit(column).alias("held"))
            for name in self.specs for column, layer in layers.items()])
        counts = held.groupBy("entity").agg(*(F.count_if(F.col("held") == column).alias(column) for column in layers))
        return self.entities().join(counts, "entity", "left").na.fill(0)

    def entities(self) -> DataFrame:
        return self.spark.createDataFrame([(name,) for name in self.specs], "entity string")

    def progress(self, layer: str) -> DataFrame:
        """The events of all entities' flows into one layer, with their metrics as columns."""
        metrics = F.from_json("details", (
            "flow_progress struct<metrics struct<num_output_records bigint, num_input_records bigint>, "
            "data_quality struct<dropped_records bigint, warned_records bigint>>"))["flow_progress"]
        flows = self.spark.createDataFrame([(n, f"{table_name(n)}_{layer}") for n in self.specs], "entity string, flow_name string")
        return self.tables.read_events().select("flow_name", "update_id", metrics["metrics"].alias("m"),
                                                metrics["data_quality"].alias("q")).join(flows, "flow_name").select(
            "entity", "update_id", "m.*", "q.*")


def spec_driven_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines to bronze, stage, silver and quarantine tables for every entity of the spec table; totals of each."""
    history = LandedHistory(spark, root, "spec-refresh")
    history.land(history.lines)
    history.refresh()
    checked = history.progress("versions").groupBy("entity").agg(
        F.sum("num_input_records").alias("staged_records"), F.sum("warned_records").alias("warned_records"),
        F.sum("dropped_records").alias("dropped_records"))
    return (history.table_rows().join(checked, "entity", "left").na.fill(0).select(
        "entity", "staged_records", "warned_records", "dropped_records", F.col("silver_rows").alias("silver_records"),
        F.col("quarantine_rows").alias("quarantine_records")))


def full_refresh_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every entity, discard all of its tables with their checkpoints, rebuild them; rows held then."""
    history = LandedHistory(spark, root, "rebuild")
    history.land(history.lines)
    history.refresh()
    for entity in history.specs:
        history.tables.reset(entity)
    history.refresh()
    return history.table_rows().select("entity", "bronze_rows", "stage_rows", "silver_rows", "quarantine_rows")


def single_entity_reset(spark: SparkSession, root: str, entity: str = "encounters", since: str = SECOND_HALF) -> DataFrame:
    """Reset one entity between two refreshes: it is loaded anew from all of its files, the others take
    only the files from ``since`` on. Lines taken by each refresh and rows held in the end."""
    history = LandedHistory(spark, root, "reset")
    late = F.coalesce(F.col("file_metadata.file_modification_time") >= F.lit(since).cast("timestamp"), F.lit(True))
    history.land(history.lines.where(~late))
    first = history.refresh()
    history.tables.reset(entity)
    history.land(history.lines.where(late))
    second = history.refresh()
    taken = history.progress("bronze").groupBy("entity").agg(*(
        F.sum(F.when(F.col("update_id") == update, F.col("num_output_records"))).alias(name)
        for name, update in (("first_lines", first), ("second_lines", second))))
    return history.table_rows().join(taken, "entity", "left").na.fill(0).select(
        "entity", "first_lines", "second_lines", "bronze_rows", "stage_rows", "quarantine_rows", "silver_rows")


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------

def _passes(entity: str, action: str) -> str:
    rules = bundled_spec(entity).rules_for(action)
    return " AND ".join(f"coalesce(({r.constraint}), false)" for r in rules) or "TRUE"


_LINES = ("(SELECT file_metadata.file_modification_time AS t, regexp_extract(file_metadata.file_path, '([^/]*)/[^/]*$', 1) AS entity "
          "FROM raw_lines WHERE NOT (value LIKE 'Id,%' OR value LIKE 'START,%'))")
_HELD = {e: f"""
SELECT '{e}' AS entity, count(*) AS staged, count(*) FILTER (NOT ({_passes(e, 'warn')})) AS warned,
       count(*) FILTER (NOT ({_passes(e, 'drop')})) AS dropped,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(bundled_spec(e).pkeys)} FROM ({stage_parse_sql(e)}) WHERE {_passes(e, 'drop')})) AS silver
FROM ({stage_parse_sql(e)})""" for e in STAGED_ENTITIES}
_ALL_HELD = "(" + " UNION ALL ".join(_HELD.values()) + ")"
SPEC_DRIVEN_REFRESH_SQL = f"SELECT entity, staged, warned, dropped, silver, dropped AS quarantine FROM {_ALL_HELD}"
FULL_REFRESH_REBUILD_SQL = f"SELECT entity, staged AS bronze, staged, silver, dropped FROM {_ALL_HELD}"
SINGLE_ENTITY_RESET_SQL = f"""
SELECT entity, coalesce(early, 0) AS first_lines,
       CASE WHEN entity = 'encounters' THEN staged ELSE staged - coalesce(early, 0) END AS second_lines,
       staged AS bronze_rows, staged AS stage_rows, dropped AS quarantine_rows, silver AS silver_rows
FROM {_ALL_HELD} LEFT JOIN (SELECT entity, count(*) FILTER (t < TIMESTAMPTZ '{SECOND_HALF}') AS early FROM {_LINES} GROUP BY 1) USING (entity)"""
