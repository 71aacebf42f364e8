"""The whole refresh between catalog tables: landed files -> bronze -> stage -> silver and quarantine.

Every entity has these tables in one database, each with a comment and its quality as a property:

* ``<entity>_bronze``: landed lines without headers;
* ``<entity>_stage``: their typed columns by position;
* ``<entity>_quarantine``: staged rows that fail a drop rule;
* ``<entity>_versions``: the others, with the columns that order versions of a row;
* ``<entity>``: the newest version of every key, as a view. An upsert so writes only what arrived.

Each table is filled by a stream that reads the one before it by name. What feeds a table is one of its
properties, so a reset finds everything that depends on it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ingestflow.operators import quality as q
from ingestflow.operators.cdc import VERSION_COLUMNS, with_version
from ingestflow.operators.parse import drop_headers, parse_stage
from ingestflow.sources.files import FILE_METADATA, ingest_lines, resource_path, unseen_files
from ingestflow.sources.tables import create_table, quoted, table_location, table_property
from ingestflow.specs import TableSpec
from ingestflow.streaming.control import wait_for_all
from ingestflow.streaming.events import EVENT_SCHEMA

LINEAGE = [T.StructField("file_metadata", FILE_METADATA), T.StructField("ingest_time", T.TimestampType())]
#: The table property that names the table a stream reads, or says "files".
FED_BY = "fed_by"
EVENTS = "event_log"


def table_name(entity: str) -> str:
    """An entity's name as the catalog allows it: letters, digits and underscores."""
    return re.sub(r"\W", "_", entity, flags=re.ASCII).lower()


def _current_sql(spec: TableSpec, versions: str) -> str:
    """The newest version of every key of a spec."""
    names = ", ".join(quoted(c) for c in spec.column_names)
    keys = ", ".join(quoted(c) for c in spec.pkeys)
    order = ", ".join(f"{quoted(c)} DESC NULLS LAST" for c in [*VERSION_COLUMNS, *spec.column_names])
    return (f"SELECT {names} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rank "
            f"FROM {versions}) WHERE _rank = 1")


class LayerTables:
    """The tables of all ``specs`` in ``database``, which is made if it doesn't exist."""

    def __init__(self, spark: SparkSession, specs: Mapping[str, TableSpec], database: str):
        self.spark, self.database = spark, database
        self.specs = {name: spec.validate() for name, spec in specs.items()}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        self.create()

    def name(self, entity: str, layer: str = "") -> str:
        """The full name of an entity's table; without a ``layer``, of its current rows."""
        return f"{self.database}.{table_name(entity)}{'_' + layer if layer else ''}"

    # -- tables ------------------------------------------------------------------------------
    def create(self) -> None:
        """Make the tables that don't exist."""
        if not self.spark.catalog.tableExists(f"{self.database}.{EVENTS}"):
            self.spark.catalog.createTable(f"{self.database}.{EVENTS}", source="parquet",
                                           schema=T.StructType.fromDDL(EVENT_SCHEMA),
                                           description="One event per flow and batch of every refresh.")
        for entity, spec in self.specs.items():
            versions = [T.StructField(name, T.StringType() if name == "_seq_file" else T.TimestampType())
                        for name in VERSION_COLUMNS]
            for layer, source, quality, fields, comment in (
                    ("bronze", "files", "bronze", [*LINEAGE, T.StructField("value", T.StringType())],
                     f"Lines of the landed {entity} files."),
                    ("stage", "bronze", "bronze", [*LINEAGE, *spec.schema.fields], f"Typed {entity} lines."),
                    ("quarantine", "stage", "bronze", [*LINEAGE, *spec.schema.fields],
                     f"Rows of {entity} that a drop rule rejected."),
                    ("versions", "stage", "silver", [*versions, *spec.schema.fields],
                     f"Every valid version of the {entity} records.")):
                create_table(self.spark, self.name(entity, layer), spec, quality=quality, schema=T.StructType(fields),
                             comment=comment, properties={FED_BY: source if source == "files" else self.name(entity, source)})
            create_table(self.spark, self.name(entity), spec, quality="silver",
                         comment=spec.comment or f"Current {entity} records.",
                         properties={FED_BY: self.name(entity, "versions")},
                         select=_current_sql(spec, self.name(entity, "versions")))

    def fed_by(self, table: str) -> list[str]:
        """``table`` and all tables of the database that it feeds, directly or through others."""
        feeds = {f"{self.database}.{t.name}": table_property(self.spark, f"{self.database}.{t.name}", FED_BY)
                 for t in self.spark.catalog.listTables(self.database) if not t.isTemporary}
        found = [table]
        for upstream in found:
            found += [name for name, source in feeds.items() if source == upstream]
        return found

    def reset(self, entity: str, layer: str = "bronze") -> list[str]:
        """Empty one table and all that it feeds; the next refresh fills them from all of their input.

        Their checkpoints lie in the tables' own folders, so they go as well. Other tables stay as they are.
        """
        tables = self.fed_by(self.name(entity, layer))
        for table in reversed(tables):
            kind = "VIEW" if self.spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {table}")
        self.create()
        return tables

    # -- flows -------------------------------------------------------------------------------
    def _start(self, rows: DataFrame, table: str) -> StreamingQuery:
        """Append unseen input to ``table``, each row once, also when a stopped refresh is repeated."""
        return (rows.writeStream.format("parquet").option("compression", "zstd").queryName(table)
                .option("checkpointLocation", f"{table_location(self.spark, table)}/_checkpoint")
                .trigger(availableNow=True).toTable(table))

    def _stream(self, table: str) -> DataFrame:
        """Rows appended to ``table`` since the last refresh."""
        return unseen_files(self.spark).table(table)

    def refresh(self, sources: Mapping[str, DataFrame] | str, sub_path: str | None = None) -> str:
        """Bring all layers up to date with the landed files; the refresh's id in the event log.

        ``sources`` is the landing folder, with one folder of text files per entity, or gives streams of
        lines with lineage by entity. All entities' streams of one layer run at the same time. A row that
        breaks a fail rule stops the refresh before the staged table or any later one has changed.
        """
        if isinstance(sources, str):
            sources = {name: ingest_lines(self.spark, resource_path(sources, name, sub_path)) for name in self.specs}
        update = str(uuid.uuid4())
        rows = F.count("*").alias("output_records")
        now = F.current_timestamp().alias("ingest_time")

        self._run(update, {self.name(n, "bronze"): drop_headers(s, self.specs[n].header_prefixes).select(
            "file_metadata", now, "value").observe("flow", rows) for n, s in sources.items()})
        self._run(update, {self.name(n, "stage"): q.abort_on_failure(
            parse_stage(self._stream(self.name(n, "bronze")), self.specs[n]), self.specs[n].rules).observe("flow", rows)
            for n in sources})
        valid, rejected = {}, {}
        for name in sources:
            spec, staged = self.specs[name], self._stream(self.name(name, "stage"))
            dropped = q.any_failed(spec.rules_for("drop"))
            valid[self.name(name, "versions")] = with_version(
                staged.observe("flow", *q.metric_columns(spec.rules)).where(~dropped), spec).select(
                *VERSION_COLUMNS, *spec.column_names)
            rejected[self.name(name, "quarantine")] = staged.where(dropped).observe("flow", rows)
        self._run(update, valid | rejected, {self.name(n, "versions"): self.specs[n].rules for n in sources})
        return update

    def _run(self, update: str, flows: Mapping[str, DataFrame], rules: Mapping[str, Sequence] | None = None) -> None:
        """Run one layer's flows to their end and log an event for each of their batches."""
        queries = {table: self._start(rows, table) for table, rows in flows.items()}
        wait_for_all(list(queries.values()))
        events = []
        for table, query in queries.items():
            self.spark.catalog.refreshTable(table)
            for batch in query.recentProgress:
                if metrics := batch.observedMetrics.get("flow"):
                    details = q.flow_progress_details(metrics.asDict(), (rules or {}).get(table, ()))
                    events.append((str(uuid.uuid5(uuid.UUID(update), f"{table}/{batch.batchId}")),
                                   dt.datetime.now(dt.timezone.utc), "flow_progress", "INFO", table.split(".")[-1], update, details))
        if events:
            self.spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.insertInto(f"{self.database}.{EVENTS}")

    def read_events(self) -> DataFrame:
        """The event log: rows of every flow and batch, with rule results where rows are checked."""
        return self.spark.table(f"{self.database}.{EVENTS}")
