"""Bronze: every landed line of every entity, appended once, header lines removed.

One stream and one checkpoint per entity; each refresh takes only files it has not seen and stops
(``availableNow``). Batches are written under their id (overwritten on replay) and sorted by
source file so that lines of one file sit together.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.operators.parse import DEFAULT_HEADER_PREFIXES, is_header
from ingestflow.sources.files import RAW_LINES, resource_list, stream_table
from ingestflow.sources.sinks import append_batch
from ingestflow.storage import list_dirs
from ingestflow.streaming.control import run_all_available, run_available

#: Lines with their lineage, the time their batch was read and its id.
BRONZE_SCHEMA = T.StructType([RAW_LINES["file_metadata"], T.StructField("ingest_time", T.TimestampType()),
                              RAW_LINES["value"], T.StructField("batch_id", T.LongType())])


def bronze_batch_writer(table_path: str, prefixes: Sequence[str] = DEFAULT_HEADER_PREFIXES, flow_name: str | None = None):
    """foreachBatch function appending one batch to a bronze table and logging its row count.

    The count comes from an ``Observation`` on the write itself, so it costs no extra job.
    """
    from pyspark.sql import Observation

    from ingestflow.streaming.events import write_event

    update_id = str(uuid.uuid4())

    def write(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = (batch.filter(~is_header("value", prefixes))
                     .select("file_metadata", F.lit(now).cast("timestamp").alias("ingest_time"), "value"))
        seen = Observation(f"bronze_{uuid.uuid4().hex}")
        append_batch(rows.observe(seen, F.count(F.lit(1)).alias("rows")), table_path, batch_id,
                     cluster_by=["file_metadata.file_path"])
        details = json.dumps({"flow_progress": {"status": "COMPLETED",
                                                "metrics": {"num_output_records": seen.get["rows"]}}},
                             separators=(",", ":"))
        write_event(batch.sparkSession, f"{table_path}/_event_log", flow_name or "bronze", update_id, batch_id, details)
    return write


def read_bronze_events(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """The flow_progress events of one bronze table's flow."""
    from ingestflow.streaming.events import read_events

    return read_events(spark, f"{bronze_root}/{name}/_event_log")


def refresh_entity(stream: DataFrame, table_path: str, checkpoint: str,
                   prefixes: Sequence[str] = DEFAULT_HEADER_PREFIXES) -> None:
    """Append unseen lines of one entity to its bronze table, then stop."""
    name = table_path.rstrip("/").rsplit("/", 1)[-1]
    run_available(stream.writeStream.foreachBatch(bronze_batch_writer(table_path, prefixes, f"{name}_bronze"))
                        .option("checkpointLocation", checkpoint))


def ingest_resources(spark: SparkSession, sources: dict[str, DataFrame], names: str | Iterable[str], bronze_root: str,
                     prefixes: Sequence[str] = DEFAULT_HEADER_PREFIXES) -> list[str]:
    """Refresh one bronze table per name in ``names`` (a comma-separated list) from its stream.

    The entities' streams run concurrently (one query and checkpoint each) and the call returns
    when every one of them has taken all unseen files; the first failure stops the others.
    """
    todo = resource_list(names)
    run_all_available([(sources[n].writeStream.foreachBatch(bronze_batch_writer(f"{bronze_root}/{n}", prefixes, f"{n}_bronze"))
                                  .option("checkpointLocation", f"{bronze_root}/_checkpoints/{n}")
                                  .queryName(f"bronze_{n}")) for n in todo])
    return todo


def read_bronze(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """All rows of one bronze table (every committed batch)."""
    path = f"{bronze_root}/{name}"
    if not list_dirs(spark, path):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def stream_bronze(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """Rows appended to one bronze table since the last checkpointed read."""
    return stream_table(spark, f"{bronze_root}/{name}", BRONZE_SCHEMA)
