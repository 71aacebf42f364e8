"""The pipeline event log: one ``flow_progress`` event per flow and micro-batch, as JSON lines.

The events of a micro-batch are one small file named by its id (``<log>/batch_id=<id>.json``) written
through the file system, so a replayed one overwrites its own events and no Spark job is spent on them.
Event ids are derived from the flow and batch, so they are stable across replays.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ingestflow.storage import exists, write_text

EVENT_SCHEMA = ("id string, timestamp timestamp, event_type string, level string, flow_name string, "
                "update_id string, details string")


def write_events(spark: SparkSession, log_path: str, flow_name: str, update_id: str, micro_batch: int,
                 details: Mapping[int, str], level: str = "INFO") -> None:
    """Log the events of one micro-batch: the ``details`` of every batch in it, by batch id."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    events = [{"id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{log_path}/{flow_name}/{batch_id}")),
               "timestamp": now, "event_type": "flow_progress", "level": level, "flow_name": flow_name,
               "update_id": update_id, "details": text} for batch_id, text in details.items()]
    write_text(spark, f"{log_path}/batch_id={micro_batch:012d}.json", "".join(json.dumps(e) + "\n" for e in events))


def write_event(spark: SparkSession, log_path: str, flow_name: str, update_id: str, batch_id: int, details: str,
                level: str = "INFO") -> None:
    write_events(spark, log_path, flow_name, update_id, batch_id, {batch_id: details}, level)


def read_events(spark: SparkSession, log_path: str) -> DataFrame:
    """All events of one log folder (empty when nothing was logged yet)."""
    if not exists(spark, log_path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).json(log_path)
