"""Reading the ingestion event log back: quality metrics, members of details, run listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.json import NUMBER, STRING, json_members, json_valid, mark_numbers, mark_values, unmarked
from ingestflow.operators.ordering import global_rank
from ingestflow.storage import read_table

FLOW_PROGRESS = "flow_progress"


def explode_event_details(spark: SparkSession, root: str) -> DataFrame:
    """Every event's details as one row per top-level member (repeated events repeat)."""
    ev = read_table(spark, root, "event_log")
    return ev.select("id", F.inline(F.coalesce(json_members("details"),
                                               F.array().cast("array<struct<pos:int,key:string,value:string>>"))))


def quality_report(event_log: DataFrame) -> DataFrame:
    """Per flow_progress event and details member: status, dropped rows, output rows and rule results."""
    fp = event_log.filter(F.col("event_type") == FLOW_PROGRESS)
    members = fp.select("id", "timestamp", "flow_name", F.inline(F.coalesce(
        json_members("details"), F.array().cast("array<struct<pos:int,key:string,value:string>>"))))
    body = F.from_json("value", "status string, data_quality string, metrics string")
    dq = F.from_json(body["data_quality"], "dropped_records bigint")
    rules = F.from_json(mark_numbers(F.col("value")), "data_quality struct<expectations string>")["data_quality"]["expectations"]
    metrics = F.from_json(body["metrics"], "num_output_records bigint")
    return members.select("id", "timestamp", "flow_name", F.col("key").alias("event_kind"),
                          body["status"].alias("status"), dq["dropped_records"].alias("dropped_records"),
                          metrics["num_output_records"].alias("num_output_records"),
                          unmarked(rules).alias("expectations"))


def quality_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics of every flow_progress event in the ingestion event log, one row per details member."""
    return quality_report(read_table(spark, root, "event_log"))


def recent_run_events(spark: SparkSession, root: str) -> DataFrame:
    """All events newest first (ties by id, descending) with a global rank and the kind of their details."""
    ev = read_table(spark, root, "event_log")
    kind = F.get(F.transform(F.coalesce(json_members("details"), F.array()), lambda m: m["key"]), 0)
    ranked = global_rank(ev.withColumn("detail_kind", kind),
                         [F.col("timestamp").desc_nulls_last(), F.col("id").desc_nulls_last()])
    return ranked.select("rank", "id", "timestamp", "event_type", "level", "flow_name", "detail_kind")


def flow_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per flow: progress events by status, rows output by completed events, latest status and time."""
    ev = read_table(spark, root, "event_log").filter(
        (F.col("event_type") == FLOW_PROGRESS) & F.col("flow_name").isNotNull())
    progress = F.from_json(F.when(json_valid("details"), mark_values(F.col("details"))),
                           "flow_progress struct<status string, metrics struct<num_output_records string>>")["flow_progress"]
    written = progress["metrics"]["num_output_records"]
    ev = (ev.withColumn("status", F.when(progress["status"].startswith(STRING), F.substring(progress["status"], 2, 1 << 30)))
            .withColumn("n_out", F.when(written.startswith(NUMBER), F.substring(written, 2, 40).try_cast("decimal(38,6)"))
                        .try_cast("bigint"))
            .filter(F.col("status").isNotNull())
            .dropDuplicates(["id"]))
    last = F.max_by(F.struct("status", "timestamp"), F.struct("timestamp", "id"))
    return (ev.groupBy("flow_name")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(F.col("status") == "COMPLETED").alias("completed"),
                   F.count_if(F.col("status") == "FAILED").alias("failed"),
                   F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
                   F.coalesce(F.sum(F.when(F.col("status") == "COMPLETED", F.coalesce("n_out", F.lit(0)))),
                              F.lit(0)).cast("bigint").alias("output_records"),
                   last.alias("_last"))
              .select("flow_name", "events", "completed", "failed", "skipped", "output_records",
                      F.col("_last.status").alias("last_status"), F.col("_last.timestamp").alias("last_time")))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------
_MEMBERS = """
SELECT e.*, (t.i - 1)::INT AS pos, t.kv.key AS key, t.kv.value::VARCHAR AS value
FROM (SELECT *, map_entries(json_transform(details, '"MAP(VARCHAR, JSON)"')) AS kvs FROM event_log
      WHERE json_valid(details) AND json_type(details) = 'OBJECT') e,
     LATERAL (SELECT unnest(e.kvs) AS kv, unnest(generate_series(1, len(e.kvs))) AS i) t"""
EXPLODE_EVENT_DETAILS_SQL = f"SELECT id, pos, key, value FROM ({_MEMBERS})"
QUALITY_EVENT_REPORT_SQL = f"""
SELECT id, timestamp, flow_name, key AS event_kind, json_extract_string(value, '$.status') AS status,
       TRY_CAST(json_extract(value, '$.data_quality.dropped_records') AS BIGINT) AS dropped_records,
       TRY_CAST(json_extract(value, '$.metrics.num_output_records') AS BIGINT) AS num_output_records,
       json_extract(value, '$.data_quality.expectations')::VARCHAR AS expectations
FROM ({_MEMBERS}) WHERE event_type = 'flow_progress'"""
RECENT_RUN_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST) AS rank, id, timestamp, event_type, level, flow_name,
       CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN json_keys(details)[1] END AS detail_kind
FROM event_log"""
FLOW_STATUS_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT id, timestamp, flow_name, json_extract_string(details, '$.flow_progress.status') AS status,
                  TRY_CAST(json_extract(details, '$.flow_progress.metrics.num_output_records') AS BIGINT) AS n_out
           FROM event_log
           WHERE event_type = 'flow_progress' AND flow_name IS NOT NULL AND json_valid(details)
             AND json_type(details, '$.flow_progress.status') = 'VARCHAR')
SELECT flow_name, count(*) AS events, count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
       coalesce(sum(coalesce(n_out, 0)) FILTER (WHERE status = 'COMPLETED'), 0)::BIGINT AS output_records,
       arg_max(status, (timestamp, id)) AS last_status, max(timestamp) AS last_time
FROM e GROUP BY flow_name"""
