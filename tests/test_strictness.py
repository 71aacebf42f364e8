"""Literal cases: ranks over many partitions, malformed JSON, multi-line schemas, empty CSV text,
field formats, times a microsecond apart."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.functions.json import json_compact, json_members, json_valid
from ingestflow.functions.requests import register_functions
from ingestflow.operators.ordering import global_rank
from ingestflow.plans import events
from ingestflow.plans.current import _digest
from ingestflow.sources.sinks import export_csv, read_exported_csv
from ingestflow.storage import workspace


@pytest.mark.parametrize(("text", "compact"), [
    ("12345678901234567890.12", "12345678901234567890.12"), ("1e5", "1e5"), ("-1.10", "-1.10"),
    ('{"a": 1.10, "b 2.50": "c 3.0, 4.00", "d": [1E400, -0.0]}', '{"a":1.10,"b 2.50":"c 3.0, 4.00","d":[1E400,-0.0]}'),
    ('{"a": {"x": 1.0, "x": "2"}, "a": "\\u00e9 \\"5.0\\""}', '{"a":{"x":1.0,"x":"2"},"a":"é \\"5.0\\""}'),
    ("[true, null, {}]", "[true,null,{}]"), ('" 1.0 "', '" 1.0 "')])
def test_json_stays_as_written(spark, text, compact):
    register_functions(spark)
    row = spark.createDataFrame([(text,)], "d string").select(json_compact("d"), F.expr("api_json(body => d)")).first()
    assert tuple(row) == (compact, compact)


def test_members_keep_numbers_and_repeats(spark):
    # made-up event details
    text = '{"a": {"x": 1.10, "x": "s"}, "b": "1.0", "c": 1.0, "a": null, "d": "", "e": [1.50, "t"], "f": true}'
    row = spark.createDataFrame([(text,)], "d string").select(F.inline(json_members("d"))).collect()
    assert [tuple(r) for r in row] == [(0, "a", '{"x":1.10,"x":"s"}'), (1, "b", '"1.0"'), (2, "c", "1.0"), (3, "a", "null"),
                                       (4, "d", '""'), (5, "e", '[1.50,"t"]'), (6, "f", "true")]


def test_long_json_texts(spark):
    text = '{"a": ["' + "x" * 300_000 + '", ' + ", ".join(["1.50"] * 50_000) + "]}"
    row = spark.createDataFrame([(text,)], "d string").select(json_compact("d")).first()
    assert row[0] == text.replace(" ", "")


def test_flow_events_with_repeated_members_count(spark, tmp_path):
    # made-up events
    details = '{"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_records": 7}, "x": 1, "x": 2}}'
    spark.sql("SELECT 'i' AS id, TIMESTAMP'2024-01-01' AS timestamp, 'flow_progress' AS event_type, 'f' AS flow_name, :d AS details",
              args={"d": details}).write.parquet(f"{tmp_path}/event_log.parquet")
    row = events.flow_status_summary(spark, str(tmp_path)).first()
    assert (row.completed, row.output_records) == (1, 7)


def test_ranks_have_no_gaps_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(200_000).select(F.pmod(F.hash("id"), F.lit(1000)).alias("v"))
        low, high, n, distinct = global_rank(rows, [F.col("v").asc()]).agg(
            F.min("rank"), F.max("rank"), F.count("*"), F.count_distinct("rank")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert (low, high, n, distinct) == (1, 200_000, 200_000, 200_000)


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a":1}', True), ("[1, 2]", True), ('"x"', True), ("null", True), ('{"a":1}}', False),
    ('{"a":1}, "b":2', False), ('{"a":1} x', False), ('{"a":', False), ("", False)])
def test_json_is_one_whole_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "d string").select(
        json_valid("d").alias("valid"), json_members("d").alias("members")).first()
    assert row.valid is valid
    assert valid or row.members is None
    register_functions(spark)
    compact = spark.sql("SELECT api_json(body => :d)", args={"d": text}).first()[0]
    assert (compact is not None) is valid


def test_exported_text_comes_back_unchanged(spark):
    rows = [(1, ""), (2, None), (3, 'say "x"'), (4, "two\nlines"), (5, '""')]
    path = workspace(spark, "csv-test")
    export_csv(spark.createDataFrame(rows, "id int, t string"), path)
    got = read_exported_csv(spark, path, "id int, t string").orderBy("id").collect()
    assert [tuple(r) for r in got] == rows


def test_times_a_microsecond_apart_are_different_rows(spark):
    times = spark.sql("SELECT timestamp_micros(id) AS t, NULL AS n FROM range(3) UNION ALL SELECT timestamp_micros(1), NULL")
    assert times.select(_digest("t", "n")).distinct().count() == 3
