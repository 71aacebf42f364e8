"""Streaming semantics on small hand-made inputs: upserts, late files, replays, fail rules, bronze."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.operators.cdc import current_rows
from ingestflow.operators.quality import ExpectationFailed
from ingestflow.sources.files import FILE_METADATA, ingest_lines
from ingestflow.specs import Column, Rule, TableSpec
from ingestflow.streaming.bronze import read_bronze, refresh_entity

SPEC = TableSpec(
    name="visits",
    columns=(Column("id", T.StringType()), Column("patient", T.StringType()), Column("cost", T.LongType())),
    rules=(Rule("patient_present", "patient IS NOT NULL", "drop"), Rule("cost_ok", "cost >= 0", "warn")),
    pkeys=("id",),
)
SCHEMA = T.StructType([T.StructField("file_metadata", FILE_METADATA), T.StructField("ingest_time", T.TimestampType()),
                       T.StructField("id", T.StringType()), T.StructField("patient", T.StringType()),
                       T.StructField("cost", T.LongType())])


def _meta(name, day):
    t = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    return (f"/landing/visits/{name}", name, 10, 0, 10, t)


def scenario(spark):
    """Three arrivals; the third is a late file with the oldest modification time (made-up rows)."""
    ingest = [dt.datetime(2024, 2, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    rows = [(_meta("a.csv", 2), ingest[0], "e1", "p1", 10), (_meta("a.csv", 2), ingest[0], "e2", "p2", 20),
            (_meta("a.csv", 2), ingest[0], "e3", None, 30),
            (_meta("b.csv", 3), ingest[1], "e1", "p1", None), (_meta("b.csv", 3), ingest[1], "e2", None, 25),
            (_meta("b.csv", 3), ingest[1], "e4", "p4", -5),
            (_meta("c.csv", 1), ingest[2], "e1", "p1", 1), (_meta("c.csv", 1), ingest[2], "e5", "p5", 50)]
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED_SILVER = {("e1", "p1", None), ("e2", "p2", 20), ("e4", "p4", -5), ("e5", "p5", 50)}


def test_batch_and_stream_agree_for_any_order(spark, tmp_path):
    df = scenario(spark)
    assert {tuple(r) for r in current_rows(df, SPEC).collect()} == EXPECTED_SILVER
    assert {tuple(r) for r in current_rows(df.orderBy(F.rand(1)).repartition(3), SPEC).collect()} == EXPECTED_SILVER


def test_expectation_failed_names_rule(spark):
    from ingestflow.operators.quality import check_fail_rules

    with pytest.raises(ExpectationFailed, match="cost_present"):
        check_fail_rules(scenario(spark), [Rule("cost_present", "cost IS NOT NULL", "fail")])


def test_bronze_from_real_files(spark, tmp_path):
    land = tmp_path / "landing" / "visits"
    land.mkdir(parents=True)
    # made-up landed files: a header, a CRLF line, a blank line and a repeated line
    (land / "r1_visits.csv").write_bytes(b"Id,PATIENT,COST\ne1,p1,10\r\n\ne1,p1,10\n")
    stream = ingest_lines(spark, str(land))
    bronze, ckpt = str(tmp_path / "bronze" / "visits"), str(tmp_path / "ckpt")
    refresh_entity(stream, bronze, ckpt)
    rows = read_bronze(spark, str(tmp_path / "bronze"), "visits").collect()
    assert sorted(r["value"] for r in rows) == ["", "e1,p1,10", "e1,p1,10\r"]
    meta = rows[0]["file_metadata"]
    assert meta["file_name"] == "r1_visits.csv" and meta["file_size"] == os.path.getsize(land / "r1_visits.csv")
    refresh_entity(ingest_lines(spark, str(land)), bronze, ckpt)
    assert read_bronze(spark, str(tmp_path / "bronze"), "visits").count() == 3
    (land / "r2_visits.csv").write_bytes(b"START,X\ne9,p9,1\nID,other header spelling\n")
    refresh_entity(ingest_lines(spark, str(land)), bronze, ckpt)
    assert read_bronze(spark, str(tmp_path / "bronze"), "visits").count() == 5
    import json

    from ingestflow.streaming.bronze import read_bronze_events

    events = read_bronze_events(spark, str(tmp_path / "bronze"), "visits").collect()
    assert sorted(json.loads(e["details"])["flow_progress"]["metrics"]["num_output_records"] for e in events) == [2, 3]
    assert {e["flow_name"] for e in events} == {"visits_bronze"}


def test_files_of_any_age_are_read(spark, tmp_path):
    land, out = tmp_path / "landing", str(tmp_path / "bronze" / "visits")
    land.mkdir()
    # made-up landed files: the second one has lost its file time
    for name, time in (("new.csv", 1_700_000_000), ("old.csv", 0)):
        (land / name).write_text("e1,p1,10\n")
        os.utime(land / name, (time, time))
        refresh_entity(ingest_lines(spark, str(land)), out, str(tmp_path / "ckpt"))
    assert read_bronze(spark, str(tmp_path / "bronze"), "visits").count() == 2
