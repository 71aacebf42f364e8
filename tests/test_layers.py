"""Catalog tables kept up to date from landed text files; all records are made up for the tests."""

import dataclasses
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from ingestflow.specs import Rule, bundled_spec
from ingestflow.streaming.layers import LayerTables

HEADER = ("Id,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,CODE,DESCRIPTION,BASE_ENCOUNTER_COST,"
          "TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION")


def land(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def encounter(key, patient="p1", kind="wellness"):
    return f"{key},2024-01-01T00:00:00Z,,{patient},o,pr,pay,{kind},1,d,1.00,10,5,,"


@pytest.fixture
def layers(spark):
    conditions = dataclasses.replace(bundled_spec("conditions"), name="condition-codes")
    yield LayerTables(spark, {"encounters": bundled_spec("encounters"), "condition-codes": conditions}, f"t{uuid.uuid4().hex}")


def rows(spark, layers, entity):
    return [spark.table(layers.name(entity, layer)).count() for layer in ("bronze", "stage", "quarantine", "versions", "")]


def test_refresh_takes_only_new_files(spark, layers, tmp_path):
    folder = str(tmp_path)
    land(f"{folder}/encounters", "r2.csv", [HEADER, encounter("e1", kind="emergency"), encounter("e2")], 1_700_000_100)
    land(f"{folder}/condition-codes", "r1.csv", ["START,STOP", "2024-01-01,,p1,e1,S,0042,Fever", "2024-01-01,,,e1,S,7,x"], 1_700_000_000)
    layers.refresh(folder)
    assert rows(spark, layers, "encounters") == [2, 2, 0, 2, 2]
    assert rows(spark, layers, "condition-codes") == [2, 2, 1, 1, 1]
    # A late file with an older time adds a row without a patient and doesn't replace the newer e1.
    land(f"{folder}/encounters", "r1.csv", [HEADER, encounter("e1"), encounter("e3", patient="")], 1_700_000_000)
    layers.refresh(folder)
    assert rows(spark, layers, "encounters") == [4, 4, 1, 3, 2]
    current = spark.table(layers.name("encounters"))
    assert {r.encounter_id: r.encounter_class for r in current.collect()} == {"e1": "emergency", "e2": "wellness"}
    update = layers.refresh(folder)
    assert rows(spark, layers, "encounters") == [4, 4, 1, 3, 2]
    assert layers.read_events().where(F.col("update_id") == update).count() == 0


def test_reset_covers_what_a_table_feeds(spark, layers, tmp_path):
    land(f"{tmp_path}/encounters", "r1.csv", [HEADER, encounter("e1"), encounter("e2", patient="")], 1_700_000_000)
    land(f"{tmp_path}/condition-codes", "r1.csv", ["2024-01-01,,p1,e1,S,0042,Fever"], 1_700_000_000)
    layers.refresh(str(tmp_path))
    assert layers.reset("encounters", "stage") == [layers.name("encounters", x) for x in ("stage", "quarantine", "versions", "")]
    assert rows(spark, layers, "encounters") == [2, 0, 0, 0, 0]
    assert rows(spark, layers, "condition-codes") == [1, 1, 0, 1, 1]
    layers.refresh(str(tmp_path))
    assert rows(spark, layers, "encounters") == [2, 2, 1, 1, 1]
    assert rows(spark, layers, "condition-codes") == [1, 1, 0, 1, 1]
    layers.reset("encounters")
    assert rows(spark, layers, "encounters") == [0, 0, 0, 0, 0]
    layers.refresh(str(tmp_path))
    assert rows(spark, layers, "encounters") == [2, 2, 1, 1, 1]


def test_fail_rule_stops_before_anything_is_staged(spark, tmp_path):
    spec = bundled_spec("encounters")
    strict = dataclasses.replace(spec, rules=(*spec.rules, Rule("payer_known", "payer_id IS NOT NULL", "fail")))
    layers = LayerTables(spark, {"encounters": strict}, f"t{uuid.uuid4().hex}")
    land(f"{tmp_path}/encounters", "r1.csv", [encounter("e1")], 1_700_000_000)
    layers.refresh(str(tmp_path))
    land(f"{tmp_path}/encounters", "r2.csv", [encounter("e2"), encounter("e3").replace(",pay,", ",,")], 1_700_000_100)
    with pytest.raises(StreamingQueryException, match="payer_known"):
        layers.refresh(str(tmp_path))
    assert rows(spark, layers, "encounters") == [3, 1, 0, 1, 1]
