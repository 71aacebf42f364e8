"""Spec parsing: both JSON dialects, key forms, inline constraints and type mapping."""

import json

import pytest
from pyspark.sql import types as T

from ingestflow.specs import bundled_spec, bundled_specs, parse_ddl, spec_from_dict, split_top_level


def test_bundled_specs_have_the_declared_shape():
    specs = bundled_specs()
    assert [len(s.columns) for s in specs.values()] == [28, 15, 7, 13, 33]
    enc = specs["encounters"]
    assert enc.pkeys == ("encounter_id",) and enc.not_null_columns == ["encounter_id", "encounter_start_date"]
    assert [(r.name, r.action) for r in enc.rules] == [("claim_cost_present", "warn"), ("encounter_patient_present", "drop"),
                                                       ("encounter_id_present", "drop")]
    assert specs["medications"].rules_for("drop") == []
    assert enc.schema["base_encounter_cost"].dataType == T.DecimalType(18, 2)


def test_sql_dialect_with_inline_constraint_and_enclosing_parentheses():
    doc = {"name": "encounters",
           "ddl": {"specification": "(encounter_id STRING, code BIGINT, cost DECIMAL(18,2), "
                                    "CONSTRAINT patient_present EXPECT (encounter_id IS NOT NULL) ON VIOLATION DROP ROW)",
                   "clauses": "TBLPROPERTIES ('quality' = 'bronze')"},
           "pkeys": "encounter_id"}
    spec = spec_from_dict(doc)
    assert spec.column_names == ["encounter_id", "code", "cost"]
    assert [(r.name, r.constraint, r.action) for r in spec.rules] == [("patient_present", "encounter_id IS NOT NULL", "drop")]
    assert spec.properties == {} and spec.comment is None


def test_keys_as_text_or_list_and_unknown_keys_rejected():
    base = {"name": "c", "ddl": {"schema": "start_date DATE, code STRING"}}
    assert spec_from_dict({**base, "pkeys": "code"}).pkeys == ("code",)
    assert spec_from_dict({**base, "pkeys": ["start_date", "CODE"]}).validate().pkeys == ("start_date", "CODE")
    with pytest.raises(ValueError, match="start"):
        spec_from_dict({**base, "pkeys": ["start", "code"]}).validate()
    with pytest.raises(ValueError, match="no schema"):
        spec_from_dict({"name": "x", "ddl": {}})


def test_types_comments_and_constraints():
    cols, rules = parse_ddl("a NUMERIC, b NUMERIC(12, 3) NOT NULL, c STRING COMMENT 'it''s, here', d TIMESTAMP PRIMARY KEY")
    assert [c.dtype for c in cols] == [T.DecimalType(10, 0), T.DecimalType(12, 3), T.StringType(), T.TimestampType()]
    assert cols[1].not_null and cols[3].primary_key and cols[2].comment == "it's, here"
    assert split_top_level("a DECIMAL(18,2), b STRING COMMENT 'x, y'") == ["a DECIMAL(18,2)", "b STRING COMMENT 'x, y'"]
    with pytest.raises(ValueError):
        parse_ddl("a GEOGRAPHY")


def test_spec_round_trips_through_json():
    doc = json.loads(json.dumps({"name": "p", "ddl": {"schema": "id STRING NOT NULL PRIMARY KEY", "clauses": {
        "comment": "People.", "table_properties": {"quality": "silver"}}}, "expectations": {
        "warn": [], "drop": [{"description": "id_present", "constraint": "id IS NOT NULL"}],
        "fail": [{"description": "never", "constraint": "id <> 'x'"}]}, "pkeys": "id"}))
    spec = spec_from_dict(doc)
    assert spec.comment == "People." and spec.properties == {"quality": "silver"}
    assert [r.action for r in spec.rules] == ["drop", "fail"]
    assert bundled_spec("patients").sequence_by == "file_metadata.file_modification_time"


def test_rule_groups_are_read():
    spec = spec_from_dict({"name": "x", "ddl": {"schema": "a INT, b INT"}, "expectations": {
        "warn": [{"description": "w", "constraint": "a > 0"}],
        "all_drop": [{"description": "d1", "constraint": "a IS NOT NULL"}, {"description": "d2", "constraint": "b IS NOT NULL"}]}})
    assert [(r.name, r.action) for r in spec.rules] == [("w", "warn"), ("d1", "drop"), ("d2", "drop")]


def test_spec_may_name_its_header_prefixes():
    spec = spec_from_dict({"name": "t", "ddl": {"schema": "id STRING"}, "header_prefixes": ["ID,"]})
    assert spec.header_prefixes == ("ID,",)
    assert bundled_spec("encounters").header_prefixes == ("Id,", "START,")


def test_comments_declare_nothing():
    columns, _ = parse_ddl("a STRING COMMENT 'not the PRIMARY KEY, it''s NOT NULL', b INT NOT NULL COMMENT 'default'")
    assert [(c.name, c.not_null, c.primary_key) for c in columns] == [("a", False, False), ("b", True, False)]
    assert columns[0].comment == "not the PRIMARY KEY, it's NOT NULL"
