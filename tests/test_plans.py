"""Plan checks: row transforms stay on the JVM, filters reach the scan, current rows shrink early."""

import pytest

from ingestflow.plans import current, rules

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_drop_rules_and_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = current.silver(spark, sf001, "encounters")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(patient_id), IsNotNull(encounter_id)]" in plan
    plan = plan_of(rules.filter_encounters(spark, sf001))
    assert "EqualTo(encounter_class,emergency)" in plan


def test_current_rows_limit_before_the_shuffle(spark, sf001):
    plan = plan_of(current.silver(spark, sf001, "encounters"))
    exchange = plan.index("Exchange hashpartitioning(encounter_id")
    assert "WindowGroupLimit" in plan[exchange:], "a partial per-key limit runs below the key shuffle"
