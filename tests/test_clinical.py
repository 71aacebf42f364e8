import pytest

from ingestflow.plans import clinical
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [(clinical.condition_cost_summary, clinical.CONDITION_COST_SUMMARY_SQL),
                                     (clinical.readmissions_30_day, clinical.READMISSIONS_30_DAY_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_readmission_limits(spark, tmp_path):
    # made-up stays of one patient: key, start, end
    stays = [("a", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),   # followed by b and c at the same time
             ("c", "2024-02-01 00:00:00", "2024-02-01 00:00:00"),   # ends as it begins, together with b
             ("b", "2024-02-01 00:00:00", "2024-02-03 00:00:00"),
             ("d", "2024-03-04 00:00:01", None),                    # a second too late for b
             ("e", None, "2024-03-04 00:00:00")]
    encounters = spark.createDataFrame(stays, "encounter_id string, s string, e string").selectExpr(
        "named_struct('file_path', 'f', 'file_name', 'f', 'file_size', 1L, 'file_block_start', 0L, 'file_block_length', 1L, "
        "'file_modification_time', TIMESTAMP'2024-01-01') AS file_metadata", "TIMESTAMP'2024-01-01' AS ingest_time", "encounter_id",
        "CAST(s AS TIMESTAMP) AS encounter_start_date", "CAST(e AS TIMESTAMP) AS encounter_end_date", "'p' AS patient_id",
        *(f"CAST(NULL AS STRING) AS {c}" for c in ("organization_id", "provider_id", "payer_id")), "' Inpatient' AS encounter_class",
        *(f"CAST(NULL AS STRING) AS {c}" for c in ("encounter_code", "description", "base_encounter_cost", "total_claim_cost",
                                                   "payer_coverage", "reason_code", "reason_description")))
    encounters.write.parquet(f"{tmp_path}/encounters.parquet")
    got = {r.encounter_id: r.readmission_id for r in clinical.readmissions_30_day(spark, str(tmp_path)).collect()}
    assert got == {"a": "b", "b": None, "c": "b", "e": "d"}
