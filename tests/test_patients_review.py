import pytest

from ingestflow.plans import patients, review
from tests.compare import assert_same, duck

CASES = [
    (patients.patients_history, patients.PATIENTS_HISTORY_SQL),
    (patients.patient_care_summary, patients.PATIENT_CARE_SUMMARY_SQL),
    (review.silver_reference_check, review.SILVER_REFERENCE_CHECK_SQL),
    (review.quarantine_follow_up, review.QUARANTINE_FOLLOW_UP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)
