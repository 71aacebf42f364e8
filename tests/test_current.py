import pytest

from ingestflow.plans import current
from tests.compare import assert_same, duck

CASES = [
    (current.current_encounters_by_class, current.CURRENT_ENCOUNTERS_BY_CLASS_SQL),
    (current.payer_coverage_summary, current.PAYER_COVERAGE_SUMMARY_SQL),
    (current.claim_balance_by_patient, current.CLAIM_BALANCE_BY_PATIENT_SQL),
    (current.medication_cost_by_code, current.MEDICATION_COST_BY_CODE_SQL),
    (current.top_cost_encounters, current.TOP_COST_ENCOUNTERS_SQL),
    (current.encounters_change_feed, current.ENCOUNTERS_CHANGE_FEED_SQL),
    (current.late_file_report, current.LATE_FILE_REPORT_SQL),
    (current.duplicate_key_report, current.DUPLICATE_KEY_REPORT_SQL),
    (current.encounters_batch_history, current.ENCOUNTERS_BATCH_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("bounds", [2, 5, 200])
def test_late_file_counts_against_brute_force(spark, bounds):
    import datetime as dt
    import random

    from ingestflow.operators.cdc import newer_before

    rng = random.Random(7)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def time():
        # a third of all files share one time, others collide now and then, and a few have none
        return rng.choice([day + dt.timedelta(days=4), *[day + dt.timedelta(hours=rng.randint(0, 200))] * 2]) if rng.random() < 0.97 else None

    # made-up file lineage of two datasets
    files = [(f"d{i % 2}", f"f{i}.csv", time(), time()) for i in range(200)]
    want = {p: sum(1 for d2, _, m2, i2 in files if d2 == d and None not in (m, i, m2, i2) and i2 < i and m2 > m)
            for d, p, m, i in files}
    df = spark.createDataFrame(files, "dataset string, path string, mod timestamp, ingest timestamp")
    got = {r["path"]: r["n"] for r in newer_before(df, "dataset", "mod", "ingest", "n", bounds).collect()}
    assert got == want
    assert newer_before(df.limit(0), "dataset", "mod", "ingest", "n", bounds).count() == 0
