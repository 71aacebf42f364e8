import pytest

from ingestflow.operators import landing
from ingestflow.plans import drops
from tests.compare import assert_same, duck

CASES = [
    (drops.file_manifest, drops.FILE_MANIFEST_SQL),
    (drops.order_runs, drops.ORDER_RUNS_SQL),
    (drops.new_files, drops.NEW_FILES_SQL),
    (drops.pending_run_selection, drops.PENDING_RUN_SELECTION_SQL),
    (drops.string_functions, drops.STRING_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_manifest_of_paths_outside_the_drop_root(spark):
    # made-up listing rows, one outside the drop root
    listing = spark.createDataFrame([("/elsewhere/x.csv", None, 1), ("/data/output/csv/r1/a.b.csv", None, 2)],
                                    "path string, modification_time timestamp, length bigint")
    got = {r["path"]: r for r in landing.file_manifest(listing).collect()}
    assert got["/elsewhere/x.csv"]["run_id"] is None and got["/elsewhere/x.csv"]["is_marker"] is False
    assert got["/data/output/csv/r1/a.b.csv"]["entity"] == "a" and got["/data/output/csv/r1/a.b.csv"]["is_csv"]
