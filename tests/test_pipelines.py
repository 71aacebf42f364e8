import pytest

from ingestflow.plans import pipelines as p
from ingestflow.plans import refresh
from ingestflow.plans import rules
from tests.compare import assert_same, duck

CASES = [
    (p.encounters_silver_upsert, p.SILVER_UPSERT_SQL["encounters"]),
    (p.patients_silver_upsert, p.SILVER_UPSERT_SQL["patients"]),
    (p.conditions_silver_upsert, p.SILVER_UPSERT_SQL["conditions"]),
    (p.medications_silver_upsert, p.SILVER_UPSERT_SQL["medications"]),
    (p.claims_transactions_silver_upsert, p.SILVER_UPSERT_SQL["claims_transactions"]),
    (p.encounters_quarantine, rules.ENCOUNTERS_QUARANTINE_SQL),
    (p.quarantine_split, rules.QUARANTINE_SPLIT_SQL),
    (p.quality_metrics, rules.QUALITY_METRICS_SQL),
    (p.late_file_upsert, p.LATE_FILE_UPSERT_SQL),
    (refresh.full_refresh_rebuild, refresh.FULL_REFRESH_REBUILD_SQL),
    (refresh.spec_driven_refresh, refresh.SPEC_DRIVEN_REFRESH_SQL),
    (refresh.single_entity_reset, refresh.SINGLE_ENTITY_RESET_SQL),
    (p.bronze_line_ingest, p.BRONZE_LINE_INGEST_SQL),
    (p.incremental_refresh_rerun, p.INCREMENTAL_REFRESH_RERUN_SQL),
    (p.encounters_lines_to_silver, p.ENCOUNTERS_LINES_TO_SILVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_silver_layout_report(spark, sf001):
    layout = p.silver_layout_report(spark, sf001).collect()
    con = duck(sf001)
    current = con.execute(f"SELECT count(*) FROM ({p.SILVER_UPSERT_SQL['encounters']})").fetchone()[0]
    assert sum(r["current_rows"] for r in layout) == current
    assert len(layout) > 1 and all(r["current_rows"] <= r["stored_rows"] for r in layout)
