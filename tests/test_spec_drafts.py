import json

import pytest

from ingestflow.plans import spec_drafts
from ingestflow.specs import spec_from_json
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    assert_same(spec_drafts.spec_draft(spark, root, str(tmp_path)), duck(root), spec_drafts.SPEC_DRAFT_SQL)
    drafts = [spec_from_json(path.read_text()) for path in (tmp_path / "specs").glob("*.json")]
    assert drafts and all(draft.pkeys for draft in drafts)


def test_types_fit_the_values(spark, tmp_path):
    # made-up lines of a file
    values = [("7", "0042", "1.5", "2024-02-28", "2024-01-01T00:00:00Z", '" 1,5 "'), ("-12", "7", "2", "2024-02-29", "", "")] * 60
    lines = ["Id,Code,Cost,Day,When,Note,Empty\r", *(",".join(row) + ",,beyond" for row in values), "n/a"]
    got = spec_drafts.draft_columns(spark.createDataFrame([("labs", line) for line in lines], "entity string, value string"))
    columns = {r.column_name: (r.position, r.data_type, r.filled, r.misfits) for r in got.collect()}
    assert columns == {"id": (1, "bigint", 121, 1), "code": (2, "string", 120, 0), "cost": (3, "double", 120, 0),
                       "day": (4, "date", 120, 0), "when": (5, "timestamp", 60, 0), "note": (6, "string", 60, 0), "empty": (7, "string", 0, 0)}
    spec_drafts.write_drafts(got, str(tmp_path))
    assert json.loads((tmp_path / "labs.json").read_text())["ddl"]["schema"].startswith("id BIGINT, code STRING, cost DOUBLE, day DATE")
