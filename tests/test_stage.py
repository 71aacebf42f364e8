import pytest

from ingestflow.plans import pipelines, refresh, stage
from ingestflow.storage import read_table


def test_entities_without_lines_are_empty(spark, sf001, tmp_path):
    read_table(spark, sf001, "table_specs").write.parquet(f"{tmp_path}/table_specs.parquet")
    lines = read_table(spark, sf001, "raw_lines").where("file_metadata.file_path LIKE '%/patients/%'")
    lines.write.parquet(f"{tmp_path}/raw_lines.parquet")
    assert stage.conditions_stage_parse(spark, str(tmp_path)).count() == 0
    totals = {r["entity"]: r for r in refresh.spec_driven_refresh(spark, str(tmp_path)).collect()}
    assert totals["patients"]["silver_records"] > 0
    assert set(totals["conditions"][1:]) == {0} and len(totals) == 5
