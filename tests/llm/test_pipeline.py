"""Every stage of the corpus pipeline on odd rows made up for the test."""

import os

import pytest

import corpus_pipeline
from ingestflow.storage import read_table

BASE = " ".join(f"plain{i}" for i in range(80))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    benchmark = read_table(spark, folder, "benchmark").orderBy("item_id").first()["text"]
    texts = {1: None, 2: "", 3: BASE, 4: BASE.replace("plain7 ", "other "), 5: f"some words before {benchmark} and after",
             6: "a line that two documents have\nown words of six", 7: "a line that two documents have\nown words of seven"}
    rows = [(i, text, None if text is None else "en", None, 0, 5.0, "x") for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"
    return spark.createDataFrame([*rows, rows[2]], schema)


KEPT = {"toxicity": [1, 2, 3, 3, 4, 5, 6, 7], "shared lines": [1, 2, 3, 3, 4, 5, 6, 7], "near-duplicates": [1, 2, 3, 3, 5, 6, 7],
        "benchmark leaks": [1, 2, 3, 3, 4, 6, 7], "language mix": [1, 2, 3, 3, 4, 5, 6, 7]}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage(spark, folder, docs, name, stage):
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == KEPT[name]
    assert {r.score for r in rows} == {5.0} and {r.component_id for r in rows} == {"x"}
    if name != "language mix":
        assert result.columns == docs.columns
    if name == "shared lines":
        assert next(r.text for r in rows if r.doc_id == 7) == "own words of seven"
    assert stage(spark, docs.limit(0), folder).count() == 0
