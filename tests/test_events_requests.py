import pytest

from ingestflow.plans import events, requests
from tests.compare import assert_same, duck

CASES = [
    (events.explode_event_details, events.EXPLODE_EVENT_DETAILS_SQL),
    (events.quality_event_report, events.QUALITY_EVENT_REPORT_SQL),
    (events.recent_run_events, events.RECENT_RUN_EVENTS_SQL),
    (events.flow_status_summary, events.FLOW_STATUS_SUMMARY_SQL),
    (requests.api_request_build, requests.API_REQUEST_BUILD_SQL),
    (requests.register_functions_query, requests.API_REQUEST_BUILD_SQL),
    (requests.array_functions, requests.ARRAY_FUNCTIONS_SQL),
    (requests.json_functions, requests.JSON_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_json_helpers_on_odd_documents(spark):
    from ingestflow.functions.json import json_compact, json_members, json_valid

    # made-up JSON documents for the test
    docs = ['{"b": "x", "a": {"z": 1, "y": [1, 2]}}', '{"a":1} junk', "{'a': 1}", '"s"', "null", "[1, 2]", "{}", "{\"a\":", None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string")
    got = {r["i"]: r for r in df.select("i", json_valid("d").alias("ok"), json_compact("d").alias("c"),
                                         json_members("d").alias("m")).collect()}
    assert got[0]["c"] == '{"b":"x","a":{"z":1,"y":[1,2]}}'
    assert [(m["pos"], m["key"], m["value"]) for m in got[0]["m"]] == [(0, "b", '"x"'), (1, "a", '{"z":1,"y":[1,2]}')]
    assert [got[i]["ok"] for i in range(len(docs))] == [True, False, False, True, True, True, True, False, None]
    assert got[3]["c"] == '"s"' and got[4]["c"] == "null" and got[5]["c"] == "[1,2]"
    assert got[5]["m"] is None and got[6]["m"] == [] and got[1]["m"] is None
