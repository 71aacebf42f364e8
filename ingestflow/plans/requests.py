"""Jobs over intended control-plane requests: building, SQL functions, arrays and JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.json import json_compact, json_path_text, json_valid
from ingestflow.functions.requests import VERBS, build_requests, register_functions
from ingestflow.storage import read_table


def api_request_build(spark: SparkSession, root: str) -> DataFrame:
    """Method, full path and compact JSON body of each request row."""
    built = build_requests(read_table(spark, root, "api_requests"))
    return built.select("request_id", F.col("_method").alias("method"), F.col("_path").alias("path"),
                        F.col("_json").alias("json"))


def register_functions_query(spark: SparkSession, root: str) -> DataFrame:
    """Build every request through the session SQL functions, called with named arguments."""
    register_functions(spark)
    read_table(spark, root, "api_requests").createOrReplaceTempView("api_requests")
    calls = " ".join(
        f"WHEN '{v}' THEN api_{v.lower()}(endpoint => endpoint, resource => resource, "
        "path_parameters => path_parameters, query_parameters => query_parameters, body => body)"
        for v in VERBS)
    out = spark.sql(f"""
        SELECT request_id, r.method, r.path, r.json FROM (
          SELECT request_id,
                 CASE upper(trim(method)) {calls}
                 ELSE named_struct('method', CAST(NULL AS STRING),
                                   'path', api_path(endpoint => endpoint, resource => resource,
                                                    path_parameters => path_parameters, query_parameters => query_parameters),
                                   'json', api_json(body => body)) END AS r
          FROM api_requests)""")
    return out


def array_functions(spark: SparkSession, root: str) -> DataFrame:
    """Element counts, the combined list and the joined query string of each request's parameters."""
    df = read_table(spark, root, "api_requests")
    pp, qp = F.col("path_parameters"), F.col("query_parameters")
    empty = F.array().cast("array<string>")
    return df.select("request_id",
                     F.when(pp.isNotNull(), F.size(pp)).cast("int").alias("path_count"),
                     F.when(qp.isNotNull(), F.size(qp)).cast("int").alias("query_count"),
                     F.array_compact(F.concat(F.coalesce(pp, empty), F.coalesce(qp, empty))).alias("all_params"),
                     F.array_join(qp, "&").alias("joined_query"))


def json_functions(spark: SparkSession, root: str) -> DataFrame:
    """Validity, two extracted fields and the compact form of each request body."""
    df = read_table(spark, root, "api_requests")
    return df.select("request_id", json_valid("body").alias("body_valid"),
                     json_path_text("body", "comment").alias("comment"),
                     json_path_text("body", "properties", "quality").alias("quality"),
                     json_compact("body").alias("body_compact"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------
_PATH = ("endpoint || '/' || resource || CASE WHEN path_parameters IS NOT NULL THEN '/' || array_to_string(list_filter(path_parameters, lambda x: x IS NOT NULL), '/') ELSE '' END"
         " || CASE WHEN query_parameters IS NOT NULL THEN '?' || array_to_string(list_filter(query_parameters, lambda x: x IS NOT NULL), '&') ELSE '' END")
_METHOD = "CASE WHEN upper(trim(method)) IN ('GET', 'PUT', 'PATCH', 'POST', 'DELETE') THEN upper(trim(method)) END"
_JSON = "CASE WHEN json_valid(body) THEN json(body)::VARCHAR END"
API_REQUEST_BUILD_SQL = f"SELECT request_id, {_METHOD} AS method, {_PATH} AS path, {_JSON} AS json FROM api_requests"
ARRAY_FUNCTIONS_SQL = """
SELECT request_id, len(path_parameters)::INT AS path_count, len(query_parameters)::INT AS query_count,
       list_filter(list_concat(coalesce(path_parameters, []), coalesce(query_parameters, [])), lambda x: x IS NOT NULL) AS all_params,
       CASE WHEN query_parameters IS NOT NULL THEN array_to_string(list_filter(query_parameters, lambda x: x IS NOT NULL), '&') END AS joined_query
FROM api_requests"""
JSON_FUNCTIONS_SQL = """
SELECT request_id, CASE WHEN body IS NOT NULL THEN json_valid(body) END AS body_valid,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.comment') END AS comment,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.properties.quality') END AS quality,
       CASE WHEN json_valid(body) THEN json(body)::VARCHAR END AS body_compact
FROM api_requests"""
