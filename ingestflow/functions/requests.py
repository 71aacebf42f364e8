"""Control-plane request building as column logic and as session SQL functions.

A request row names an endpoint, a resource, optional path and query parameter lists and an
optional JSON body. The path is ``endpoint/resource[/p1/p2...][?q1&q2...]``: a NULL list omits its
part, an empty list keeps its separator, NULL elements are skipped and nothing is escaped. No
request is sent; these functions only derive what would be sent.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.json import MARKED_NUMBER, NEXT_NUMBER, NUMBER, json_compact

VERBS = ("GET", "PUT", "PATCH", "POST", "DELETE")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def request_method(method) -> Column:
    m = F.upper(F.trim(_c(method)))
    return F.when(m.isin(*VERBS), m)


def request_path(endpoint, resource, path_parameters, query_parameters) -> Column:
    pp, qp = _c(path_parameters), _c(query_parameters)
    return F.concat(_c(endpoint), F.lit("/"), _c(resource),
                    F.when(pp.isNotNull(), F.concat(F.lit("/"), F.array_join(pp, "/"))).otherwise(F.lit("")),
                    F.when(qp.isNotNull(), F.concat(F.lit("?"), F.array_join(qp, "&"))).otherwise(F.lit("")))


def build_requests(df, method="method", endpoint="endpoint", resource="resource",
                   path_parameters="path_parameters", query_parameters="query_parameters", body="body"):
    """Add ``method``, ``path`` and ``json`` columns describing each intended request."""
    return df.select("*", request_method(method).alias("_method"),
                     request_path(endpoint, resource, path_parameters, query_parameters).alias("_path"),
                     json_compact(body).alias("_json"))


_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_bad')"


def _parsed(body: str) -> str:
    return f"from_json(concat('{{\"v\":', {body}, '}}'), 'v string, _bad string', {_STRICT})"


_MARKED = f"regexp_replace(body, r'{NEXT_NUMBER}', '$1\"{NUMBER}$2\"')"
_COMPACT_SQL = (
    "CASE WHEN body IS NULL OR trim(body) = '' THEN NULL "
    f"WHEN {_parsed('body')}._bad IS NOT NULL THEN NULL "
    # A member after the body must still be there, and no third one: else the body isn't one whole value.
    f"WHEN coalesce(size(map_keys(from_json(concat('{{\"v\":', body, ',\"end\":0}}'), 'map<string,string>', {_STRICT}))), 0) <> 2 "
    "THEN NULL "
    f"WHEN body RLIKE '^\\\\s*\"' THEN regexp_extract(to_json(array({_parsed('body')}.v)), '^\\\\[(.*)\\\\]$', 1) "
    f"ELSE coalesce(regexp_replace({_parsed(_MARKED)}.v, r'{MARKED_NUMBER}', '$1'), 'null') END")

REQUEST_TYPE = "STRUCT<method: STRING, path: STRING, json: STRING>"


def function_statements(prefix: str = "api", tables: str = "tables") -> list[str]:
    """SQL statements that define the request functions for a session; ``tables`` is the resource path
    that the service lists tables under."""
    args = ("endpoint STRING, resource STRING, path_parameters ARRAY<STRING>, "
            "query_parameters ARRAY<STRING>, body STRING")
    stmts = [
        f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_path(endpoint STRING, resource STRING, "
        "path_parameters ARRAY<STRING>, query_parameters ARRAY<STRING>) RETURNS STRING RETURN "
        "concat(endpoint, '/', resource, "
        "CASE WHEN path_parameters IS NOT NULL THEN concat('/', array_join(path_parameters, '/')) ELSE '' END, "
        "CASE WHEN query_parameters IS NOT NULL THEN concat('?', array_join(query_parameters, '&')) ELSE '' END)",
        f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_json(body STRING) RETURNS STRING RETURN {_COMPACT_SQL}",
    ]
    for verb in VERBS:
        stmts.append(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_{verb.lower()}({args}) RETURNS {REQUEST_TYPE} RETURN "
            f"named_struct('method', '{verb}', "
            f"'path', {prefix}_path(endpoint => endpoint, resource => resource, path_parameters => path_parameters, "
            "query_parameters => query_parameters), "
            f"'json', {prefix}_json(body => body))")
    stmts.append(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_get_table(endpoint STRING, full_name STRING, "
        f"query_parameters ARRAY<STRING>) RETURNS {REQUEST_TYPE} RETURN "
        f"{prefix}_get(endpoint => endpoint, resource => '{tables}', path_parameters => array(full_name), "
        "query_parameters => query_parameters, body => CAST(NULL AS STRING))")
    return stmts


def register_functions(spark: SparkSession, prefix: str = "api", tables: str = "tables") -> list[str]:
    """Define the request functions in the session; returns their names."""
    for stmt in function_statements(prefix, tables):
        spark.sql(stmt)
    return [f"{prefix}_path", f"{prefix}_json", *[f"{prefix}_{v.lower()}" for v in VERBS], f"{prefix}_get_table"]
