"""Draft specs for landed entities that have none, from their headers and values."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.operators.parse import CODE_FORMAT, split_fields, strip_cr, typed
from ingestflow.operators.paths import folder
from ingestflow.specs import spec_from_dict
from ingestflow.storage import read_table, workspace, write_text

#: Types tried for a column, in this order; text otherwise.
CANDIDATES = {"bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType()}
#: Share of the filled values that a column's type must fit.
SHARE = 0.99


def _fits(value: Column, name: str) -> Column:
    fits = typed(value, CANDIDATES[name]).isNotNull()
    if name == "bigint":
        fits = fits & value.rlike(r"^[+-]?\d+$")
    return fits & ~value.rlike(CODE_FORMAT) if name in ("bigint", "double") else fits


def draft_columns(lines: DataFrame) -> DataFrame:
    """Per ``entity`` and header field: its name, how many values are filled, the type that nearly all of
    them fit, and how many don't. ``lines`` has ``entity`` and ``value``; an entity without a header is left out.
    """
    header = F.lower("value").rlike("^(id|start),")
    lines = lines.withColumn("value", strip_cr("value"))
    names = (lines.where(header).groupBy("entity").agg(F.min(F.lower("value")).alias("header"))
             .select("entity", F.posexplode(split_fields("header")).alias("position", "column_name")))
    value = F.trim("field")
    fields = lines.where(~header).select("entity", F.posexplode(split_fields("value")).alias("position", "field")).where(value != "")
    counts = fields.groupBy("entity", "position").agg(
        F.count("*").alias("filled"), *(F.count_if(_fits(value, name)).alias(name) for name in CANDIDATES))
    enough = [F.when(F.col(name) >= SHARE * F.col("filled"), F.struct(F.lit(name).alias("type"), F.col(name).alias("fitting")))
              for name in CANDIDATES]
    # Without a filled value there is nothing to tell a type by.
    chosen = F.when(F.col("filled") > 0, F.coalesce(*enough))
    return names.join(counts, ["entity", "position"], "left").select(
        "entity", (F.col("position") + 1).alias("position"), F.trim("column_name").alias("column_name"),
        F.coalesce(chosen["type"], F.lit("string")).alias("data_type"), F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce(F.col("filled") - chosen["fitting"], F.lit(0)).alias("misfits"))


def write_drafts(columns: DataFrame, path: str) -> None:
    """Write ``<path>/<entity>.json`` for each entity, in the form in which specs are kept."""
    entities = columns.groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("columns"))
    for row in entities.toLocalIterator():
        names = [re.sub(r"\W+", "_", c.column_name) or f"column_{c.position}" for c in row["columns"]]
        schema = ", ".join(f"{name} {c.data_type.upper()}" for name, c in zip(names, row["columns"], strict=True))
        doc = {"name": row["entity"], "ddl": {"schema": schema, "clauses": {"comment": f"Draft for {row['entity']}.",
                                                                            "table_properties": {"quality": "silver"}}},
               "expectations": {"warn": [], "drop": [], "fail": []}, "pkeys": [names[0]],
               "sequence_by": "file_metadata.file_modification_time", "stored_as": "SCD TYPE 1"}
        spec_from_dict(doc).validate()
        write_text(columns.sparkSession, f"{path}/{row['entity']}.json", json.dumps(doc, indent=2) + "\n")


def spec_draft(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Draft a spec for every landed entity without one; the columns found. Drafts go to ``out``."""
    out = out or workspace(spark, "spec-drafts")
    known = read_table(spark, root, "table_specs").select(
        F.regexp_extract("file_path", r"^specs/([^/]+)\.json$", 1).alias("entity")).where("entity != ''")
    lines = read_table(spark, root, "raw_lines").select(folder("file_metadata.file_path").alias("entity"), "value").join(
        known, "entity", "left_anti")
    draft_columns(lines).write.parquet(f"{out}/_columns")
    columns = spark.read.parquet(f"{out}/_columns")
    write_drafts(columns, f"{out}/specs")
    return columns


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------
_SPLIT = r"""list_transform(regexp_extract_all({} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
  lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END)"""
_TYPE_TESTS = {
    "bigint": r"regexp_full_match(v, '[+-]?(0|[1-9]\d*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL",
    "double": r"regexp_full_match(v, '[+-]?((0|[1-9]\d*)(\.\d*)?|\.\d+)')",
    "date": r"regexp_full_match(v, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(v AS DATE) IS NOT NULL",
    "timestamp": r"regexp_full_match(v, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(v AS TIMESTAMPTZ) IS NOT NULL",
}
SPEC_DRAFT_SQL = f"""
WITH l AS (SELECT regexp_extract(file_metadata.file_path, '([^/]*)/[^/]*$', 1) AS entity, regexp_replace(value, '\\r$', '') AS line FROM raw_lines),
     u AS (SELECT *, regexp_matches(lower(line), '^(id|start),') AS header FROM l
           WHERE entity NOT IN (SELECT regexp_extract(file_path, '^specs/([^/]+)[.]json$', 1) FROM table_specs)),
     h AS (SELECT entity, {_SPLIT.format('min(lower(line))')} AS names FROM u WHERE header GROUP BY entity),
     n AS (SELECT entity, unnest(names) AS name, unnest(range(1, len(names) + 1)) AS position FROM h),
     f AS (SELECT entity, fields, unnest(fields) AS field, unnest(range(1, len(fields) + 1)) AS position
           FROM (SELECT entity, {_SPLIT.format('line')} AS fields FROM u WHERE NOT header)),
     c AS (SELECT entity, position, count(*) AS filled, {', '.join(f'count(*) FILTER ({test}) AS "{name}"' for name, test in _TYPE_TESTS.items())}
           FROM (SELECT entity, position, trim(field) AS v FROM f) WHERE v <> '' GROUP BY ALL)
SELECT entity, position, trim(name), CASE {' '.join(f"""WHEN "{name}" >= {SHARE} * filled THEN '{name}'""" for name in _TYPE_TESTS)} ELSE 'string' END,
       coalesce(filled, 0), CASE {' '.join(f'WHEN "{name}" >= {SHARE} * filled THEN filled - "{name}"' for name in _TYPE_TESTS)} ELSE 0 END
FROM n LEFT JOIN c USING (entity, position)"""
