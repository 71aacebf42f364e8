"""Jobs over listings of simulator drop folders and of the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators import landing
from ingestflow.operators.paths import file_name, folder
from ingestflow.storage import read_table


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the simulator's run folders with run id, entity, name, size, time and CSV/marker flags."""
    return landing.file_manifest(read_table(spark, root, "drop_files"))


def order_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the drop folder ordered by the UTC time in their names (unparseable names last), with file counts."""
    return landing.order_runs(read_table(spark, root, "drop_files"))


def new_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV files of the run folders whose landing destination is not in the landing listing (paths only)."""
    fresh = landing.new_files(read_table(spark, root, "drop_files"), read_table(spark, root, "landed_files"))
    return fresh.select("source_path", "destination_path")


def pending_run_selection(spark: SparkSession, root: str) -> DataFrame:
    """Runs without a processed marker, so corruption and landing run once per drop."""
    return landing.pending_runs(read_table(spark, root, "drop_files"))


def landing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Files a landing would copy now: new destinations, one source each, in run order."""
    plan = landing.landing_plan(read_table(spark, root, "drop_files"), read_table(spark, root, "landed_files"))
    return plan.select("run_id", "entity", "source_path", "destination_path", "length", "run_time")


def string_functions(spark: SparkSession, root: str) -> DataFrame:
    """File name, folder, stem, run id, slug and temp flag of each landed path."""
    df = read_table(spark, root, "landed_files")
    name = file_name("path")
    stem = F.when(name.endswith(".csv"), F.expr("substring(regexp_extract(path, '([^/]*)$', 1), 1, "
                                                "length(regexp_extract(path, '([^/]*)$', 1)) - 4)")).otherwise(name)
    run_id = F.when(F.substring(stem, 21, 1) == "_", F.substring(stem, 1, 20))
    slug = F.translate(F.lower(folder("path")), "_.", "--")
    return df.select("path", name.alias("file_name"), folder("path").alias("folder"), stem.alias("stem"),
                     run_id.alias("run_id"), slug.alias("slug"), name.startswith("_tmp_").alias("is_temp"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------
_RUN = "nullif(regexp_extract(path, '^/data/output/csv/([^/]+)/', 1), '')"
_REL = "CASE WHEN {run} IS NOT NULL THEN regexp_extract(path, '^/data/output/csv/[^/]+/(.*)$', 1) END".format(run=_RUN)
_ENTITY = f"CASE WHEN NOT contains({_REL}, '/') THEN split_part({_REL}, '.', 1) ELSE split_part({_REL}, '/', 1) END"
_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_RUN_TIME = (f"CASE WHEN regexp_matches({{r}}, '^\\d{{{{4}}}}_\\d{{{{2}}}}_\\d{{{{2}}}}T\\d{{{{2}}}}_\\d{{{{2}}}}_\\d{{{{2}}}}Z$') "
             f"THEN try_strptime({{r}} || '+0000', '%Y_%m_%dT%H_%M_%SZ%z') END")
FILE_MANIFEST_SQL = f"""
SELECT path, {_RUN} AS run_id, {_ENTITY} AS entity, {_NAME} AS file_name, length, modification_time,
       ends_with({_NAME}, '.csv') AS is_csv, coalesce({_REL} = 'data_quality_output/SUCCESS.txt', false) AS is_marker
FROM drop_files"""
ORDER_RUNS_SQL = f"""
WITH r AS (SELECT {_RUN} AS run_id, count(*) AS files FROM drop_files WHERE {_RUN} IS NOT NULL GROUP BY 1)
SELECT run_id, {_RUN_TIME.format(r='run_id')} AS run_time, files,
       row_number() OVER (ORDER BY {_RUN_TIME.format(r='run_id')} ASC NULLS LAST, run_id)::INT AS run_rank FROM r"""
_CANDIDATES = f"""
SELECT path AS source_path, {_RUN} AS run_id, {_ENTITY} AS entity, length,
       CASE WHEN NOT contains({_REL}, '/') THEN '/data/landing/' || {_ENTITY} || '/' || {_RUN} || '_' || {_ENTITY} || '.csv'
            ELSE '/data/landing/' || {_ENTITY} || '/' || {_RUN} || '_' || {_ENTITY} || '_' || {_NAME} END AS destination_path
FROM drop_files WHERE {_RUN} IS NOT NULL AND ends_with({_NAME}, '.csv') AND NOT starts_with({_REL}, 'data_quality_output/')"""
NEW_FILES_SQL = f"SELECT source_path, destination_path FROM ({_CANDIDATES}) WHERE destination_path NOT IN (SELECT path FROM landed_files)"
PENDING_RUN_SELECTION_SQL = f"""
SELECT {_RUN} AS run_id, {_RUN_TIME.format(r=_RUN)} AS run_time, count(*) FILTER (WHERE ends_with({_NAME}, '.csv')) AS csv_files
FROM drop_files WHERE {_RUN} IS NOT NULL GROUP BY 1
HAVING NOT bool_or(coalesce({_REL} = 'data_quality_output/SUCCESS.txt', false))"""
STRING_FUNCTIONS_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder,
       CASE WHEN ends_with(regexp_extract(path, '([^/]*)$', 1), '.csv') THEN regexp_extract(path, '([^/]*)$', 1)[:-5]
            ELSE regexp_extract(path, '([^/]*)$', 1) END AS stem,
       NULL AS run_id,
       replace(replace(lower(regexp_extract(path, '([^/]*)/[^/]*$', 1)), '_', '-'), '.', '-') AS slug,
       starts_with(regexp_extract(path, '([^/]*)$', 1), '_tmp_') AS is_temp
FROM landed_files"""
STRING_FUNCTIONS_SQL = f"""
SELECT path, file_name, folder, stem, CASE WHEN substr(stem, 21, 1) = '_' THEN substr(stem, 1, 20) END AS run_id, slug, is_temp
FROM ({STRING_FUNCTIONS_SQL.replace('NULL AS run_id,', '')})"""
