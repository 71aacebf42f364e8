"""Reports for reviewers: references between the silver tables, and what became of quarantined rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.quality import passes_all
from ingestflow.plans.current import silver
from ingestflow.plans.expected_sql import silver_sql
from ingestflow.specs import bundled_spec
from ingestflow.storage import read_table

#: Columns that point to another silver table: table, column, target table, the target's key.
REFERENCES = (
    ("encounters", "patient_id", "patients", "patient_id"),
    ("conditions", "patient_id", "patients", "patient_id"),
    ("medications", "patient_id", "patients", "patient_id"),
    ("claims_transactions", "patient_id", "patients", "patient_id"),
    ("conditions", "encounter_id", "encounters", "encounter_id"),
    ("medications", "encounter_id", "encounters", "encounter_id"),
    ("claims_transactions", "appointment_id", "encounters", "encounter_id"),
)


def silver_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between silver tables: rows, NULL references, and references to nothing.

    Rows are counted per referenced id before the join, so an id that very many rows share joins once.
    """
    def pointers(dataset):
        columns = [(c, t) for d, c, t, _ in REFERENCES if d == dataset]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target"), F.col(c).alias("id"))
                          for c, t in columns])
        return silver(spark, root, dataset).select(F.lit(dataset).alias("dataset"), F.inline(pairs))

    ids = reduce(DataFrame.unionByName, [pointers(d) for d in dict.fromkeys(r[0] for r in REFERENCES)])
    ids = ids.groupBy("dataset", "column_name", "target", "id").agg(F.count("*").alias("n"))
    held = reduce(DataFrame.unionByName, [
        silver(spark, root, t).select(F.lit(t).alias("target"), F.col(k).alias("id"), F.lit(True).alias("held"))
        for t, k in dict.fromkeys(r[2:] for r in REFERENCES)])
    broken = F.col("id").isNotNull() & F.col("held").isNull()
    found = ids.join(held, ["target", "id"], "left").groupBy("dataset", "column_name").agg(
        F.sum("n").alias("records"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_references"),
        F.sum(F.when(broken, F.col("n"))).alias("broken_references"), F.count_if(broken).alias("broken_ids"))
    declared = spark.createDataFrame([r[:3] for r in REFERENCES], "dataset string, column_name string, target string")
    return declared.join(found, ["dataset", "column_name"], "left").na.fill(0)


def quarantine_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Per encounter with rejected rows: whether a later drop repaired it, silver is outdated, or it is missing.

    One aggregate over the staged rows; a file without a time counts as the earliest.
    """
    valid = passes_all(bundled_spec("encounters").rules_for("drop"))
    # As a struct, a missing time is a value of its own and sorts first.
    time = F.struct(F.col("file_metadata.file_modification_time").alias("t"))
    seen = read_table(spark, root, "encounters").groupBy("encounter_id").agg(
        F.count_if(~valid).alias("rejected_rows"), F.min(F.when(~valid, time)).alias("first"),
        F.max(F.when(~valid, time)).alias("last"), F.max(F.when(valid, time)).alias("last_valid"))
    status = (F.when(F.col("last_valid").isNull(), "missing")
              .when(F.col("last_valid") >= F.col("last"), "repaired").otherwise("outdated"))
    return seen.where("rejected_rows > 0").select(
        "encounter_id", "rejected_rows", F.col("first.t").alias("first_rejected"), F.col("last.t").alias("last_rejected"),
        status.alias("status"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------

SILVER_REFERENCE_CHECK_SQL = " UNION ALL ".join(f"""
(WITH s AS ({silver_sql(d)}), b AS (SELECT {c} AS id FROM s WHERE {c} IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM ({silver_sql(t)}) x WHERE x.{k} = s.{c}))
 SELECT '{d}' AS dataset, '{c}' AS column_name, '{t}' AS target, (SELECT count(*) FROM s) AS records,
        (SELECT count(*) FROM s WHERE {c} IS NULL) AS null_references, (SELECT count(*) FROM b) AS broken_references,
        (SELECT count(DISTINCT id) FROM b) AS broken_ids)""" for d, c, t, k in REFERENCES)

QUARANTINE_FOLLOW_UP_SQL = """
WITH r AS (SELECT encounter_id, patient_id IS NOT NULL AND encounter_id IS NOT NULL AS valid,
                  coalesce(file_metadata.file_modification_time, '-infinity'::TIMESTAMPTZ) AS t FROM encounters),
     g AS (SELECT encounter_id, count(*) FILTER (WHERE NOT valid) AS rejected_rows, min(t) FILTER (WHERE NOT valid) AS first,
                  max(t) FILTER (WHERE NOT valid) AS last, max(t) FILTER (WHERE valid) AS last_valid FROM r GROUP BY 1)
SELECT encounter_id, rejected_rows, nullif(first, '-infinity'::TIMESTAMPTZ) AS first_rejected,
       nullif(last, '-infinity'::TIMESTAMPTZ) AS last_rejected,
       CASE WHEN last_valid IS NULL THEN 'missing' WHEN last_valid >= last THEN 'repaired' ELSE 'outdated' END AS status
FROM g WHERE rejected_rows > 0"""
