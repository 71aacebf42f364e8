"""Patient records over time, and what silver holds about each patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.plans.current import silver
from ingestflow.plans.expected_sql import silver_sql
from ingestflow.plans.pipelines import replay_staged
from ingestflow.specs import bundled_spec
from ingestflow.storage import read_table, workspace
from ingestflow.streaming.history import HistoryFlow
from ingestflow.streaming.replay import time_key


def patients_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each patient record with the time span in which it was valid."""
    work = workspace(spark, "patients-history")
    flow = HistoryFlow(spark, bundled_spec("patients"), f"{work}/patients")
    for _ in replay_staged(read_table(spark, root, "patients"), flow, f"{work}/arrivals", time_key(F.col("ingest_time"))):
        pass
    return flow.write_history()


def patient_care_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per current patient: encounters, open conditions and medications, billed cost and outstanding balance.

    The four tables are summed per patient in one aggregate over their union, so a patient with very
    many records costs one row per task before the shuffle.
    """
    def records(entity, **columns):
        return silver(spark, root, entity).select("patient_id", *[c.alias(n) for n, c in columns.items()])

    parts = [
        records("encounters", encounter=F.lit(1), start=F.col("encounter_start_date"), cost=F.col("total_claim_cost")),
        records("conditions", condition=F.col("condition_stop_date").isNull().cast("int")),
        records("medications", medication=F.col("medication_stop_date").isNull().cast("int")),
        records("claims_transactions", balance=F.col("outstanding")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    care = rows.groupBy("patient_id").agg(
        F.sum("encounter").alias("encounters"), F.max("start").alias("last_encounter"),
        F.sum("condition").alias("open_conditions"), F.sum("medication").alias("open_medications"),
        F.sum("cost").alias("total_claim_cost"), F.sum("balance").cast("decimal(28,2)").alias("outstanding"))
    counts = ["encounters", "open_conditions", "open_medications", "total_claim_cost", "outstanding"]
    return (silver(spark, root, "patients").select("patient_id").join(care, "patient_id", "left")
            .na.fill(0, counts)
            .select("patient_id", "encounters", "last_encounter", *counts[1:]))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------

_COLUMNS = bundled_spec("patients").column_names
_TIME = "file_metadata.file_modification_time"
PATIENTS_HISTORY_SQL = f"""
WITH ranked AS (SELECT *, {_TIME} AS valid_from, row_number() OVER (PARTITION BY patient_id, {_TIME}
                  ORDER BY file_metadata.file_path DESC NULLS LAST, ingest_time DESC NULLS LAST,
                           {', '.join(f'"{c}" DESC NULLS LAST' for c in _COLUMNS)}) AS _rn
                FROM patients WHERE patient_id IS NOT NULL),
     versions AS (SELECT *, row({', '.join(f'"{c}"' for c in _COLUMNS)}) AS _row FROM ranked WHERE _rn = 1),
     steps AS (SELECT *, lag(_row) OVER w AS _before, row_number() OVER w AS _n FROM versions
               WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST))
SELECT {', '.join(f'"{c}"' for c in _COLUMNS)}, valid_from,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM steps WHERE _n = 1 OR _row IS DISTINCT FROM _before"""

PATIENT_CARE_SUMMARY_SQL = f"""
WITH e AS (SELECT patient_id, count(*) AS n, max(encounter_start_date) AS latest, sum(total_claim_cost) AS cost
           FROM ({silver_sql('encounters')}) GROUP BY 1),
     c AS (SELECT patient_id, count(*) AS n FROM ({silver_sql('conditions')}) WHERE condition_stop_date IS NULL GROUP BY 1),
     m AS (SELECT patient_id, count(*) AS n FROM ({silver_sql('medications')}) WHERE medication_stop_date IS NULL GROUP BY 1),
     t AS (SELECT patient_id, sum(outstanding) AS balance FROM ({silver_sql('claims_transactions')}) GROUP BY 1)
SELECT p.patient_id, coalesce(e.n, 0) AS encounters, e.latest AS last_encounter, coalesce(c.n, 0) AS open_conditions,
       coalesce(m.n, 0) AS open_medications, coalesce(e.cost, 0) AS total_claim_cost, coalesce(t.balance, 0) AS outstanding
FROM ({silver_sql('patients')}) p LEFT JOIN e USING (patient_id) LEFT JOIN c USING (patient_id)
     LEFT JOIN m USING (patient_id) LEFT JOIN t USING (patient_id)"""
