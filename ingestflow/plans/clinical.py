"""Reports on care across the current records: what diagnoses cost, and who came back to hospital."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.operators.cdc import current_rows
from ingestflow.plans.expected_sql import silver_sql
from ingestflow.specs import bundled_spec
from ingestflow.storage import read_table

DAYS_30 = 30 * 24 * 3600


def _current(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return current_rows(read_table(spark, root, entity), bundled_spec(entity))


def condition_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosis code: patients who have it, and number and cost of the encounters and medications given for it."""
    zero = {"patients": F.lit(0).cast("bigint"), "encounters": F.lit(0).cast("bigint"), "encounter_cost": F.lit(0.0),
            "medications": F.lit(0).cast("bigint"), "medication_cost": F.lit(0).cast("decimal(28,2)")}

    def part(entity: str, code: str, **sums) -> DataFrame:
        by_code = _current(spark, root, entity).where(F.col(code).isNotNull()).groupBy(F.col(code).alias("condition_code"))
        return by_code.agg(*(F.coalesce(value, zero[name]).alias(name) for name, value in sums.items())).select(
            "condition_code", *(name if name in sums else value.alias(name) for name, value in zero.items()))

    parts = [part("conditions", "condition_code", patients=F.count_distinct("patient_id")),
             part("encounters", "reason_code", encounters=F.count("*"), encounter_cost=F.sum("total_claim_cost")),
             part("medications", "reason_code", medications=F.count("*"), medication_cost=F.sum("total_cost"))]
    return reduce(DataFrame.unionByName, parts).groupBy("condition_code").agg(
        *(F.sum(name).cast("decimal(28,2)" if name == "medication_cost" else zero_type).alias(name) for name, zero_type in (
            ("patients", "bigint"), ("encounters", "bigint"), ("encounter_cost", "double"), ("medications", "bigint"),
            ("medication_cost", "decimal(28,2)"))))


def readmissions_30_day(spark: SparkSession, root: str) -> DataFrame:
    """Each completed inpatient stay with the same patient's next other stay that began within 30 days of its end.

    Stays are not paired. A patient's time is cut into spans of 30 days; a stay's start counts in its own
    span and the one before, so a discharge finds every start it may need in its span, by a running
    minimum from late to early. A very active patient so spreads over many tasks.
    """
    stays = _current(spark, root, "encounters").where(F.lower(F.trim("encounter_class")) == "inpatient").select(
        "patient_id", "encounter_id", F.col("encounter_start_date").alias("start"), F.col("encounter_end_date").alias("end"))

    def span(time: str) -> F.Column:
        return F.floor(F.unix_timestamp(time) / DAYS_30)

    starts = stays.where("start IS NOT NULL").withColumn("span", F.explode(F.array(span("start"), span("start") - 1)))
    late_first = Window.partitionBy("patient_id", "span").orderBy(F.col("start").desc(), F.col("encounter_id").desc())
    stay = F.struct("start", "encounter_id")
    # A stay may end when it began or, by mistake, before: then the start it finds is its own, and the one after counts.
    starts = starts.select("patient_id", "span", F.col("start").alias("time"), F.struct(
        stay.alias("stay"), F.lag(stay).over(late_first).alias("after")).alias("found"))
    ends = stays.where("end IS NOT NULL").select("patient_id", span("end").alias("span"), F.col("end").alias("time"), "encounter_id")
    from_here = Window.partitionBy("patient_id", "span").orderBy(F.col("time").desc())
    nearest = ends.unionByName(starts, allowMissingColumns=True).withColumn(
        "found", F.min("found").over(from_here)).where("encounter_id IS NOT NULL")
    other = F.when(F.col("found.stay.encounter_id") == F.col("encounter_id"), F.col("found.after")).otherwise(F.col("found.stay"))
    in_time = F.col("other.start") <= F.col("time") + F.expr("INTERVAL 720 HOURS")
    return nearest.withColumn("other", other).select(
        "encounter_id", "patient_id", F.col("time").alias("discharged"),
        F.when(in_time, F.col("other.encounter_id")).alias("readmission_id"), F.when(in_time, F.col("other.start")).alias("readmitted"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------
CONDITION_COST_SUMMARY_SQL = f"""
WITH c AS (SELECT condition_code AS code, count(DISTINCT patient_id) AS patients FROM ({silver_sql('conditions')}) GROUP BY 1),
     e AS (SELECT reason_code AS code, count(*) AS n, sum(total_claim_cost) AS cost FROM ({silver_sql('encounters')}) GROUP BY 1),
     m AS (SELECT reason_code AS code, count(*) AS n, sum(total_cost) AS cost FROM ({silver_sql('medications')}) GROUP BY 1),
     codes AS (SELECT code FROM c UNION SELECT code FROM e UNION SELECT code FROM m)
SELECT code, coalesce(patients, 0), coalesce(e.n, 0), coalesce(e.cost, 0), coalesce(m.n, 0), coalesce(m.cost, 0)
FROM codes LEFT JOIN c USING (code) LEFT JOIN e USING (code) LEFT JOIN m USING (code) WHERE code IS NOT NULL"""
READMISSIONS_30_DAY_SQL = f"""
WITH s AS (SELECT * FROM ({silver_sql('encounters')}) WHERE lower(trim(encounter_class)) = 'inpatient')
SELECT a.encounter_id, a.patient_id, a.encounter_end_date, arg_min(b.encounter_id, (b.encounter_start_date, b.encounter_id)), min(b.encounter_start_date)
FROM s a LEFT JOIN s b ON a.patient_id = b.patient_id AND a.encounter_id <> b.encounter_id
  AND b.encounter_start_date BETWEEN a.encounter_end_date AND a.encounter_end_date + INTERVAL 720 HOURS
WHERE a.encounter_end_date IS NOT NULL GROUP BY ALL"""
