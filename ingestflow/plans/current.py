"""Reports over the current (silver) state of staged entities, computed in batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.operators.cdc import change_feed, current_rows
from ingestflow.plans.expected_sql import silver_sql
from ingestflow.specs import bundled_spec
from ingestflow.storage import read_table


def silver(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Current row per key of one staged entity under its bundled spec."""
    return current_rows(read_table(spark, root, entity), bundled_spec(entity))


def current_encounters_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Current encounters, cost and coverage per encounter class (trimmed, lower-cased)."""
    cur = silver(spark, root, "encounters")
    return (cur.groupBy(F.lower(F.trim("encounter_class")).alias("encounter_class"))
               .agg(F.count(F.lit(1)).alias("encounters"),
                    F.sum("total_claim_cost").alias("total_claim_cost"),
                    F.sum("payer_coverage").alias("payer_coverage"),
                    F.count_if(F.col("payer_coverage") < 0).alias("negative_coverage")))


def payer_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current encounters per payer: count, billed cost, covered amount and coverage ratio."""
    cur = silver(spark, root, "encounters")
    agg = cur.groupBy("payer_id").agg(F.count(F.lit(1)).alias("encounters"),
                                       F.sum("total_claim_cost").alias("total_claim_cost"),
                                       F.sum("payer_coverage").alias("payer_coverage"))
    ratio = F.when(F.col("total_claim_cost") != 0, F.col("payer_coverage") / F.col("total_claim_cost"))
    return agg.withColumn("coverage_ratio", ratio)


def claim_balance_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's current claim balance: charges, payments, adjustments, outstanding.

    One patient holds a large share of transactions; the aggregate is partial on the map side, so
    that patient's rows are summed per task before the shuffle and never gathered in one task.
    """
    cur = silver(spark, root, "claims_transactions")
    zero = F.lit(0).cast("decimal(28,2)")

    def total(c):
        return F.coalesce(F.sum(c).cast("decimal(28,2)"), zero)

    return cur.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        total(F.when(F.col("type") == "CHARGE", F.col("amount"))).alias("charges"),
        total("payments").alias("payments"),
        total("adjustments").alias("adjustments"),
        total("outstanding").alias("outstanding"))


def medication_cost_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Current medication records per code: records, dispenses, total cost, negative-cost records."""
    cur = silver(spark, root, "medications")
    return cur.groupBy("medication_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("dispenses").alias("dispenses"),
        F.coalesce(F.sum("total_cost").cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)")).alias("total_cost"),
        F.count_if(F.col("total_cost") < 0).alias("negative_cost_records"))


def top_cost_encounters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` current encounters with the highest total claim cost (a top-k report).

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own top k and
    only those rows are merged, so no full sort or shuffle of the table happens.
    """
    from ingestflow.operators.ordering import top_k

    cur = silver(spark, root, "encounters")
    top = top_k(cur, [F.col("total_claim_cost").desc_nulls_last(), F.col("encounter_id").asc_nulls_first()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "encounter_id", "total_claim_cost",
                      "encounter_class", "patient_id")


#: Ingests before this instant form the "before" version of the change feed.
MID_YEAR = "2024-07-01T00:00:00Z"


def encounters_change_feed(spark: SparkSession, root: str, cutoff: str = MID_YEAR) -> DataFrame:
    """Inserts, updates and deletes of current encounters between ingests before ``cutoff`` and all ingests."""
    spec = bundled_spec("encounters")
    staged = read_table(spark, root, "encounters")
    before = current_rows(staged.filter(F.col("ingest_time") < F.lit(cutoff).cast("timestamp")), spec)
    after = current_rows(staged, spec)
    # The drop rules keep only rows with an encounter_id, so the key is never NULL here.
    return change_feed(before, after, spec.pkeys, spec.column_names, keys_not_null=True)


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged files ingested after a file of the same entity with a later modification time.

    Files are first reduced to one row each; the count per file is an exact dominance count
    (:func:`ingestflow.operators.cdc.newer_before`), computed without pairing files.
    """
    from ingestflow.storage import STAGED_ENTITIES

    files = None
    for name in STAGED_ENTITIES:
        f = (read_table(spark, root, name)
             .select(F.lit(name).alias("dataset"), F.col("file_metadata.file_path").alias("file_path"),
                     F.col("file_metadata.file_modification_time").alias("file_modification_time"),
                     "ingest_time")
             .distinct())
        files = f if files is None else files.unionByName(f)
    from ingestflow.operators.cdc import newer_before

    counted = newer_before(files, "dataset", "file_modification_time", "ingest_time", "newer_files_before")
    return (counted.filter(F.col("newer_files_before") > 0)
                   .select("dataset", "file_path", "file_modification_time", "ingest_time", "newer_files_before"))


def _digest(*columns: str) -> Column:
    """16 bytes that tell rows apart by the given columns, times to the microsecond."""
    text = F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.md5(text))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per staged entity: rows, exact repeats, same-file key conflicts and keys spread over files.

    The five tables are mapped to one shape (dataset and digests of key, file, entity columns and
    whole row) and counted together from one aggregate over one union, instead of separate passes
    per table.
    """
    from ingestflow.storage import STAGED_ENTITIES

    parts = []
    for name in STAGED_ENTITIES:
        spec = bundled_spec(name)
        df = read_table(spark, root, name)
        parts.append(df.select(F.lit(name).alias("dataset"),
                               _digest(*spec.pkeys).alias("key"),
                               _digest("file_metadata.file_path").alias("file"),
                               _digest(*spec.column_names).alias("entity_row"),
                               _digest(*df.columns).alias("row")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # One aggregate over the union; both branches below reuse its shuffle.
    distinct_rows = rows.groupBy("dataset", "key", "file", "entity_row", "row").agg(F.count(F.lit(1)).alias("n"))
    counts = distinct_rows.groupBy("dataset").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_file = (distinct_rows.select("dataset", "key", "file", "entity_row").distinct()
                             .groupBy("dataset", "key", "file").agg(F.count(F.lit(1)).alias("versions")))
    conflicts = per_file.groupBy("dataset").agg(F.count_if(F.col("versions") >= 2).alias("same_file_conflicts"))
    multi = (per_file.groupBy("dataset", "key").agg(F.count(F.lit(1)).alias("files"))
                     .groupBy("dataset").agg(F.count_if(F.col("files") > 1).alias("multi_file_keys")))
    return (counts.join(conflicts, "dataset", "left").join(multi, "dataset", "left")
                  .select("dataset", F.col("rows").cast("bigint").alias("rows"),
                          (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
                          F.coalesce("same_file_conflicts", F.lit(0)).cast("bigint").alias("same_file_conflicts"),
                          F.coalesce("multi_file_keys", F.lit(0)).cast("bigint").alias("multi_file_keys")))


def encounters_batch_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay the encounter upsert batch by batch (one batch per ingest time, in order).

    After each batch: its rows, keys newly inserted, keys whose kept row changed, and silver size.
    Computed without materialising each state: per key and batch the best version is reduced with
    a partial aggregate, a running maximum over the key's batches gives its state after each batch,
    and a change is a difference from the state after the key's previous batch.
    """
    from ingestflow.operators.quality import passes_all

    spec = bundled_spec("encounters")
    staged = read_table(spark, root, "encounters")
    batches = staged.groupBy(F.col("ingest_time").alias("batch_time")).agg(F.count(F.lit(1)).alias("batch_rows"))
    valid = staged.filter(passes_all(spec.rules_for("drop")))
    version = F.struct(F.col("file_metadata.file_modification_time").alias("t"), F.col("file_metadata.file_path").alias("f"),
                       F.col("ingest_time").alias("i"), F.struct(*spec.column_names).alias("row"))
    per_batch = valid.groupBy("encounter_id", F.col("ingest_time").alias("batch_time")).agg(F.max(version).alias("best"))
    by_key = Window.partitionBy("encounter_id").orderBy("batch_time")
    state = per_batch.withColumn("state", F.max("best").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    state = state.withColumn("prev", F.lag("state").over(by_key))
    changes = state.groupBy("batch_time").agg(
        F.count_if(F.col("prev").isNull()).alias("inserted_keys"),
        F.count_if(F.col("prev").isNotNull() & ~F.col("prev.row").eqNullSafe(F.col("state.row"))).alias("updated_keys"))
    out = batches.join(changes, "batch_time", "left").na.fill(0, ["inserted_keys", "updated_keys"])
    running = Window.orderBy("batch_time").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("batch_time", "batch_rows", "inserted_keys", "updated_keys",
                      F.sum("inserted_keys").over(running).cast("bigint").alias("silver_rows"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests.
# ---------------------------------------------------------------------------------------------

CURRENT_ENCOUNTERS_BY_CLASS_SQL = f"""
SELECT lower(trim(encounter_class)) AS encounter_class, count(*) AS encounters,
       sum(total_claim_cost) AS total_claim_cost, sum(payer_coverage) AS payer_coverage,
       count(*) FILTER (WHERE payer_coverage < 0) AS negative_coverage
FROM ({silver_sql('encounters')}) GROUP BY 1"""

PAYER_COVERAGE_SUMMARY_SQL = f"""
SELECT payer_id, count(*) AS encounters, sum(total_claim_cost) AS total_claim_cost,
       sum(payer_coverage) AS payer_coverage,
       CASE WHEN sum(total_claim_cost) <> 0 THEN sum(payer_coverage) / sum(total_claim_cost) END AS coverage_ratio
FROM ({silver_sql('encounters')}) GROUP BY 1"""

CLAIM_BALANCE_BY_PATIENT_SQL = f"""
SELECT patient_id, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE type = 'CHARGE'), 0)::DECIMAL(28,2) AS charges,
       coalesce(sum(payments), 0)::DECIMAL(28,2) AS payments,
       coalesce(sum(adjustments), 0)::DECIMAL(28,2) AS adjustments,
       coalesce(sum(outstanding), 0)::DECIMAL(28,2) AS outstanding
FROM ({silver_sql('claims_transactions')}) GROUP BY 1"""

MEDICATION_COST_BY_CODE_SQL = f"""
SELECT medication_code, count(*) AS records, sum(dispenses) AS dispenses,
       coalesce(sum(total_cost), 0)::DECIMAL(28,2) AS total_cost,
       count(*) FILTER (WHERE total_cost < 0) AS negative_cost_records
FROM ({silver_sql('medications')}) GROUP BY 1"""

TOP_COST_ENCOUNTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_claim_cost DESC NULLS LAST, encounter_id ASC NULLS FIRST)::INT AS rank,
       encounter_id, total_claim_cost, encounter_class, patient_id
FROM ({silver_sql('encounters')})
ORDER BY total_claim_cost DESC NULLS LAST, encounter_id ASC NULLS FIRST LIMIT 20"""

_ENC_COLS = bundled_spec("encounters").column_names
ENCOUNTERS_CHANGE_FEED_SQL = f"""
WITH b AS ({silver_sql('encounters', "ingest_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}),
     a AS ({silver_sql('encounters')}),
     j AS (SELECT b.encounter_id AS b_id, a.encounter_id AS a_id,
                  list_filter([{', '.join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _ENC_COLS)}], lambda x: x IS NOT NULL) AS changed
           FROM b FULL OUTER JOIN a ON b.encounter_id = a.encounter_id)
SELECT coalesce(a_id, b_id) AS encounter_id,
       CASE WHEN b_id IS NULL THEN 'insert' WHEN a_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN b_id IS NOT NULL AND a_id IS NOT NULL THEN changed ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE b_id IS NULL OR a_id IS NULL OR len(changed) > 0"""

LATE_FILE_REPORT_SQL = " UNION ALL ".join(f"""
(WITH f AS (SELECT DISTINCT file_metadata.file_path AS file_path, file_metadata.file_modification_time AS m, ingest_time AS i FROM {e})
 SELECT '{e}' AS dataset, f.file_path, f.m AS file_modification_time, f.i AS ingest_time, count(*) AS newer_files_before
 FROM f JOIN f AS g ON g.m > f.m AND g.i < f.i GROUP BY ALL)""" for e in
    ("patients", "encounters", "conditions", "medications", "claims_transactions"))


def _dup_sql(e: str) -> str:
    spec = bundled_spec(e)
    keys = ", ".join(spec.pkeys)
    cols = ", ".join(spec.column_names)
    return f"""
(WITH pf AS (SELECT {keys}, _file, count(*) AS _versions
             FROM (SELECT DISTINCT file_metadata.file_path AS _file, {cols} FROM {e}) GROUP BY ALL)
 SELECT '{e}' AS dataset, (SELECT count(*) FROM {e}) AS rows,
        (SELECT count(*) FROM {e}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {e})) AS exact_repeats,
        (SELECT count(*) FROM pf WHERE _versions >= 2) AS same_file_conflicts,
        (SELECT count(*) FROM (SELECT {keys} FROM pf GROUP BY ALL HAVING count(*) > 1)) AS multi_file_keys)"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_dup_sql(e) for e in
                                              ("patients", "encounters", "conditions", "medications", "claims_transactions"))


def _batch_history_sql() -> str:
    cols = bundled_spec("encounters").column_names
    order = ", ".join(["file_metadata.file_modification_time DESC NULLS LAST", "file_metadata.file_path DESC NULLS LAST",
                       "ingest_time DESC NULLS LAST"] + [f'v."{c}" DESC NULLS LAST' for c in cols])
    differs = " OR ".join(f'c."{c}" IS DISTINCT FROM p."{c}"' for c in cols)
    return f"""
WITH b AS (SELECT DISTINCT ingest_time AS bt FROM encounters),
     v AS (SELECT * FROM encounters WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL),
     s AS (SELECT b.bt, v.*, row_number() OVER (PARTITION BY b.bt, v.encounter_id ORDER BY {order}) AS rn
           FROM b JOIN v ON v.ingest_time <= b.bt),
     cur AS (SELECT * FROM s WHERE rn = 1),
     bo AS (SELECT bt, lag(bt) OVER (ORDER BY bt) AS pbt FROM b)
SELECT bo.bt AS batch_time,
       (SELECT count(*) FROM encounters e WHERE e.ingest_time = bo.bt) AS batch_rows,
       (SELECT count(*) FROM cur c WHERE c.bt = bo.bt AND NOT EXISTS
            (SELECT 1 FROM cur p WHERE p.bt = bo.pbt AND p.encounter_id = c.encounter_id)) AS inserted_keys,
       (SELECT count(*) FROM cur c JOIN cur p ON p.bt = bo.pbt AND p.encounter_id = c.encounter_id
         WHERE c.bt = bo.bt AND ({differs})) AS updated_keys,
       (SELECT count(*) FROM cur c WHERE c.bt = bo.bt) AS silver_rows
FROM bo"""


ENCOUNTERS_BATCH_HISTORY_SQL = _batch_history_sql()
