"""Data-quality jobs over staged tables: rule counts, tagging, splits, constraints and rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators import quality as q
from ingestflow.specs import bundled_spec, spec_from_json
from ingestflow.storage import STAGED_ENTITIES, read_table

WARN_DATASETS = ("encounters", "medications", "claims_transactions")
DROP_DATASETS = ("patients", "encounters", "conditions", "claims_transactions")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_rule(spark: SparkSession, root: str, datasets, action: str, group_by=()) -> DataFrame:
    parts = []
    for name in datasets:
        spec = bundled_spec(name)
        rules = [r for r in spec.rules if action == "all" or r.action == action]
        df = read_table(spark, root, name)
        if group_by:
            df = df.withColumns(dict(group_by))
        parts.append(q.rule_metrics_long(df, rules, [g for g, _ in group_by])
                     .withColumn("dataset", F.lit(name)))
    return _union(parts)


def expect_warn(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and warn rule: input rows, failing rows, and output rows (warn keeps every row)."""
    m = _per_rule(spark, root, WARN_DATASETS, "warn")
    return m.select("dataset", "rule", "input_records", "failed_records",
                    F.col("input_records").alias("output_records"))


def expect_drop(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and drop rule: failures, rows dropped by any drop rule, rows kept."""
    m = _per_rule(spark, root, DROP_DATASETS, "drop")
    return m.select("dataset", "rule", "input_records", "failed_records", "dropped_records", "output_records")


def strict_spec(spark: SparkSession, root: str, name: str = "patients"):
    """The spec document of ``name`` in the spec table that declares fail rules (the strict variant)."""
    docs = (read_table(spark, root, "table_specs")
            .withColumn("v", F.try_parse_json("content"))
            .filter(F.try_variant_get("v", "$.name", "string") == name)
            .filter(F.size(F.coalesce(F.try_variant_get("v", "$.expectations.fail", "array<variant>"),
                                      F.array())) > 0)
            .select("content").limit(2).collect())
    if len(docs) != 1:
        raise LookupError(f"expected one strict spec for {name!r}, found {len(docs)}")
    return spec_from_json(docs[0]["content"]).validate()


def expect_fail(spark: SparkSession, root: str) -> DataFrame:
    """Apply the strict patients spec: any fail-rule violation raises before anything is written.

    On success, one row per fail rule with zero failures and the rows kept by the drop rules.
    """
    spec = strict_spec(spark, root)
    staged = read_table(spark, root, "patients")
    q.check_fail_rules(staged, spec.rules)
    kept = staged.agg(F.count_if(~q.any_failed(spec.rules_for("drop"))).alias("output_records"))
    return kept.select(F.inline(F.array(*[
        F.struct(F.lit("patients").alias("dataset"), F.lit(r.name).alias("rule"),
                 F.lit(0).cast("bigint").alias("failed_records"), F.col("output_records"))
        for r in spec.rules_for("fail")])))


def expect_all(spark: SparkSession, root: str) -> DataFrame:
    """Every staged encounter tagged with the names of the rules it breaks and the resulting action."""
    spec = bundled_spec("encounters")
    df = read_table(spark, root, "encounters")
    return df.select(F.col("file_metadata.file_path").alias("file_path"), "encounter_id",
                     q.failed_rules(spec.rules).alias("failed_rules"), q.action(spec.rules).alias("action"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL violations and repeated primary keys declared in the specs' DDL."""
    parts = []
    for name in ("patients", "encounters", "claims_transactions"):
        c = q.check_constraints(read_table(spark, root, name), bundled_spec(name))
        parts.append(c.select(F.lit(name).alias("dataset"), "check", "column_name", "violations"))
    return _union(parts)


def quality_metrics_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Encounter rule metrics per staged file, computed in one batch aggregate."""
    spec = bundled_spec("encounters")
    df = read_table(spark, root, "encounters").withColumn("file_path", F.col("file_metadata.file_path"))
    m = q.rule_metrics(df, spec.rules, ["file_path"])
    return m.select("file_path", "input_records",
                    F.col("claim_cost_present_failed"),
                    F.col("encounter_patient_present_failed").alias("patient_present_failed"),
                    F.col("encounter_id_present_failed"), "dropped_records", "output_records")


def rule_failures_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Rule failures per simulator run (the first 20 characters of the file name), dataset and rule."""
    m = _per_rule(spark, root, STAGED_ENTITIES, "all",
                  group_by=[("run_id", F.substring("file_metadata.file_name", 1, 20))])
    return m.select("run_id", "dataset", "rule", "input_records", "failed_records")


def quarantine_rate_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Each staged file's share of rows that fail a drop rule, for entities with drop rules."""
    parts = []
    for name in DROP_DATASETS:
        spec = bundled_spec(name)
        df = read_table(spark, root, name).withColumn("file_path", F.col("file_metadata.file_path"))
        m = q.rule_metrics(df, spec.rules_for("drop"), ["file_path"])
        parts.append(m.select(F.lit(name).alias("dataset"), "file_path", "input_records",
                              F.col("dropped_records").alias("quarantined_records"),
                              (F.col("dropped_records") / F.col("input_records")).cast("double").alias("quarantine_rate")))
    return _union(parts)


#: Symptoms of injected faults: (dataset, column, predicate of an affected cell).
FAULT_SYMPTOMS = (
    ("encounters", "patient_id", "patient_id IS NULL"),
    ("encounters", "payer_coverage", "payer_coverage < 0"),
    ("conditions", "patient_id", "patient_id IS NULL"),
    ("conditions", "encounter_id", "encounter_id IS NULL"),
    ("medications", "total_cost", "total_cost < 0"),
    ("claims_transactions", "payments", "payments < 0"),
)


def observed_fault_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per staged file and fault check: rows, rows showing the symptom, and their share."""
    parts = []
    for name in dict.fromkeys(d for d, _, _ in FAULT_SYMPTOMS):
        checks = [(c, p) for d, c, p in FAULT_SYMPTOMS if d == name]
        df = read_table(spark, root, name)
        agg = df.groupBy(F.col("file_metadata.file_path").alias("file_path")).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.coalesce(F.expr(p), F.lit(False))).alias(f"_{c}") for c, p in checks])
        long = agg.select("file_path", "rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("affected")) for c, _ in checks])))
        parts.append(long.select(F.lit(name).alias("dataset"), "column_name", "file_path", "rows", "affected",
                                 (F.col("affected") / F.col("rows")).cast("double").alias("observed_rate")))
    return _union(parts)


def conditional_functions(spark: SparkSession, root: str) -> DataFrame:
    """Cost bands and coverage, reason and open-encounter flags from searched CASE and NULL tests."""
    df = read_table(spark, root, "encounters")
    cost, cov = F.col("total_claim_cost"), F.col("payer_coverage")
    band = (F.when(cost.isNull(), "unknown").when(cost == 0, "zero").when(cost < 0, "negative")
             .when(cost < 100, "low").when(cost < 1000, "mid").otherwise("high"))
    flag = (F.when(cov.isNull(), "missing").when(cov < 0, "negative")
             .when(cost.isNotNull() & (cov > cost), "over").otherwise("ok"))
    return df.select(F.col("file_metadata.file_path").alias("file_path"), "encounter_id",
                     band.alias("cost_band"), flag.alias("coverage_flag"),
                     F.col("reason_code").isNotNull().alias("has_reason"),
                     F.col("encounter_end_date").isNull().alias("is_open"))


def filter_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Staged emergency encounters with a mid-range cost, a payer and a start from March to August 2024."""
    from ingestflow.operators.parse import filter_all

    spec = bundled_spec("encounters")
    df = read_table(spark, root, "encounters")
    kept = filter_all(df, [
        F.col("encounter_class") == "emergency",
        F.col("total_claim_cost") >= 100, F.col("total_claim_cost") < 1000,
        F.col("encounter_start_date") >= F.lit("2024-03-01T00:00:00Z").cast("timestamp"),
        F.col("encounter_start_date") < F.lit("2024-09-01T00:00:00Z").cast("timestamp"),
        F.col("payer_id").isNotNull(),
    ])
    return kept.select(F.col("file_metadata.file_path").alias("file_path"), *spec.column_names)


COUNT_STATEMENT = """
SELECT session.count_table AS table_name, count(*) AS rows, count(DISTINCT file_metadata.file_path) AS files
FROM IDENTIFIER(session.count_table)
WHERE file_metadata.file_modification_time >= session.from_time AND file_metadata.file_modification_time < session.to_time"""


def entity_count(spark: SparkSession, root: str, table_name: str, from_time: dt.datetime, to_time: dt.datetime) -> DataFrame:
    """Rows and files of one staged table whose file time is in ``[from_time, to_time)``.

    The table name is bound as an identifier and the bounds as typed parameters; nothing is
    spliced into the statement text. Names outside the staged tables are rejected.
    """
    if table_name not in STAGED_ENTITIES:
        raise ValueError(f"unknown staged table {table_name!r}; expected one of {STAGED_ENTITIES}")
    for name in STAGED_ENTITIES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(
        "SELECT :table_name AS table_name, count(*) AS rows, count(DISTINCT file_metadata.file_path) AS files "
        "FROM IDENTIFIER(:table_name) "
        "WHERE file_metadata.file_modification_time >= :from_time AND file_metadata.file_modification_time < :to_time",
        args={"table_name": table_name, "from_time": from_time, "to_time": to_time})


def parameterized_entity_count(spark: SparkSession, root: str) -> DataFrame:
    """Encounters staged from files modified in the second quarter of 2024."""
    utc = dt.timezone.utc
    return entity_count(spark, root, "encounters", dt.datetime(2024, 4, 1, tzinfo=utc), dt.datetime(2024, 7, 1, tzinfo=utc))


def variable_entity_count(spark: SparkSession, root: str, table_name: str = "encounters",
                          from_time: str = "2024-04-01T00:00:00Z", to_time: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """The same count by SQL session variables, as a script run by a scheduler would do it.

    The variables stay in the session: a later ``EXECUTE IMMEDIATE count_statement`` counts another table
    or window once they are set anew.
    """
    if table_name not in STAGED_ENTITIES:
        raise ValueError(f"unknown staged table {table_name!r}; expected one of {STAGED_ENTITIES}")
    for name in STAGED_ENTITIES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    for declaration in ("count_table STRING", "from_time TIMESTAMP", "to_time TIMESTAMP", "count_statement STRING"):
        spark.sql(f"DECLARE OR REPLACE VARIABLE {declaration}")
    spark.sql("SET VARIABLE (count_table, from_time, to_time, count_statement) = ("
              "SELECT :count_table, CAST(:from_time AS TIMESTAMP), CAST(:to_time AS TIMESTAMP), :count_statement)",
              args={"count_table": table_name, "from_time": from_time, "to_time": to_time, "count_statement": COUNT_STATEMENT})
    return spark.sql("EXECUTE IMMEDIATE count_statement")


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------

def _fails(pred: str) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce(({pred}), false))"


def _rule_rows(datasets, action, extra_cols="") -> str:
    parts = []
    for name in datasets:
        spec = bundled_spec(name)
        rules = [r for r in spec.rules if action == "all" or r.action == action]
        drops = spec.rules_for("drop")
        dropped = _fails(" AND ".join(f"coalesce(({r.constraint}), false)" for r in drops)) if drops else "0"
        for r in rules:
            parts.append(f"SELECT '{name}' AS dataset, '{r.name}' AS rule, count(*) AS input_records, "
                         f"{_fails(r.constraint)} AS failed_records, {dropped} AS dropped_records{extra_cols} FROM {name}")
    return " UNION ALL ".join(parts)


EXPECT_WARN_SQL = f"SELECT dataset, rule, input_records, failed_records, input_records AS output_records FROM ({_rule_rows(WARN_DATASETS, 'warn')})"
EXPECT_DROP_SQL = (f"SELECT dataset, rule, input_records, failed_records, dropped_records, "
                   f"input_records - dropped_records AS output_records FROM ({_rule_rows(DROP_DATASETS, 'drop')})")
EXPECT_FAIL_SQL = ("SELECT 'patients' AS dataset, 'birthdate_present' AS rule, 0::BIGINT AS failed_records, "
                   "count(*) FILTER (WHERE patient_id IS NOT NULL) AS output_records FROM patients")
EXPECT_ALL_SQL = """
SELECT file_metadata.file_path, encounter_id,
       list_filter([CASE WHEN NOT coalesce(total_claim_cost <> 0, false) THEN 'claim_cost_present' END,
                    CASE WHEN patient_id IS NULL THEN 'encounter_patient_present' END,
                    CASE WHEN encounter_id IS NULL THEN 'encounter_id_present' END], lambda x: x IS NOT NULL) AS failed_rules,
       CASE WHEN patient_id IS NULL OR encounter_id IS NULL THEN 'drop'
            WHEN NOT coalesce(total_claim_cost <> 0, false) THEN 'warn' ELSE 'pass' END AS action
FROM encounters"""


def _split_sql(name: str) -> str:
    drops = bundled_spec(name).rules_for("drop")
    bad = _fails(" AND ".join(f"coalesce(({r.constraint}), false)" for r in drops)) if drops else "0"
    return f"SELECT '{name}' AS dataset, count(*) AS input_records, count(*) - {bad} AS valid_records, {bad} AS rejected_records FROM {name}"


QUARANTINE_SPLIT_SQL = " UNION ALL ".join(_split_sql(n) for n in STAGED_ENTITIES)
CHECK_CONSTRAINTS_SQL = " UNION ALL ".join([
    "SELECT 'patients', 'not_null', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM patients",
    "SELECT 'patients', 'primary_key', 'patient_id', (SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))",
    "SELECT 'encounters', 'not_null', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM encounters",
    "SELECT 'encounters', 'not_null', 'encounter_start_date', count(*) FILTER (WHERE encounter_start_date IS NULL) FROM encounters",
    "SELECT 'encounters', 'primary_key', 'encounter_id', (SELECT count(*) FROM (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))",
    "SELECT 'claims_transactions', 'not_null', 'claims_transaction_id', count(*) FILTER (WHERE claims_transaction_id IS NULL) FROM claims_transactions",
    "SELECT 'claims_transactions', 'primary_key', 'claims_transaction_id', (SELECT count(*) FROM (SELECT claims_transaction_id FROM claims_transactions WHERE claims_transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))",
])
QUALITY_METRICS_SQL = """
SELECT file_metadata.file_path AS file_path, count(*) AS input_records,
       count(*) FILTER (WHERE NOT coalesce(total_claim_cost <> 0, false)) AS claim_cost_present_failed,
       count(*) FILTER (WHERE patient_id IS NULL) AS patient_present_failed,
       count(*) FILTER (WHERE encounter_id IS NULL) AS encounter_id_present_failed,
       count(*) FILTER (WHERE patient_id IS NULL OR encounter_id IS NULL) AS dropped_records,
       count(*) FILTER (WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL) AS output_records
FROM encounters GROUP BY 1"""


def _run_rules_sql() -> str:
    parts = []
    for name in STAGED_ENTITIES:
        for r in bundled_spec(name).rules:
            parts.append(f"SELECT substr(file_metadata.file_name, 1, 20) AS run_id, '{name}' AS dataset, '{r.name}' AS rule, "
                         f"count(*) AS input_records, {_fails(r.constraint)} AS failed_records FROM {name} GROUP BY 1")
    return " UNION ALL ".join(parts)


RULE_FAILURES_BY_RUN_SQL = _run_rules_sql()


def _rate_sql(name: str) -> str:
    drops = bundled_spec(name).rules_for("drop")
    bad = _fails(" AND ".join(f"coalesce(({r.constraint}), false)" for r in drops))
    return (f"SELECT '{name}' AS dataset, file_metadata.file_path AS file_path, count(*) AS input_records, {bad} AS quarantined_records, "
            f"({bad})::DOUBLE / count(*) AS quarantine_rate FROM {name} GROUP BY 2")


QUARANTINE_RATE_BY_FILE_SQL = " UNION ALL ".join(_rate_sql(n) for n in DROP_DATASETS)
OBSERVED_FAULT_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, file_metadata.file_path AS file_path, count(*) AS rows, "
    f"count(*) FILTER (WHERE {p}) AS affected, (count(*) FILTER (WHERE {p}))::DOUBLE / count(*) AS observed_rate FROM {d} GROUP BY 3"
    for d, c, p in FAULT_SYMPTOMS)
CONDITIONAL_FUNCTIONS_SQL = """
SELECT file_metadata.file_path AS file_path, encounter_id,
       CASE WHEN total_claim_cost IS NULL THEN 'unknown' WHEN total_claim_cost = 0 THEN 'zero'
            WHEN total_claim_cost < 0 THEN 'negative' WHEN total_claim_cost < 100 THEN 'low'
            WHEN total_claim_cost < 1000 THEN 'mid' ELSE 'high' END AS cost_band,
       CASE WHEN payer_coverage IS NULL THEN 'missing' WHEN payer_coverage < 0 THEN 'negative'
            WHEN total_claim_cost IS NOT NULL AND payer_coverage > total_claim_cost THEN 'over' ELSE 'ok' END AS coverage_flag,
       reason_code IS NOT NULL AS has_reason, encounter_end_date IS NULL AS is_open
FROM encounters"""
FILTER_ENCOUNTERS_SQL = f"""
SELECT file_metadata.file_path AS file_path, {', '.join(bundled_spec('encounters').column_names)} FROM encounters
WHERE encounter_class = 'emergency' AND total_claim_cost >= 100 AND total_claim_cost < 1000
  AND encounter_start_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND encounter_start_date < TIMESTAMPTZ '2024-09-01 00:00:00+00'
  AND payer_id IS NOT NULL"""
PARAMETERIZED_ENTITY_COUNT_SQL = """
SELECT 'encounters' AS table_name, count(*) AS rows, count(DISTINCT file_metadata.file_path) AS files FROM encounters
WHERE file_metadata.file_modification_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND file_metadata.file_modification_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'"""
ENCOUNTERS_QUARANTINE_SQL = f"""
SELECT file_metadata, ingest_time, {', '.join(bundled_spec('encounters').column_names)} FROM encounters
WHERE patient_id IS NULL OR encounter_id IS NULL"""

