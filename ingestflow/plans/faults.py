"""Fault-injection jobs over staged tables, reported as counts per column (and per file)."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators import faults
from ingestflow.operators.landing import DROP_ROOT, LANDING_ROOT, MARKER, land_files, landing_plan
from ingestflow.operators.quality import failed
from ingestflow.sources.sinks import export_csv
from ingestflow.sources.tables import list_files, new_database
from ingestflow.specs import bundled_spec
from ingestflow.storage import read_table, workspace, write_text
from ingestflow.streaming.layers import LayerTables
from ingestflow.streaming.replay import utc_now_run_id

DEFAULT_SEED = 20240624


def _column_report(changed: DataFrame, cols, changed_name: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.count_if(F.col(f"_eligible_{c}")).alias(f"e_{c}"), F.count_if(F.col(f"_changed_{c}")).alias(f"c_{c}")]
    agg = changed.agg(*aggs)
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"e_{c}").alias("eligible"),
                 F.col(f"c_{c}").alias(changed_name)) for c in cols])))


def inject_nulls_report(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, rate: float = 0.05) -> DataFrame:
    """Blank patient_id and provider_id of staged encounters at ``rate``; count eligible and blanked cells."""
    cols = ["patient_id", "provider_id"]
    df = read_table(spark, root, "encounters")
    changed = faults.corrupt(df, nulls=cols, rate=rate, seed=seed, flags=True)
    return _column_report(changed, cols, "nulled")


def inject_negatives_report(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, rate: float = 0.05) -> DataFrame:
    """Negate payments and amount of staged claim transactions at ``rate``; count eligible and negated cells."""
    cols = ["payments", "amount"]
    df = read_table(spark, root, "claims_transactions")
    changed = faults.corrupt(df, negatives=cols, rate=rate, seed=seed, flags=True)
    return _column_report(changed, cols, "negated")


def mark_faults(df: DataFrame, profile: Mapping, seed: int, path: str) -> DataFrame:
    """Corrupt a table and store it at ``path`` with the flags of changed cells, for copies and reports."""
    faults.corrupt_table(df, profile, seed, flags=True).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bad_data_injection(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Corrupt every staged entity by its profile into a new folder and report the cells changed.

    Writes ``<out>/<entity>`` (same schema as the input, inputs untouched), ``<out>/_marked`` (the same
    rows with the cells changed), ``<out>/_rates`` (the rate used per file) and the processed marker. Returns one row per dataset, file and listed
    column with the fault, rows, eligible cells, changed cells and the file's rate.
    """
    out = out or f"{workspace(spark, 'faults')}/run"
    reports = []
    for name, profile in faults.PROFILES.items():
        df = read_table(spark, root, name)
        bad = mark_faults(df, profile, seed, f"{out}/_marked/{name}")
        bad.select(*df.columns).write.mode("errorifexists").parquet(f"{out}/{name}")
        listed = [(c, "null") for c in profile["nulls"]] + [(c, "negate") for c in profile["negatives"]]
        if not listed:
            continue
        aggs = [F.count(F.lit(1)).alias("rows"), F.first("_rate").alias("rate")]
        for c, kind in listed:
            aggs += [F.count_if(F.col(f"_eligible_{c}")).alias(f"e_{c}"), F.count_if(F.col(f"_changed_{c}")).alias(f"c_{c}")]
        per_file = bad.groupBy(F.col("file_metadata.file_path").alias("file_path")).agg(*aggs)
        reports.append(per_file.select(
            F.lit(name).alias("dataset"), "file_path",
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("fault"),
                                        F.col("rows"), F.col(f"e_{c}").alias("eligible"),
                                        F.col(f"c_{c}").alias("changed")) for c, kind in listed])),
            "rate"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report.write.mode("errorifexists").parquet(f"{out}/_rates")
    write_text(spark, f"{out}/{MARKER}", "")
    return spark.read.parquet(f"{out}/_rates")


#: The first name in each entity's CSV header, by which ingestion knows a header line.
FIRST_COLUMN = {"encounters": "Id", "conditions": "START", "medications": "START", "claims_transactions": "Id"}


def fault_drill(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Corrupt staged tables, drop and land them as CSV files, ingest these, and see what the rules catch.

    One row per corrupted column: cells changed, and rows that fail the column's rule before corruption
    and after ingestion (NULL without a rule).
    """
    base = workspace(spark, "fault-drill")
    run = f"{base}{DROP_ROOT}{utc_now_run_id()}"
    specs = {name: bundled_spec(name) for name in FIRST_COLUMN}
    marked = {}
    for name, spec in specs.items():
        marked[name] = mark_faults(read_table(spark, root, name), faults.PROFILES[name], seed, f"{base}/marked/{name}")
        first, *others = spec.column_names
        export_csv(marked[name].select(F.col(first).alias(FIRST_COLUMN[name]), *others), f"{run}/{name}")

    def listed(folder: str) -> DataFrame:
        return list_files(spark, f"{base}{folder}").withColumn("path", F.concat(
            F.lit(folder.rstrip("/")), F.element_at(F.split("path", re.escape(f"{base.rpartition('/')[2]}{folder.rstrip('/')}")), -1)))

    land_files(landing_plan(listed(DROP_ROOT), listed(LANDING_ROOT)), f"{base}/landing-status", base, base)
    tables = LayerTables(spark, specs, new_database(spark, "fault-drill"))
    tables.refresh(f"{base}{LANDING_ROOT}")

    def report(name: str, column: str, fault: str) -> DataFrame:
        rule = next((r for r in specs[name].rules if re.search(rf"\b{column}\b", r.constraint)), None)
        failures = F.count_if(failed(rule)) if rule else F.lit(None).cast("bigint")
        dataset = F.lit(name).alias("dataset")
        cells = marked[name].agg(F.count_if(f"_eligible_{column}").alias("eligible"), F.count_if(f"_changed_{column}").alias("changed"))
        before = read_table(spark, root, name).agg(failures.alias("failed_before")).select(dataset, "*")
        after = spark.table(tables.name(name, "stage")).agg(failures.alias("failed_after")).select(dataset, "*")
        return cells.select(dataset, "*").join(before, "dataset").join(after, "dataset").select(
            "dataset", F.lit(column).alias("column_name"), F.lit(fault).alias("fault"),
            F.lit(rule.action if rule else None).cast("string").alias("action"), "eligible", "changed", "failed_before", "failed_after")

    return reduce(DataFrame.unionAll, [report(name, column, fault) for name in specs for fault, columns in (
        ("null", faults.PROFILES[name]["nulls"]), ("negate", faults.PROFILES[name]["negatives"])) for column in columns])
