"""Header-based CSV ingest of encounter files: inferred types, strict parsing, renaming, a warn rule.

This is the alternative to positional line parsing: files are read by their header with types
inferred once in batch (a stream cannot infer), values trimmed, and each file's header checked
against the schema so a reordered file cannot swap columns. Source names are renamed to target
columns and cast to the target types. Strict parsing means malformed rows are never silently
accepted: with ``mode="FAILFAST"`` the first one aborts the refresh, and with ``mode="PERMISSIVE"``
each malformed row keeps its raw text in ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.operators.quality import failed
from ingestflow.plans.lines import RESCUE_LAYOUT
from ingestflow.sources.files import infer_csv_schema, ingest_csv
from ingestflow.specs import Rule

#: Encounter CSV header names, in file order; they map one to one onto the target layout.
ENCOUNTER_HEADER = ("ID", "START", "STOP", "PATIENT", "ORGANIZATION", "PROVIDER", "PAYER", "ENCOUNTERCLASS", "CODE",
                    "DESCRIPTION", "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "REASONCODE",
                    "REASONDESCRIPTION")
CLAIM_COST_WARNING = Rule("claim_cost_present", "total_claim_cost <> 0", "warn")
CORRUPT = "_corrupt_record"


def conform(df: DataFrame, header=ENCOUNTER_HEADER, layout=RESCUE_LAYOUT) -> DataFrame:
    """Rename header columns to target names and cast them (values that do not convert become NULL)."""
    lookup = {f.name.upper(): f.name for f in df.schema.fields}
    cols = []
    for src, (dst, dtype) in zip(header, layout):
        name = lookup.get(src.upper())
        c = F.col(f"`{name}`") if name else F.lit(None)
        cols.append((c if isinstance(dtype, T.StringType) else c.try_cast(dtype)).alias(dst))
    return df.select(F.col("file_metadata.file_path").alias("file_path"), *cols, F.col(CORRUPT).alias("_rescued_data"))


def typed_csv_ingest(spark: SparkSession, landing: str, out: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Stream encounter CSV files under ``landing`` by header into ``out``; returns the typed rows.

    Each row carries ``claim_cost_warning`` (the warn rule ``total_claim_cost <> 0`` is not TRUE).
    """
    inferred = infer_csv_schema(spark, landing)
    schema = T.StructType([f for f in inferred.fields if f.name != CORRUPT] + [T.StructField(CORRUPT, T.StringType())])
    stream = ingest_csv(spark, landing, schema, mode=mode, corrupt_column=CORRUPT)
    typed = conform(stream).withColumn("claim_cost_warning", failed(CLAIM_COST_WARNING))
    (typed.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
          .trigger(availableNow=True).start(f"{out}/table").awaitTermination())
    return spark.read.parquet(f"{out}/table")
