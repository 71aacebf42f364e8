"""Table specs kept as JSON files, loaded into a catalog table that other jobs look them up in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RULES = "array<struct<description string, constraint string>>"
#: What is read of a document; ``clauses`` and ``pkeys`` may be text or more than that.
DOCUMENT = (f"name string, ddl struct<schema string, specification string, clauses string>, "
            f"expectations struct<warn {_RULES}, drop {_RULES}, fail {_RULES}>, as_select string, pkeys string, "
            "sequence_by string, stored_as string, _broken string")
SPEC_TABLE = ("file_path string, name string, schema_ddl string, comment string, warn_rules array<string>, "
              "drop_rules array<string>, fail_rules array<string>, pkeys array<string>, sequence_by string, stored_as string")


def read_spec_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per spec document below ``folder``, each a JSON object over many lines.

    ``file_path`` is relative to the folder. Empty and broken files are drafts and have no row.
    """
    docs = (spark.read.schema(DOCUMENT).option("multiLine", True).option("recursiveFileLookup", True)
            .option("columnNameOfCorruptRecord", "_broken").json(folder))
    path = F.element_at(F.split("_metadata.file_path", F.lit(f"/{folder.rstrip('/').rpartition('/')[2]}/"), 2), 2)
    # A list of keys arrives as its JSON text.
    keys = F.when(F.col("pkeys").startswith("["), F.from_json("pkeys", "array<string>")).when(
        F.col("pkeys").isNotNull(), F.array("pkeys"))
    return docs.where("_broken IS NULL").select(
        path.alias("file_path"), "name", F.coalesce("ddl.schema", "ddl.specification").alias("schema_ddl"),
        F.get_json_object("ddl.clauses", "$.comment").alias("comment"),
        *(F.col(f"expectations.{action}.description").alias(f"{action}_rules") for action in ("warn", "drop", "fail")),
        keys.alias("pkeys"), "sequence_by", "stored_as")


def refresh_spec_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace the rows of the catalog table ``table`` by the specs now below ``folder``; the table."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source="parquet", schema=T.StructType.fromDDL(SPEC_TABLE),
                                  description="Specs of the ingested tables, as their files were last loaded.")
    read_spec_files(spark, folder).write.insertInto(table, overwrite=True)
    return spark.table(table)
