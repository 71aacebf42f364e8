"""Column expressions over file paths: folder, file name, run id and landing destinations."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Run folders are named by the drop's UTC time, e.g. ``2024_06_24T12_33_21Z``.
RUN_ID_FORMAT = "yyyy_MM_dd'T'HH_mm_ssX"
RUN_ID_LENGTH = 20


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_name(path) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def folder(path) -> Column:
    """The path segment just before the file name (the entity folder of a landed file)."""
    return F.regexp_extract(_c(path), r"([^/]*)/[^/]*$", 1)


def run_time(run_id) -> Column:
    """A run id read as a UTC instant; NULL when it does not have the run-id shape."""
    rid = _c(run_id)
    return F.when(rid.rlike(r"^\d{4}_\d{2}_\d{2}T\d{2}_\d{2}_\d{2}Z$"),
                  F.try_to_timestamp(rid, F.lit(RUN_ID_FORMAT)))


def run_parts(path, root: str = "/data/output/csv/") -> dict[str, Column]:
    """run_id, relative path and entity of a file under a drop root ``<root>/<run>/...``.

    The entity of a file directly in the run folder is its name up to the first dot; for files
    in a sub folder it is that sub folder's name. Paths outside the root give NULLs.
    """
    p = _c(path)
    base = "^" + re.escape(root.rstrip("/") + "/")
    run_id = F.nullif(F.regexp_extract(p, base + r"([^/]+)/", 1), F.lit(""))
    relative = F.when(run_id.isNotNull(), F.regexp_extract(p, base + r"[^/]+/(.*)$", 1))
    direct = ~relative.contains("/")
    entity = F.when(direct, F.substring_index(relative, ".", 1)).otherwise(F.substring_index(relative, "/", 1))
    return {"run_id": run_id, "relative": relative, "entity": entity, "direct": direct}
