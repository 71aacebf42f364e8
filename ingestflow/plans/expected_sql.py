"""Building blocks for the expected-result SQL that tests run in DuckDB against the same tables.

Each report module keeps its own ``*_SQL`` constants beside the job that computes the same thing;
this module only renders the shared "current row per key" subquery from a spec.
"""

from __future__ import annotations

from ingestflow.specs import bundled_spec


def silver_sql(entity: str, where: str = "TRUE") -> str:
    """DuckDB SQL for the current rows of a staged entity (drop rules applied, newest version kept)."""
    spec = bundled_spec(entity)
    cols = spec.column_names
    drops = " AND ".join(f"coalesce(({r.constraint}), false)" for r in spec.rules_for("drop")) or "TRUE"
    order = ", ".join(["file_metadata.file_modification_time DESC NULLS LAST", "file_metadata.file_path DESC NULLS LAST",
                       "ingest_time DESC NULLS LAST"] + [f'"{c}" DESC NULLS LAST' for c in cols])
    keys = ", ".join(f'"{k}"' for k in spec.pkeys)
    col_list = ", ".join(f'"{c}"' for c in cols)
    return (f"SELECT {col_list} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn "
            f"FROM {entity} WHERE {drops} AND ({where})) WHERE _rn = 1")
