"""Repeatable fault injection for testing pipelines on large tables.

Every draw is a pure function of (seed, fault kind, column, row identity), computed with a 64-bit
hash on the JVM: the same seed corrupts the same cells whatever the partitioning or row order. Rows
that are equal in every column are numbered first, so that each has draws of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.storage import workspace

_SCALE = float(1 << 53)
COPY = "_copy"
#: Distinct repeated rows whose hashes are sent to every executor (8 bytes each).
MOST_REPEATED = 1_000_000


def uniform(seed: int, salt: str, ids: Sequence[Column]) -> Column:
    """A draw in [0, 1) from the seed, a salt naming the fault and column, and the row's identity."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *ids)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def number_copies(df: DataFrame) -> DataFrame:
    """``df`` with ``_copy``: 1, 2, ... over rows that are equal in every column.

    Only hashes of rows are shuffled to find those that may have copies; a row whose hash comes once stays
    where it is. The others are counted, which map-side aggregation keeps cheap, and written out again, so
    none of them has to be held or ranked. All rows are counted if more than ``MOST_REPEATED`` have copies.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    folder = workspace(df.sparkSession, "repeated-rows")
    hashed.groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(folder)
    repeated = df.sparkSession.read.schema("_hash bigint").parquet(folder)
    if repeated.count() > MOST_REPEATED:
        return _count_out(df)
    repeated = F.broadcast(repeated)
    once = hashed.join(repeated, "_hash", "left_anti").select(*columns, F.lit(1).alias(COPY))
    return once.unionAll(_count_out(hashed.join(repeated, "_hash", "left_semi").select(*columns)))


def _count_out(df: DataFrame) -> DataFrame:
    """Number the copies of every row by counting equal rows."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count("*").alias(COPY))
    return counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col(COPY).cast("int"))).alias(COPY))


def _ids(df: DataFrame, id_cols: Sequence[str] | None) -> list[Column]:
    return [F.col(f"`{c}`") for c in (id_cols or df.columns)]


def null_flag(df: DataFrame, col: str, rate, seed: int, id_cols=None) -> Column:
    """TRUE where a non-NULL cell of ``col`` is blanked."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return F.col(f"`{col}`").isNotNull() & (uniform(seed, f"null:{col}", _ids(df, id_cols)) < r)


def negate_flag(df: DataFrame, col: str, rate, seed: int, id_cols=None) -> Column:
    """TRUE where a non-NULL, non-zero cell of ``col`` has its sign flipped."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    c = F.col(f"`{col}`")
    return c.isNotNull() & (c != 0) & (uniform(seed, f"negate:{col}", _ids(df, id_cols)) < r)


def corrupt(df: DataFrame, nulls: Sequence[str] = (), negatives: Sequence[str] = (), rate=0.05, seed: int = 0,
            id_cols=None, flags: bool = False) -> DataFrame:
    """Blank ``nulls`` and negate ``negatives`` cell by cell, in one projection (blanking first).

    With ``flags``, boolean ``_changed_<col>`` and ``_eligible_<col>`` columns per listed column mark
    the changed cells and the cells that could change (non-NULL; for negation also non-zero).
    Draws use the row as it was before corruption, so they do not depend on the order of faults. Without
    ``id_cols`` a row is identified by all of its columns and its number among equal rows.
    """
    names = df.columns
    if id_cols is None and (nulls or negatives):
        df, id_cols = number_copies(df), [*names, COPY]
    changes = {}
    for c in nulls:
        changes[c] = ("null", null_flag(df, c, rate, seed, id_cols))
    for c in negatives:
        changes[c] = ("negate", negate_flag(df, c, rate, seed, id_cols))
    out = []
    for name in names:
        col = F.col(f"`{name}`")
        if name in changes:
            kind, flag = changes[name]
            new = F.when(flag, F.lit(None).cast(df.schema[name].dataType)) if kind == "null" else F.when(flag, -col)
            out.append(new.otherwise(col).alias(name))
        else:
            out.append(col)
    if flags:
        for c, (kind, flag) in changes.items():
            orig = F.col(f"`{c}`")
            eligible = orig.isNotNull() if kind == "null" else orig.isNotNull() & (orig != 0)
            out += [flag.alias(f"_changed_{c}"), eligible.alias(f"_eligible_{c}")]
    return df.select(*out)


def inject_nulls(df: DataFrame, cols: Sequence[str], rate=0.05, seed: int = 0, id_cols=None) -> DataFrame:
    """Set each listed cell to NULL independently with probability ``rate``."""
    return corrupt(df, nulls=cols, rate=rate, seed=seed, id_cols=id_cols)


def inject_negatives(df: DataFrame, cols: Sequence[str], rate=0.05, seed: int = 0, id_cols=None) -> DataFrame:
    """Flip the sign of each listed non-zero cell independently with probability ``rate``."""
    return corrupt(df, negatives=cols, rate=rate, seed=seed, id_cols=id_cols)


#: Fault profiles of the staged entities: columns blanked and columns negated.
PROFILES: Mapping[str, dict] = {
    "encounters": {"nulls": ["patient_id"], "negatives": ["payer_coverage"]},
    "conditions": {"nulls": ["patient_id", "encounter_id"], "negatives": []},
    "medications": {"nulls": [], "negatives": ["total_cost"]},
    "claims_transactions": {"nulls": [], "negatives": ["payments"]},
    "patients": {"nulls": [], "negatives": []},
}


def file_rate(seed: int, file_col: str = "file_metadata.file_path", low: float = 0.01, high: float = 0.05) -> Column:
    """One corruption rate per file, uniform in [low, high], drawn from the file path."""
    return F.lit(low) + F.lit(high - low) * uniform(seed, "rate", [F.col(file_col)])


def corrupt_table(df: DataFrame, profile: Mapping, seed: int = 0, file_col: str = "file_metadata.file_path",
                  flags: bool = False) -> DataFrame:
    """Apply an entity's profile at one rate per file; adds ``_rate`` (and flags when asked)."""
    ids = df.columns
    if profile.get("nulls") or profile.get("negatives"):
        df, ids = number_copies(df), [*ids, COPY]
    with_rate = df.withColumn("_rate", file_rate(seed, file_col))
    return corrupt(with_rate, profile.get("nulls", ()), profile.get("negatives", ()), F.col("_rate"), seed,
                   id_cols=ids, flags=flags)
