"""Change data capture: current row per key (SCD type 1) and row-level change feeds.

Version order: the spec's sequence column (the source file's modification time) descending, then
the source file path, then the ingest time, then the entity columns in schema order, all
descending with NULL lowest. That total order makes the winner independent of arrival order,
batching and partitioning. Keys compare exactly, and NULL key parts compare equal (grouping
semantics), so rows with a NULL key part still collapse to one current row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestflow.operators.quality import passes_all
from ingestflow.specs import TableSpec
from ingestflow.storage import workspace

#: Columns that carry a row's version once lineage is removed (kept in stored silver tables).
SEQ_TIME, SEQ_FILE, SEQ_INGEST = "_seq_time", "_seq_file", "_seq_ingest"
VERSION_COLUMNS = (SEQ_TIME, SEQ_FILE, SEQ_INGEST)


def with_version(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the version columns from lineage (sequence, file path, ingest time)."""
    return (df.withColumn(SEQ_TIME, F.col(spec.sequence_by))
              .withColumn(SEQ_FILE, F.col("file_metadata.file_path"))
              .withColumn(SEQ_INGEST, F.col("ingest_time")))


def version_order(entity_columns: Sequence[str]) -> list[Column]:
    """Newest first: sequence, file, ingest time, then the row itself; NULL lowest."""
    cols = [*VERSION_COLUMNS, *entity_columns]
    return [F.col(f"`{c}`").desc_nulls_last() for c in cols]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per key under ``order`` (the newest version wins whole, NULLs included).

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before the shuffle, so
    each task forwards at most one row per key it holds: a hot key costs one row per task.
    ``partition_by`` names columns the input is already hash-partitioned on (a function of the
    key), so the window reuses that partitioning instead of shuffling again.
    """
    w = Window.partitionBy(*[F.col(f"`{c}`") for c in partition_by], *[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_rows(staged: DataFrame, spec: TableSpec, keep_version: bool = False) -> DataFrame:
    """Silver over staged rows: drop-rule failures removed, newest version per key kept.

    Returns the spec's entity columns (plus the version columns when ``keep_version``).
    """
    drops = spec.rules_for("drop")
    valid = staged.filter(passes_all(drops)) if drops else staged
    versioned = with_version(valid, spec).select(*VERSION_COLUMNS, *spec.column_names)
    latest = latest_by_key(versioned, spec.pkeys, version_order(spec.column_names))
    return latest if keep_version else latest.select(*spec.column_names)


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str],
                keys_not_null: bool = False) -> DataFrame:
    """Row-level inserts, updates and deletes between two versions of a keyed table.

    One row per key that differs: ``change_type`` is insert, delete or update, and
    ``changed_columns`` names the differing columns in order (NULL equals NULL) for updates.
    Key parts are matched NULL-safely; with ``keys_not_null`` (the keys can never be NULL, e.g.
    a drop rule requires them) plain equality is used, which lets the join reuse the key
    partitioning both sides already have instead of shuffling them again.
    """
    b = before.select(*[F.col(f"`{c}`").alias(f"b_{c}") for c in columns])
    a = after.select(*[F.col(f"`{c}`").alias(f"a_{c}") for c in columns])
    cond = None
    for k in keys:
        e = (F.col(f"b_{k}") == F.col(f"a_{k}")) if keys_not_null else F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        cond = e if cond is None else cond & e
    # Presence markers: a key part may itself be NULL, so use a non-null flag per side.
    b = b.withColumn("_in_b", F.lit(True))
    a = a.withColumn("_in_a", F.lit(True))
    j = b.join(a, cond, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in columns]))
    kind = (F.when(F.col("_in_b").isNull(), "insert").when(F.col("_in_a").isNull(), "delete")
            .when(F.size(changed) > 0, "update"))
    out = j.select(*[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in keys],
                   kind.alias("change_type"),
                   F.when(kind == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.filter(F.col("change_type").isNotNull())


def _newer_inside(df: DataFrame, keys: Sequence[str], sequence: str, arrival: str, name: str) -> DataFrame:
    """Add ``name``: rows with the same ``keys``, a strictly smaller ``arrival`` and a strictly larger ``sequence``.

    With r the dense rank of the sequence, g outranks f exactly at the highest bit where their ranks
    differ, where g has a 1 and f a 0 and the higher bits agree. For each bit level a running sum of
    that bit over earlier arrivals, within the rows sharing the higher bits, counts those g.
    """
    ranked = df.withColumn("_r", F.dense_rank().over(Window.partitionBy(*keys).orderBy(sequence)) - 1)
    levels = int(ranked.agg(F.max("_r")).first()[0] or 0).bit_length()
    ranked = ranked.withColumn(name, F.lit(0).cast("bigint"))
    for level in range(levels):
        bit = F.shiftright("_r", level).bitwiseAND(1)
        earlier = (Window.partitionBy(*keys, F.shiftright("_r", level + 1)).orderBy(arrival)
                         .rangeBetween(Window.unboundedPreceding, -1))
        ranked = ranked.withColumn(name, F.col(name) + F.when(bit == 0, F.coalesce(F.sum(bit).over(earlier), F.lit(0)))
                                                        .otherwise(0))
    return ranked.drop("_r")


def newer_before(df: DataFrame, group: str, sequence: str, arrival: str, name: str = "newer_before",
                 bounds: int = 200) -> DataFrame:
    """Add ``name``: per row f, the rows g of the same ``group`` that arrived strictly earlier
    (``arrival``) with a strictly later ``sequence`` (how many newer versions a late row follows).

    An exact count without pairing rows, and without a task that holds a whole group. Both times are
    cut into ranges at ``bounds`` quantiles of the group; a bound has a range of its own, so a time
    that very many rows share lies alone in one. Rows g in an earlier range of arrival and a later
    range of sequence are counted from a grid of ranges. What remains are rows g in f's own range of
    arrival, and those in f's own range of sequence that arrived in an earlier range.

    Both columns are timestamps. A row with a NULL in either counts nothing and isn't counted.
    """
    folder = workspace(df.sparkSession, "newer-before")
    timed = df.withColumns({"_s": F.unix_micros(F.col(sequence).cast("timestamp")),
                            "_t": F.unix_micros(F.col(arrival).cast("timestamp")),
                            "_spread": F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])})
    timed.write.parquet(folder)
    timed = df.sparkSession.read.schema(timed.schema).parquet(folder)
    known = F.col("_s").isNotNull() & F.col("_t").isNotNull()

    shares = [(i + 1) / (bounds + 1) for i in range(bounds)]
    cuts = timed.where(known).groupBy(F.col(group).alias("_group")).agg(
        F.percentile_approx("_s", shares).alias("_s_cuts"), F.percentile_approx("_t", shares).alias("_t_cuts"))

    def place(value: str) -> Column:
        """Even for the ranges between two bounds, odd for the bounds."""
        return (2 * F.size(F.filter(f"{value}_cuts", lambda cut: cut < F.col(value)))
                + F.array_contains(f"{value}_cuts", F.col(value)).cast("int"))

    placed = timed.where(known).join(F.broadcast(cuts), F.col(group).eqNullSafe(F.col("_group"))).withColumns(
        {"_s_at": place("_s"), "_t_at": place("_t")}).drop("_group", "_s_cuts", "_t_cuts")
    # Rows on a bound share their time, so none of them is before another: each is alone.
    placed = placed.withColumns({f"{x}_alone": F.when(F.col(f"{x}_at") % 2 == 1, F.col("_spread")) for x in ("_s", "_t")})

    ranges = F.sequence(F.lit(0), F.lit(2 * bounds))
    later = Window.partitionBy("_group", "_t_at").orderBy(F.col("_s_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("_group", "_s_at").orderBy("_t_at").rowsBetween(Window.unboundedPreceding, -1)
    grid = (placed.groupBy(F.col(group).alias("_group"), "_t_at", "_s_at").agg(F.count("*").alias("_n"))
            .groupBy("_group", "_t_at").agg(F.map_from_entries(F.collect_list(F.struct("_s_at", "_n"))).alias("_row"))
            .select("_group", "_t_at", "_row", F.explode(ranges).alias("_s_at"))
            .withColumn("_later", F.coalesce(F.sum(F.coalesce(F.col("_row")[F.col("_s_at")], F.lit(0))).over(later), F.lit(0)))
            .select(F.col("_group"), F.col("_t_at").alias("_t_cell"), F.col("_s_at").alias("_s_cell"),
                    F.coalesce(F.sum("_later").over(before), F.lit(0)).alias("_apart")))

    counted = _newer_inside(placed, [group, "_t_at", "_t_alone"], "_s", "_t", "_same_t")
    counted = _newer_inside(counted, [group, "_s_at", "_s_alone"], "_s", "_t_at", "_same_s")
    counted = counted.join(grid, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_t_at") == F.col("_t_cell"))
                           & (F.col("_s_at") == F.col("_s_cell")))
    return (counted.select(*df.columns, (F.col("_apart") + F.col("_same_t") + F.col("_same_s")).alias(name))
            .unionByName(timed.where(~known).select(*df.columns, F.lit(0).cast("bigint").alias(name))))
