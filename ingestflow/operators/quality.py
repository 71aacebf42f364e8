"""Expectations: named predicates with warn, drop and fail actions, and their metrics.

A rule states what a good row satisfies; a row *fails* it unless the predicate is TRUE, so a NULL
result fails. That makes ``valid + rejected == input`` hold for every input. All rules of a spec
are evaluated in one projection and all counts come from one aggregate.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.specs import Rule, TableSpec


class ExpectationFailed(RuntimeError):
    """A fail rule was broken; nothing was written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        names = ", ".join(f"{n} ({c} rows)" for n, c in counts.items())
        super().__init__(f"fail expectation violated: {names}")


def failed(rule: Rule) -> Column:
    """TRUE when the row breaks the rule (predicate FALSE or NULL)."""
    return ~F.coalesce(F.expr(rule.constraint), F.lit(False))


def passes_all(rules: Sequence[Rule]) -> Column:
    """The rules' predicates ANDed as they are: as a filter condition it keeps exactly the rows
    passing every rule (a NULL result drops the row), and stays pushable into the scan."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.expr(r.constraint)
    return cond


def any_failed(rules: Sequence[Rule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        cond = cond | failed(r)
    return cond


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the broken rules in spec order; an empty array when none."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(failed(r), F.lit(r.name)) for r in rules]))


def action(rules: Sequence[Rule]) -> Column:
    """'fail', 'drop', 'warn' or 'pass': the strongest action among the broken rules."""
    by = {a: [r for r in rules if r.action == a] for a in ("fail", "drop", "warn")}
    return (F.when(any_failed(by["fail"]), "fail").when(any_failed(by["drop"]), "drop")
            .when(any_failed(by["warn"]), "warn").otherwise("pass"))


def expect_all(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tag each row with ``failed_rules`` and the resulting ``action`` in one pass."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn("action", action(rules))


def quarantine_split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): exact complements under the drop rules."""
    drops = [r for r in rules if r.action == "drop"]
    flagged = df.withColumn("_dropped", any_failed(drops))
    return (flagged.filter(~F.col("_dropped")).drop("_dropped"),
            flagged.filter(F.col("_dropped")).drop("_dropped"))


def metric_columns(rules: Sequence[Rule]) -> list[Column]:
    """The aggregates of :func:`rule_metrics`, which a stream can also observe while it writes."""
    drops, warns = (any_failed([r for r in rules if r.action == action]) for action in ("drop", "warn"))
    return [F.count(F.lit(1)).alias("input_records"), *(F.count_if(failed(r)).alias(f"{r.name}_failed") for r in rules),
            F.count_if(warns).alias("warned_records"), F.count_if(drops).alias("dropped_records"),
            F.count_if(~drops).alias("output_records")]


def rule_metrics(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[Column | str] = (),
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One aggregate: input, per-rule failures, dropped, warned and output counts.

    Columns: ``input_records``, ``<rule>_failed`` per rule, ``warned_records`` (failing some warn
    rule), ``dropped_records`` (failing some drop rule, once per row), ``output_records``.
    The aggregate is partial (map-side) so skewed groups cost no more than others.
    """
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return grouped.agg(*metric_columns(rules), *extra)


def rule_metrics_long(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """:func:`rule_metrics` unpivoted to one row per rule: group, rule, action, counts."""
    wide = rule_metrics(df, rules, group_by)
    if not rules:
        return wide.limit(0).select(*group_by, F.lit(None).cast("string").alias("rule"))
    stack = F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"`{r.name}_failed`").alias("failed_records")) for r in rules]))
    return wide.select(*group_by, "input_records", "warned_records", "dropped_records", "output_records", stack)


def check_fail_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise :class:`ExpectationFailed` when any row breaks a fail rule. Runs one count job."""
    fails = [r for r in rules if r.action == "fail"]
    if not fails:
        return
    row = df.agg(*[F.count_if(failed(r)).alias(r.name) for r in fails]).first()
    broken = {r.name: row[r.name] for r in fails if row[r.name]}
    if broken:
        raise ExpectationFailed(broken)


def abort_on_failure(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` unchanged, but a row that breaks a fail rule aborts the job that reads it, and names the rule.

    The check is part of the plan, in streams too: it needs no pass of its own, and a write that meets
    such a row publishes nothing.
    """
    for rule in (r for r in rules if r.action == "fail"):
        df = df.where(F.assert_true(~failed(rule), f"fail expectation violated: {rule.name}").isNull())
    return df


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL violations and repeated primary keys declared in the spec's DDL.

    One row per (check, column): ``not_null`` counts NULL cells; ``primary_key`` counts distinct
    non-NULL key values occurring in more than one row.
    """
    spark = df.sparkSession
    parts = []
    nn = spec.not_null_columns
    if nn:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column_name"), F.col(c).alias("violations"))
            for c in nn]))))
    for key in spec.primary_key_columns:
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
               .agg(F.count(F.lit(1)).alias("violations")))
        parts.append(dup.select(F.lit("primary_key").alias("check"), F.lit(key).alias("column_name"), "violations"))
    if not parts:
        return spark.createDataFrame([], "check string, column_name string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expectation_entries(row, rules: Sequence[Rule]) -> list[dict]:
    """Per-rule ``{name, action, passed_records, failed_records}`` from a :func:`rule_metrics` row."""
    total = row["input_records"]
    return [{"name": r.name, "action": r.action, "passed_records": total - row[f"{r.name}_failed"],
             "failed_records": row[f"{r.name}_failed"]} for r in rules]


def flow_progress_details(row, rules: Sequence[Rule], status: str = "COMPLETED", source_files=None) -> str:
    """The ``details`` JSON of a flow_progress event for one batch's metrics row."""
    body = {
        "status": status,
        "metrics": {"num_output_records": row["output_records"]},
    }
    if "input_records" in row:  # flows without rules count only what they write
        body["metrics"]["num_input_records"] = row["input_records"]
        body["data_quality"] = {"dropped_records": row["dropped_records"], "warned_records": row["warned_records"],
                                "expectations": expectation_entries(row, rules)}
    if source_files is not None:
        body["source_files"] = list(source_files)
    return json.dumps({"flow_progress": body}, separators=(",", ":"))
