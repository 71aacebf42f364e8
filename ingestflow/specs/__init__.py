"""Table specs: the declarative description of one ingested entity.

A spec gives the entity's column schema (which is also the positional CSV layout), its quality
rules grouped by action (``warn`` keeps and counts, ``drop`` quarantines, ``fail`` aborts), its
primary key, the column that orders versions of a row (``sequence_by``) and how the current table
is stored. Two JSON dialects are accepted:

* the structured one: ``ddl.schema`` + ``ddl.clauses`` object + ``expectations`` lists;
* the SQL-text one: ``ddl.specification`` with inline ``CONSTRAINT ... EXPECT (...)`` rules and
  an ``as_select`` projection.

Specs are small configuration documents, so they are parsed on the driver. Spec *tables* (many
documents) are handled as Spark jobs in :mod:`ingestflow.operators.specdocs`.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import types as T

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that a good row satisfies, and what to do when it is not TRUE."""

    name: str
    constraint: str
    action: str = "warn"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    primary_key: bool = False
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    rules: tuple[Rule, ...] = ()
    pkeys: tuple[str, ...] = ()
    sequence_by: str = "file_metadata.file_modification_time"
    stored_as: str = "SCD TYPE 1"
    comment: str | None = None
    properties: dict = field(default_factory=dict)
    header_prefixes: tuple[str, ...] = ("Id,", "START,")

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, True, {"comment": c.comment} if c.comment else {}) for c in self.columns]
        )

    def rules_for(self, action: str) -> list[Rule]:
        return [r for r in self.rules if r.action == action]

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def primary_key_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.primary_key]

    def validate(self) -> "TableSpec":
        """Reject keys that name no column (case-insensitive), and an empty schema."""
        if not self.columns:
            raise ValueError(f"spec {self.name!r} has no columns")
        known = {c.name.lower() for c in self.columns}
        unknown = [k for k in self.pkeys if k.lower() not in known]
        if unknown:
            raise ValueError(f"spec {self.name!r} names key columns missing from its schema: {unknown}")
        return self


# ---------------------------------------------------------------------------------------------
# DDL text
# ---------------------------------------------------------------------------------------------

_SIMPLE_TYPES = {
    "STRING": T.StringType(), "VARCHAR": T.StringType(), "CHAR": T.StringType(), "TEXT": T.StringType(),
    "BIGINT": T.LongType(), "LONG": T.LongType(), "INT": T.IntegerType(), "INTEGER": T.IntegerType(),
    "SMALLINT": T.ShortType(), "TINYINT": T.ByteType(), "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(),
    "REAL": T.FloatType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_LTZ": T.TimestampType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
_CLAUSE_WORDS = ("NOT", "PRIMARY", "COMMENT", "DEFAULT", "GENERATED", "CONSTRAINT", "MASK")


def split_top_level(text: str) -> list[str]:
    """Split on commas that are not inside parentheses or quotes."""
    items, depth, quote, cur = [], 0, None, []
    for ch in text:
        if quote:
            cur.append(ch)
            if ch == quote:
                quote = None
            continue
        if ch in "'\"`":
            quote = ch
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            items.append("".join(cur).strip())
            cur = []
            continue
        cur.append(ch)
    if "".join(cur).strip():
        items.append("".join(cur).strip())
    return items


def parse_type(text: str) -> T.DataType:
    t = text.strip().upper()
    m = re.fullmatch(r"(DECIMAL|NUMERIC|DEC)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?", t)
    if m:
        return T.DecimalType(int(m.group(2) or 10), int(m.group(3) or 0))
    m = re.fullmatch(r"(VARCHAR|CHAR)\s*\(\s*\d+\s*\)", t)
    if m:
        return T.StringType()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t]
    raise ValueError(f"unsupported column type {text!r}")


_CONSTRAINT_RE = re.compile(r"CONSTRAINT\s+(\w+)\s+EXPECT\s*\((.*)\)\s*(ON\s+VIOLATION\s+(DROP\s+ROW|FAIL\s+UPDATE))?\s*$",
                            re.IGNORECASE | re.DOTALL)


def parse_ddl(ddl: str) -> tuple[list[Column], list[Rule]]:
    """Columns and inline expectation rules of a DDL column list.

    Accepts ``name TYPE [NOT NULL] [PRIMARY KEY] [COMMENT '...'] [DEFAULT x]`` items, an optional
    pair of enclosing parentheses, and ``CONSTRAINT name EXPECT (pred) [ON VIOLATION ...]`` items.
    """
    text = ddl.strip()
    if text.startswith("(") and text.endswith(")"):
        text = text[1:-1]
    columns, rules = [], []
    for item in split_top_level(text):
        if not item:
            continue
        m = _CONSTRAINT_RE.match(item)
        if m:
            violation = (m.group(4) or "").upper()
            action = "drop" if violation.startswith("DROP") else "fail" if violation.startswith("FAIL") else "warn"
            rules.append(Rule(m.group(1), m.group(2).strip(), action))
            continue
        name, _, rest = item.partition(" ")
        rest = rest.strip()
        comment = re.search(r"COMMENT\s+'((?:[^']|'')*)'", rest, re.IGNORECASE)
        # Quoted text, such as a comment, declares nothing.
        upper = re.sub(r"'(?:[^']|'')*'", lambda text: " " * len(text[0]), rest).upper()
        cut = len(rest)
        for word in _CLAUSE_WORDS:
            hit = re.search(rf"\b{word}\b", upper)
            if hit:
                cut = min(cut, hit.start())
        columns.append(Column(
            name=name.strip("`"),
            dtype=parse_type(rest[:cut]),
            not_null=bool(re.search(r"\bNOT\s+NULL\b", upper)),
            primary_key=bool(re.search(r"\bPRIMARY\s+KEY\b", upper)),
            comment=comment.group(1).replace("''", "'") if comment else None,
        ))
    return columns, rules


# ---------------------------------------------------------------------------------------------
# JSON documents
# ---------------------------------------------------------------------------------------------

def as_key_list(value) -> tuple[str, ...]:
    """``pkeys`` may be one name or a list of names."""
    if value is None:
        return ()
    if isinstance(value, str):
        return (value,)
    return tuple(str(v) for v in value)


def spec_from_dict(doc: dict) -> TableSpec:
    ddl = doc.get("ddl") or {}
    rules: list[Rule] = []
    if isinstance(ddl.get("schema"), str):
        columns, inline = parse_ddl(ddl["schema"])
    elif isinstance(ddl.get("specification"), str):
        columns, inline = parse_ddl(ddl["specification"])
    else:
        raise ValueError(f"spec {doc.get('name')!r} has no schema")
    rules.extend(inline)
    expectations = doc.get("expectations") or {}
    for action in ACTIONS:
        # ``<action>`` lists rules one by one; ``all_<action>`` groups rules applied together.
        for group in (action, f"all_{action}"):
            for r in expectations.get(group) or []:
                rules.append(Rule(r["description"], r["constraint"], action))
    clauses = ddl.get("clauses")
    comment, props = None, {}
    if isinstance(clauses, dict):
        comment = clauses.get("comment")
        props = dict(clauses.get("table_properties") or {})
    return TableSpec(
        name=doc["name"],
        columns=tuple(columns),
        rules=tuple(rules),
        pkeys=as_key_list(doc.get("pkeys")),
        sequence_by=doc.get("sequence_by") or "file_metadata.file_modification_time",
        stored_as=doc.get("stored_as") or "SCD TYPE 1",
        comment=comment,
        properties=props,
        header_prefixes=tuple(doc.get("header_prefixes") or ("Id,", "START,")),
    )


def spec_from_json(text: str) -> TableSpec:
    return spec_from_dict(json.loads(text))


def bundled_spec(name: str) -> TableSpec:
    """One of the five bundled health-record specs (patients, encounters, conditions, ...)."""
    text = resources.files(__package__).joinpath(f"{name}.json").read_text(encoding="utf-8")
    return spec_from_json(text).validate()


def bundled_specs() -> dict[str, TableSpec]:
    from ingestflow.storage import STAGED_ENTITIES

    return {n: bundled_spec(n) for n in STAGED_ENTITIES}
