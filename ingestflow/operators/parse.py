"""Line-level parsing: header removal, positional CSV parsing into typed stage rows, renaming.

Parsing is done with Spark's own CSV reader (``from_csv``) on the JVM, one parse per line: the
record is expanded with ``inline(array(...))`` so that later filters cannot make the optimizer
re-evaluate the parse once per referenced field.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.specs import TableSpec

DEFAULT_HEADER_PREFIXES = ("Id,", "START,")
#: CSV dialect of the drops: comma separated, double quotes, a doubled quote inside quotes.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_header(value="value", prefixes: Sequence[str] = DEFAULT_HEADER_PREFIXES) -> Column:
    """TRUE for lines starting with a header prefix (case-sensitive, no trimming)."""
    v = _c(value)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | v.startswith(p)
    return F.coalesce(cond, F.lit(False))


def drop_headers(df: DataFrame, prefixes: Sequence[str] = DEFAULT_HEADER_PREFIXES, value: str = "value") -> DataFrame:
    """Remove header lines anywhere in a file; every other line (blank, junk, repeated) stays."""
    return df.filter(~is_header(value, prefixes))


def strip_cr(value="value") -> Column:
    """The line without one trailing carriage return (CRLF files read line by line)."""
    return F.regexp_replace(_c(value), "\r$", "")


#: How values are written in the drops: ISO-8601 times and dates, plain decimal numbers; spaces may surround them.
DATE_FORMAT = r"\d{4}-\d{2}-\d{2}"
TIME_FORMAT = DATE_FORMAT + r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
NUMBER_FORMAT = r"[+-]?(\d+(\.\d*)?|\.\d+)"


def typed(field_text: Column, dtype: T.DataType) -> Column:
    """Convert CSV text to a column type; text not written in the type's format becomes NULL.

    A cast alone would take more: ``10:15`` as a time of today, ``2024`` as a date, ``NaN`` as a number.
    """
    if isinstance(dtype, T.StringType):
        return field_text
    written = {T.DateType: DATE_FORMAT, T.TimestampType: TIME_FORMAT}.get(type(dtype), NUMBER_FORMAT)
    return F.when(field_text.rlike(rf"^\s*{written}\s*$"), field_text.try_cast(dtype))


#: A number written with more leading zeros than it needs is a code, not a number.
CODE_FORMAT = r"^[+-]?0\d"


def parse_fields(value: Column, columns: Sequence[str]) -> Column:
    """The CSV record in ``value`` as a struct of text fields, by position.

    Missing and empty fields are NULL, extra fields are ignored, text keeps its spaces.
    """
    ddl = ", ".join(f"`{c}` STRING" for c in columns)
    return F.from_csv(value, ddl, CSV_OPTIONS)


def parse_stage(df: DataFrame, spec: TableSpec, value: str = "value", keep: Iterable[str] = ("file_metadata", "ingest_time")) -> DataFrame:
    """Parse raw lines by position into the spec's typed columns, keeping the ``keep`` columns.

    Works on streaming input. One parse per line; conversions are strict (:func:`typed`): bad numbers and
    impossible dates become NULL instead of failing the batch.
    """
    keep = [k for k in keep if k in df.columns]
    names = spec.column_names
    raw = df.select(*keep, F.inline(F.array(parse_fields(strip_cr(value), names))))
    return raw.select(*keep, *[typed(F.col(f"`{c.name}`"), c.dtype).alias(c.name) for c in spec.columns])


def filter_all(df: DataFrame, predicates: Iterable[Column | str]) -> DataFrame:
    """Keep rows where every predicate is TRUE (NULL excludes the row, as in any filter).

    The predicates are applied as they are, so Catalyst can push them into the scan.
    """
    for p in predicates:
        df = df.filter(F.expr(p) if isinstance(p, str) else p)
    return df


#: One CSV field followed by its comma: a double-quoted field (quotes doubled inside) or plain text.
#: Possessive quantifiers keep the Java matcher from recursing once per character on long fields.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(value="value") -> Column:
    """All CSV fields of a line as an array of raw text (quoted fields unquoted, ``""`` -> ``"``).

    Unlike :func:`parse_fields` this keeps every field, so extra fields can be counted or kept.
    """
    raw = F.regexp_extract_all(F.concat(_c(value), F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.replace(F.substring(x, 2, 1 << 30).substr(F.lit(1), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def field_count(value="value") -> Column:
    """Number of CSV fields in a line: commas inside double-quoted fields do not split."""
    return F.size(F.regexp_extract_all(F.concat(_c(value), F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1))
