"""Strict JSON as column expressions, on the JVM.

Spark's lenient readers accept single quotes and ignore trailing text, and the variant type
stores object members sorted by name. These helpers wrap a document as ``{"v": <doc>}`` and parse
it with strict options and a corrupt-record column, so that malformed text is detected, and take
member text from Spark's JSON reader, which re-serialises compactly in source order.

That reader would write numbers anew (``1.10`` as ``1.1``, long ones rounded). So numbers are marked as
strings before it reads them and get their own text back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                  "allowUnquotedFieldNames": "false", "columnNameOfCorruptRecord": "_bad"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _wrapped(doc: Column, value_type: str) -> Column:
    return F.from_json(F.concat(F.lit('{"v":'), doc, F.lit("}")), f"v {value_type}, _bad string", STRICT_OPTIONS)


#: Marks after the opening quote: of a number, and of a string that is a value. Both are code points that
#: Unicode keeps out of texts.
NUMBER, STRING = "\ufdd0", "\ufdd1"
_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
#: Everything up to the next number outside of strings, and that number; the same for value strings.
NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_LITERAL})*+)(-?[0-9][0-9.eE+-]*+)'
NEXT_STRING = rf'\G((?:[^"]++|{_LITERAL}\s*+:)*+)"'
MARKED_NUMBER = f'"{NUMBER}([^"]*+)"|^{NUMBER}'


def mark_numbers(doc: Column) -> Column:
    """A JSON text with every number as a string that begins with ``NUMBER``."""
    return F.regexp_replace(doc, NEXT_NUMBER, f'$1"{NUMBER}$2"')


def mark_values(doc: Column) -> Column:
    """Like :func:`mark_numbers`, and values that are strings begin with ``STRING``."""
    literal = F.lit(NEXT_STRING + r'((?:[^"\\]++|\\.)*+)"')
    return mark_numbers(F.regexp_replace(doc, literal, F.lit(f'$1"{STRING}$2"')))


def unmarked(text: Column) -> Column:
    """The JSON text without marks, its numbers as they were written."""
    return F.regexp_replace(F.replace(text, F.lit(f'"{STRING}'), F.lit('"')), MARKED_NUMBER, "$1")


def json_valid(doc) -> Column:
    """TRUE when the text is one well-formed JSON value; NULL for NULL text.

    A member after the document must still be there, and no third one: text that closes the wrapper
    itself or adds members to it is not one value.
    """
    d = _c(doc)
    closed = F.from_json(F.concat(F.lit('{"v":'), d, F.lit(',"end":0}')), "map<string,string>", STRICT_OPTIONS)
    return F.when(d.isNotNull(), _wrapped(d, "string")["_bad"].isNull() & (F.trim(d) != "")
                  & F.coalesce(F.size(F.map_keys(closed)) == 2, F.lit(False)))


def quote_json_string(text: Column) -> Column:
    """A text value as a JSON string literal (escaped, with quotes)."""
    arr = F.to_json(F.array(text))
    return F.substring(arr, 2, 1 << 30).substr(F.lit(1), F.length(arr) - 2)


def json_compact(doc) -> Column:
    """The document re-serialised without spaces, members in source order, numbers as written; NULL when
    malformed."""
    d = _c(doc)
    text = _wrapped(mark_numbers(d), "string")["v"]
    text = F.when(d.rlike(r'^\s*"'), quote_json_string(text)).otherwise(F.coalesce(unmarked(text), F.lit("null")))
    return F.when(json_valid(d), text)


def json_members(doc) -> Column:
    """Top-level members of a JSON object as ``array<struct<pos int, key string, value string>>``.

    ``value`` is compact JSON text in source order, with numbers as written and repeated members kept.
    NULL, malformed, scalar and array documents give NULL; an empty object gives an empty array.
    """
    d = _c(doc)
    parsed = _wrapped(mark_values(d), "map<string,string>")
    members = F.transform(F.map_entries(parsed["v"]), lambda e, i: F.struct(
        i.cast("int").alias("pos"), e["key"].alias("key"),
        F.when(e["value"].startswith(STRING), quote_json_string(F.substring(e["value"], 2, 1 << 30)))
         .otherwise(F.coalesce(unmarked(e["value"]), F.lit("null"))).alias("value")))
    return F.when(json_valid(d) & d.rlike(r"^\s*\{") & parsed["_bad"].isNull(), members)


def json_path_text(doc, *path: str) -> Column:
    """The member at ``path`` of a valid JSON document as text (strings unquoted, other values as JSON)."""
    d = _c(doc)
    expr = "$" + "".join(f"['{p}']" for p in path)
    return F.when(json_valid(d), F.get_json_object(d, expr))
