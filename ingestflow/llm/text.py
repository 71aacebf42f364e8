"""Text expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space, in order."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def replace_columns(row: str, names: list[str], new: dict[str, Column]) -> list[Column]:
    """The fields ``names`` of the struct column ``row``, then ``new``; a field that is also in
    ``new`` gives way in its own place."""
    kept = [new[n].alias(n) if n in new else F.col(row).getField(n).alias(n) for n in names]
    return kept + [column.alias(n) for n, column in new.items() if n not in names]
