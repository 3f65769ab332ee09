"""String clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_name(c: Column) -> Column:
    """Name key: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.regexp_replace(trim_space(c), r"\s+", " "))


def fold_code(c: Column) -> Column:
    """Code key: trimmed and upper case."""
    return F.upper(trim_space(c))


def contains_any(c: Column, words) -> Column:
    """True when the lower-cased text contains any of the given lower-case substrings."""
    lowered = F.lower(c)
    out = None
    for w in words:
        test = F.instr(lowered, w) > 0
        out = test if out is None else (out | test)
    return out
