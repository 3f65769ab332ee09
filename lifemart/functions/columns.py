"""Generic column and projection helpers shared by the jobs.

Each helper builds one ``select`` / ``where`` or one ``Column`` expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lifemart.functions.dates import as_date


def normalize_columns(df: DataFrame, strip=(), rename: dict | None = None, drop=()) -> DataFrame:
    """Lower-case column names, strip the given prefixes or suffixes, then rename and drop."""
    rename = rename or {}

    def clean(name: str) -> str:
        n = name.lower()
        for affix in strip:
            a = affix.lower()
            if n.startswith(a) and len(n) > len(a):
                n = n[len(a):]
            if n.endswith(a) and len(n) > len(a):
                n = n[: -len(a)]
        return rename.get(n, n)

    out = df.toDF(*[clean(c) for c in df.columns])
    return out.drop(*drop) if drop else out


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; columns missing from ``df`` become typed NULLs."""
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def unwrap_record(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns; NULL-typed fields become strings."""
    fields = df.schema[column].dataType.fields
    return df.select(
        *[
            F.col(f"{column}.{f.name}").cast("string").alias(f.name)
            if f.dataType.typeName() == "void"
            else F.col(f"{column}.{f.name}").alias(f.name)
            for f in fields
        ]
    )


def filter_codes(df: DataFrame, column: str, include=None, exclude=None, keep_null: bool = False) -> DataFrame:
    """Rows whose code is in ``include`` and not in ``exclude``; NULL codes are kept only with ``keep_null``."""
    c = F.col(column)
    cond = F.lit(True)
    if include is not None:
        cond = cond & c.isin(list(include))
    if exclude is not None:
        cond = cond & ~c.isin(list(exclude))
    if keep_null:
        cond = cond | c.isNull()
    return df.where(cond)


def filter_patterns(df: DataFrame, column: str, patterns, case_insensitive: bool = False) -> DataFrame:
    """Rows whose text matches any SQL ``LIKE`` pattern (``%`` and ``_``)."""
    c = F.lower(F.col(column)) if case_insensitive else F.col(column)
    pats = [p.lower() if case_insensitive else p for p in patterns]
    return df.where(reduce(lambda a, b: a | b, [c.like(p) for p in pats]))


def filter_period(df: DataFrame, column: str, as_of, back_months: int | None = None, ahead_months: int = 0,
                  sentinel=None) -> DataFrame:
    """Rows dated within ``back_months`` before and ``ahead_months`` after ``as_of`` (both ends inclusive).

    Without ``back_months`` it is a plain cut-off at ``as_of`` (plus
    ``ahead_months``). A ``sentinel`` date (e.g. an "unknown" marker) is
    dropped.
    """
    a = as_date(as_of)
    d = F.col(column)
    cond = d <= F.add_months(a, ahead_months)
    if back_months is not None:
        cond = cond & (d >= F.add_months(a, -back_months))
    if sentinel is not None:
        cond = cond & (d != as_date(sentinel))
    return df.where(cond)


def indicator_columns(df: DataFrame, column: str, groups: dict) -> DataFrame:
    """One 0/1 column per named value set; NULL gives 0."""
    c = F.col(column)
    return df.withColumns(
        {name: F.when(c.isin(list(values)), 1).otherwise(0) for name, values in groups.items()}
    )


def band_column(value: Column, edges, labels) -> Column:
    """Label of the first band ``[edges[i], edges[i+1])`` holding ``value``; NULL outside every band."""
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value >= lo) & (value < hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def recode_column(value: Column, mapping: dict, default=None) -> Column:
    """Code to label through a literal map; unknown codes give ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, value)
    return found if default is None else F.coalesce(found, F.lit(default))


def stamp_period(df: DataFrame, as_of) -> DataFrame:
    """Add the reporting month's start and end, the month-ends 1, 3 and 12 months earlier, and period keys."""
    a = F.last_day(as_date(as_of))
    return df.withColumns(
        {
            "month_start": F.trunc(a, "month"),
            "month_end": a,
            "month_end_1": F.last_day(F.add_months(a, -1)),
            "month_end_3": F.last_day(F.add_months(a, -3)),
            "month_end_12": F.last_day(F.add_months(a, -12)),
            "period_dash": F.date_format(a, "yyyy-MM"),
            "period_key": F.date_format(a, "yyyyMM"),
        }
    )


def argmax_column(columns) -> Column:
    """Name of the largest of ``columns`` in each row; the first listed wins ties; NULL if all are NULL."""
    top = F.greatest(*[F.col(c) for c in columns])
    out = None
    for c in columns:
        cond = F.col(c) == top
        out = F.when(cond, c) if out is None else out.when(cond, c)
    return out
