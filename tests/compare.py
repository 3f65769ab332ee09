"""Helpers to compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = (
    "policy_holders",
    "agents",
    "plans",
    "margin_history",
    "policies",
    "coverages",
    "policy_roles",
    "claims",
    "premium_payments",
    "web_hits",
    "commission_entries",
    "model_scores",
    "code_labels",
    "monthly_images",
    "system_entries",
    "application_answers",
    "nation",
)


def duck_connection(root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{round(f, digits):.10g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 6, show: int = 5) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )


def compare_job(spark, job, sql: str, root: str, digits: int = 6) -> str:
    """Empty string when the Spark job and the reference SQL agree on ``root``."""
    df = job(spark, root)
    con = duck_connection(root)
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    if list(df.columns) != ref_cols:
        return f"columns differ: spark {df.columns} reference {ref_cols}"
    return diff([tuple(r) for r in df.collect()], ref_rows, digits)
