"""Multi-horizon measures computed in one aggregation pass.

Rather than one aggregate (and one scan and shuffle) per time horizon, every
measure is computed for every horizon as a conditional aggregate in a single
``groupBy``, then the wide row is turned into one row per horizon with
``inline``. Distinct counts go through a first aggregation on (keys, id), so
no ``Expand`` multiplies the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifemart.functions.dates import as_date, month_index

ROLLING = ("m1", "m3", "m6", "m9", "m12")
CALENDAR = ("ytd", "prior_year", "total")
ALL_HORIZONS = ROLLING + CALENDAR


def calendar_horizon_flags(d: Column, as_of) -> dict:
    """Membership tests of a date in the performance horizons.

    ``k`` counts calendar months back from the ``as_of`` month (0 = that month).
    """
    a = as_date(as_of)
    k = month_index(a) - month_index(d)
    return {
        "m1": k == 0,
        "m3": k.between(0, 2),
        "m6": k.between(0, 5),
        "m9": k.between(0, 8),
        "m12": k.between(0, 11),
        "ytd": F.year(d) == F.year(a),
        "prior_year": F.year(d) == F.year(a) - 1,
        "total": F.lit(True),
    }


def trailing_horizon_flags(d: Column, as_of) -> dict:
    """Life-to-date and trailing 3- and 12-month windows ending at ``as_of`` (both ends inclusive)."""
    a = as_date(as_of)
    return {
        "ltd": F.lit(True),
        "3m": d.between(F.add_months(a, -3), a),
        "12m": d.between(F.add_months(a, -12), a),
    }


def col_name(measure: str, horizon: str) -> str:
    return f"{measure}__{horizon}"


def stack_horizons(df: DataFrame, keys, horizons, measures, horizon_col: str = "horizon") -> DataFrame:
    """Turn columns ``<measure>__<horizon>`` into one row per (keys, horizon)."""
    rows = [
        F.struct(F.lit(h).alias(horizon_col), *[F.col(col_name(m, h)).alias(m) for m in measures]) for h in horizons
    ]
    return df.select(*keys, F.inline(F.array(*rows)))


def distinct_per_horizon(df: DataFrame, keys, ident: Column, flags: dict, measure: str) -> DataFrame:
    """Distinct ``ident`` values per key and horizon, as columns ``<measure>__<horizon>``.

    First collapses to one row per (keys, ident) with a 0/1 flag per
    horizon, then sums the flags per key. Both steps aggregate map-side, so a
    hot key never ships more than one row per (task, ident).
    """
    keys = list(keys)
    per_id = df.groupBy(*keys, ident.alias("_id")).agg(
        *[F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).alias(h) for h, cond in flags.items()]
    )
    return per_id.where(F.col("_id").isNotNull()).groupBy(*keys).agg(
        *[F.sum(h).cast("long").alias(col_name(measure, h)) for h in flags]
    )
