"""Reconciliation and data-quality reports run before the month-end build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart.operators.ranking import global_index
from lifemart.sources.ingest import current_policies

# Main money column of each source table, for control totals.
MONEY_COLUMNS = {
    "policies": "ape",
    "coverages": "premium",
    "claims": "claimed_amount",
    "premium_payments": "amount",
    "commission_entries": "amount",
}


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count.

    Counts come from an aggregate joined back (not a window), so a hot key
    is combined map-side instead of landing in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("key_rows")).where(F.col("key_rows") > 1)
    return df.join(counts, key)


def duplicate_policy_keys(policies: DataFrame) -> DataFrame:
    """Policies loaded more than once: rows, distinct load times and distinct statuses."""
    agg = policies.groupBy("policy_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("loaded_at").cast("long").alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return agg.where(F.col("rows") > 1)


def control_totals_of(name: str, df: DataFrame, money: str | None) -> DataFrame:
    """Row, distinct-key, repeated-row, null-key and money totals of one table (one row)."""
    first = df.columns[0]
    # Copies are counted where they are read; every total follows from the distinct rows and their counts.
    once = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_times"))
    times = F.col("_times")
    both = once.agg(
        F.coalesce(F.sum(times), F.lit(0)).alias("rows"),
        F.countDistinct(first).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), times)), F.lit(0)).alias("null_first"),
        (F.sum(F.col(money) * times.cast("decimal(18,0)")) if money else F.lit(None)).cast("decimal(38,2)").alias("money"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return both.select(
        F.lit(name).alias("table_name"),
        F.col("rows").cast("long"),
        F.col("distinct_keys").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        F.col("null_first").cast("long"),
        F.col("money").cast("decimal(38,2)"),
    )


def control_totals(tables: dict) -> DataFrame:
    """One row of reconciliation totals per source table."""
    parts = [control_totals_of(name, df, MONEY_COLUMNS.get(name)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def exact_summary(values: DataFrame, group: str, value: str, row_key: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation) and max per group.

    Quartiles come from exact global positions (range partitioning, no
    single-task sort), then only the few rows at the needed positions are
    combined. ``row_key`` (unique within a group) breaks ties in the sort, so
    a value shared by a large share of the rows is still split across range
    partitions instead of landing in one.
    """
    v = values.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"), row_key)
    stats = v.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    indexed = global_index(v, [F.col(group), F.col("_v"), F.col(row_key)]).drop("_gtotal")
    starts = indexed.groupBy(group).agg(F.min("_gidx").alias("_start"))
    local = indexed.join(F.broadcast(starts), group).select(group, "_v", (F.col("_gidx") - F.col("_start")).alias("_i"))
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    with_n = stats.select(group, "n")
    wanted = with_n.select(
        group,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q"),
                        F.floor((F.col("n") - 1) * p).alias("lo"),
                        F.ceil((F.col("n") - 1) * p).alias("hi"),
                        ((F.col("n") - 1) * p - F.floor((F.col("n") - 1) * p)).alias("frac"),
                    )
                    for name, p in probs.items()
                ]
            )
        ).alias("_w"),
    ).select(group, "_w.*")
    # Six positions per group at most: the values there are picked without moving the rest.
    places = wanted.select(group, F.explode(F.array("lo", "hi")).alias("_i")).distinct()
    at = local.join(F.broadcast(places), [group, "_i"])
    lo = at.select(group, F.col("_i").alias("lo"), F.col("_v").alias("v_lo"))
    hi = at.select(group, F.col("_i").alias("hi"), F.col("_v").alias("v_hi"))
    picked = wanted.join(lo, [group, "lo"]).join(hi, [group, "hi"]).select(
        group, "q", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("_qv")
    )
    quart = picked.groupBy(group).agg(*[F.max(F.when(F.col("q") == q, F.col("_qv"))).alias(q) for q in probs])
    return stats.join(quart, group, "left").select(
        group, F.col("n").cast("long"), "mean", "stddev", "min", "q1", "median", "q3", "max"
    )


def premium_profile(policies: DataFrame) -> DataFrame:
    """Exact distribution summary of APE, modal premium and face amount over current policies."""
    cur = current_policies(policies)
    long = cur.select(
        "policy_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in ("ape", "modal_premium", "face_amount")
                ]
            )
        ).alias("_m"),
    ).select("policy_id", "_m.*")
    return exact_summary(long, "measure", "value", "policy_id")
