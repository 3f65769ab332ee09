"""Rows that refer to a client, agent, plan, policy or coverage that does not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: For each table with keys, who refers to them.
REFERENCES = {
    ("policy_holders", "client_id"): {
        "policies": ["owner_id", "insured_id"],
        "coverages": ["insured_id"],
        "commission_entries": ["insured_id"],
        "policy_roles": ["client_id"],
        "claims": ["client_id"],
        "premium_payments": ["client_id"],
    },
    ("agents", "agent_id"): {
        "agents": ["manager_id"],
        "policies": ["writer_id", "co_writer_id", "servicer_id"],
        "commission_entries": ["agent_id"],
    },
    ("plans", "plan_id"): {name: ["plan_id"] for name in ("margin_history", "policies", "coverages", "commission_entries")},
    ("policies", "policy_id"): {
        name: ["policy_id"] for name in ("coverages", "policy_roles", "claims", "premium_payments", "commission_entries")
    },
    ("coverages", "policy_id,coverage_no"): {"commission_entries": ["policy_id,coverage_no"]},
}


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows without a value, rows whose value the other table lacks, and how many such values there are.

    Exact repeated rows count once. Each table is read once and reduced to the number of
    rows per value; all references to one table then meet its keys in one join.
    """
    wanted: dict[str, dict[str, str]] = {}
    for (target, _), sources in REFERENCES.items():
        for name, columns in sources.items():
            wanted.setdefault(name, {}).update(dict.fromkeys(columns, target))
    values = None
    for name, columns in wanted.items():
        # Two hashes of all columns stand for the row, so only the references are shuffled with them.
        table = tables[name]
        used = sorted({part for column in columns for part in column.split(",")})
        rows = table.select(*used, F.xxhash64(*table.columns).alias("_row"), F.hash(*table.columns).alias("_check")).distinct()
        links = [
            F.struct(F.lit(target).alias("target"), F.lit(column).alias("column_name"), _key(column).alias("key"))
            for column, target in columns.items()
        ]
        links = rows.select(F.lit(name).alias("table_name"), F.inline(F.array(*links)))
        links = links.groupBy("target", "table_name", "column_name", "key").agg(F.count(F.lit(1)).alias("rows"))
        values = links if values is None else values.unionByName(links)
    known = None
    for target, column in REFERENCES:
        keys = tables[target].select(F.lit(target).alias("target"), _key(column).alias("key")).distinct()
        known = keys if known is None else known.unionByName(keys)
    judged = values.join(known.withColumn("known", F.lit(True)), ["target", "key"], "left")
    missing, broken = F.col("key").isNull(), F.col("key").isNotNull() & F.col("known").isNull()
    found = judged.groupBy("table_name", "column_name").agg(
        F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias("missing_rows"),
        F.sum(F.when(broken, F.col("rows")).otherwise(0)).alias("broken_rows"),
        F.count_if(broken).alias("broken_values"),
    )
    # An empty table has no broken references either.
    every = [(name, column) for name, columns in wanted.items() for column in columns]
    every = values.sparkSession.createDataFrame(every, "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").fillna(0)


def _key(column: str):
    """The value of a reference as text; null if any part of it is."""
    parts = [F.col(part).cast("string") for part in column.split(",")]
    return parts[0] if len(parts) == 1 else F.concat(parts[0], F.lit(","), *parts[1:])
