"""The month-end run: build and write the four feature tables for one reporting date.

All tables are built from the policies as known at the end of the reporting
day, so loads that arrive later never change a past month. The run first
writes that view and the logins' web activity to the output folder: the policy
feed is merged once and the hit log read once, not once per table. Each table is then written with partition overwrite on
``image_date``. A table whose month partition already exists is skipped
unless ``force`` is set, so a run stopped half-way resumes with the tables
it had not finished; rerunning a finished month is a no-op, and a forced
rerun replaces the month without touching other months. Rows, missing values and a checksum are
totalled on the way into a table and compared with what can be read back; the run
stops if they differ, and keeps them beside the table otherwise.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifemart.functions.dates import as_date
from lifemart.operators.joins import attach_features
from lifemart.plans import agent_performance as perf
from lifemart.plans import agent_rfm as rfm
from lifemart.plans import contacts
from lifemart.plans import customer_profile as prof
from lifemart.plans import customer_value as val
from lifemart.plans.images import present_ranks
from lifemart.sources.ingest import current_policies
from lifemart.sources.snapshots import write_snapshot, write_verified
from lifemart.sources.tables import SourceTables

OUTPUTS = ("customer_profile", "agent_rfm", "customer_value", "agent_performance")


def _month_written(spark: SparkSession, path: str, as_of) -> bool:
    """True when the table at ``path`` already holds rows for ``as_of`` (the partition filter prunes the scan)."""
    try:
        return spark.read.parquet(path).where(F.col("image_date") == as_date(as_of)).limit(1).count() > 0
    except AnalysisException:
        return False


def _stage_shared(t: SourceTables, as_of, out_root: str) -> tuple[DataFrame, DataFrame]:
    """The month's policies and web activity, written once for all tables."""
    spark = t.spark
    views = {"policies": current_policies(t.policies, as_of), "web_activity": prof.web_activity(t.web_hits, as_of)}
    staged = []
    for name, df in views.items():
        path = os.path.join(out_root, "_staging", name)
        write_snapshot(df.withColumn("image_date", as_date(as_of)), path)
        staged.append(spark.read.parquet(path).where(F.col("image_date") == as_date(as_of)).drop("image_date"))
    return staged[0], staged[1]


def build_output(name: str, t: SourceTables, current: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """One of the four feature tables for ``as_of`` as a DataFrame."""
    # Spark judges a table that it has not shuffled by its compressed files, of which a few columns seem small
    # enough to broadcast, whatever the number of policies. So whatever meets the policies is merged by key.
    current = current.hint("merge")
    if name == "customer_profile":
        services = contacts.customer_services(t.policy_holders, t.code_labels, t.system_entries, as_of).drop("email")
        stated = contacts.questionnaire_income(t.application_answers, t.code_labels)
        income = contacts.customer_income(stated, t.policy_holders).drop("declared_income")
        profile = prof.customer_profile(t.policy_holders, t.policy_roles, current, activity, t.nation, as_of)
        return attach_features(profile, [services, income], "client_id")
    if name == "agent_rfm":
        features = rfm.agent_rfm(
            t.agents, current, t.coverages, t.policy_roles, t.plans, t.claims, t.commission_entries, as_of
        )
        training = contacts.agent_training(t.system_entries, t.code_labels, as_of)
        return attach_features(features, [present_ranks(t.monthly_images, t.agents, as_of), training], "agent_id")
    if name == "customer_value":
        portal = prof.portal_activity(t.policy_holders, activity)
        app = prof.app_activity(t.policy_holders, activity)
        return val.customer_value(
            t.policy_holders,
            t.agents,
            current,
            t.coverages,
            t.plans,
            t.margin_history,
            t.claims,
            t.premium_payments,
            t.model_scores,
            t.policy_roles,
            portal,
            app,
            t.monthly_images,
            t.system_entries,
            as_of,
        )
    if name == "agent_performance":
        return perf.agent_performance(
            t.agents, current, t.coverages, t.plans, t.margin_history, t.claims, t.model_scores, t.policy_holders, as_of
        )
    raise ValueError(f"unknown output {name}")


def control_values(out: DataFrame) -> dict[str, Column]:
    """What the month's control totals add up: rows, missing values, and a hash of every row."""
    missing = reduce(add, (F.col(name).isNull().cast("int") for name in out.columns))
    return {"rows": F.lit(1), "missing": missing, "checksum": F.xxhash64(*out.columns)}


def run_month_end(spark: SparkSession, root: str, out_root: str, as_of, force: bool = False) -> DataFrame:
    """Build and write the four month-end tables under ``out_root``; returns rows written per table."""
    t = SourceTables(spark, root)
    pending = [n for n in OUTPUTS if force or not _month_written(spark, os.path.join(out_root, n), as_of)]
    if pending:
        current, activity = _stage_shared(t, as_of, out_root)
        # One table after the other: each keeps all executors busy by itself, and its
        # broadcasts and plans need not share the driver's memory with three others.
        for name in pending:
            out = build_output(name, t, current, activity, as_of)
            write_verified(out, os.path.join(out_root, name), [as_of], control_values(out))
    return month_summary(spark, out_root, as_of)


def month_summary(spark: SparkSession, out_root: str, as_of) -> DataFrame:
    """Rows and distinct keys written for ``as_of`` in each output table."""
    keys = {"customer_profile": "client_id", "agent_rfm": "agent_id", "customer_value": "owner_id",
            "agent_performance": "agent_id"}
    parts = []
    for name in OUTPUTS:
        df = spark.read.parquet(os.path.join(out_root, name)).where(F.col("image_date") == as_date(as_of))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(keys[name]).alias("keys"),
            ).select(F.lit(name).alias("table_name"), as_date(as_of).alias("image_date"), "rows", "keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
