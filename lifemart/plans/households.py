"""Households: clients joined by the spouses and children they insure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date
from lifemart.functions.rules import in_codes, in_force_at
from lifemart.operators.components import connected_components
from lifemart.operators.staging import stage
from lifemart.sources.ingest import distinct_coverages


def household_portfolio(known: DataFrame, coverages: DataFrame, as_of) -> DataFrame:
    """Per household, named after its smallest client: members, owners, and the policies and APE in force.

    ``known`` holds the policies as known at the end of the reporting day. A chain of
    insured spouses or children of any length makes one household; anybody else is one alone.
    """
    a = as_date(as_of)
    policies = known.where((F.col("effective_on") <= a) & in_force_at(F.col("status"), F.col("ended_on"), as_of))
    policies = policies.select("policy_id", "owner_id", "ape")
    live = distinct_coverages(coverages).where((F.col("effective_on") <= a) & (F.col("deleted_on").isNull() | (F.col("deleted_on") > a)))
    insured = stage(live.select("policy_id", "insured_id", "relationship").join(policies, "policy_id"))
    family = insured.where(in_codes(F.col("relationship"), config.HOUSEHOLD_RELATIONSHIPS))
    roots = connected_components(family.select(F.col("owner_id").alias("a"), F.col("insured_id").alias("b")))
    # Owners are summed up before they meet their households.
    owned = policies.groupBy(F.col("owner_id").alias("client_id")).agg(F.count(F.lit(1)).alias("policies"), F.sum("ape").alias("ape"))
    clients = owned.unionByName(insured.select(F.col("insured_id").alias("client_id")).distinct(), allowMissingColumns=True)
    clients = clients.groupBy("client_id").agg(F.max("policies").alias("policies"), F.max("ape").alias("ape"))
    placed = clients.join(roots.withColumnRenamed("node", "client_id"), "client_id", "left")
    return placed.groupBy(F.coalesce("root", "client_id").alias("household_id")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count("policies").alias("owners"),
        F.coalesce(F.sum("policies"), F.lit(0)).alias("policies"),
        F.coalesce(F.sum("ape"), F.lit(0)).cast("decimal(38,2)").alias("total_ape"),
    )
