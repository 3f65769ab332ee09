"""Typed access to the raw source tables of one data root."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lifemart.sources.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a source table under a data root.

    A table may be a single Parquet file ``<name>.parquet`` or a directory of
    Parquet parts with the same name.
    """
    return os.path.join(root, f"{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema=None, columns=None) -> DataFrame:
    """Read Parquet with a declared schema, optionally projected.

    The projection is a plain ``select``; Catalyst pushes it into the scan's
    ``ReadSchema`` so unneeded columns are never decoded.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


class SourceTables:
    """Lazily opened, schema-checked source tables under one root folder.

    Each attribute is a DataFrame over the named table; nothing is read until
    an action runs. The same DataFrame object is handed out every time, so
    plans that use a table twice share one scan where Spark can reuse it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, table_path(self.root, name), SOURCE_SCHEMAS[name])

    @cached_property
    def policy_holders(self) -> DataFrame:
        return self.read("policy_holders")

    @cached_property
    def agents(self) -> DataFrame:
        return self.read("agents")

    @cached_property
    def plans(self) -> DataFrame:
        return self.read("plans")

    @cached_property
    def margin_history(self) -> DataFrame:
        return self.read("margin_history")

    @cached_property
    def policies(self) -> DataFrame:
        return self.read("policies")

    @cached_property
    def coverages(self) -> DataFrame:
        return self.read("coverages")

    @cached_property
    def policy_roles(self) -> DataFrame:
        return self.read("policy_roles")

    @cached_property
    def claims(self) -> DataFrame:
        return self.read("claims")

    @cached_property
    def premium_payments(self) -> DataFrame:
        return self.read("premium_payments")

    @cached_property
    def web_hits(self) -> DataFrame:
        return self.read("web_hits")

    @cached_property
    def commission_entries(self) -> DataFrame:
        return self.read("commission_entries")

    @cached_property
    def model_scores(self) -> DataFrame:
        return self.read("model_scores")

    @cached_property
    def code_labels(self) -> DataFrame:
        return self.read("code_labels")

    @cached_property
    def monthly_images(self) -> DataFrame:
        return self.read("monthly_images")

    @cached_property
    def system_entries(self) -> DataFrame:
        return self.read("system_entries")

    @cached_property
    def application_answers(self) -> DataFrame:
        return self.read("application_answers")

    @cached_property
    def nation(self) -> DataFrame:
        return self.read("nation")
