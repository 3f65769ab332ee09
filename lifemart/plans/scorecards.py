"""The sales scorecard of writing agents, rebuilt for past month-ends as each was known then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import day_after, month_end_back, parse_date
from lifemart.functions.rules import ended_by, flag, in_codes, in_force_at
from lifemart.sources.snapshots import write_verified

MONTHS = 12


def month_ends(as_of, months: int = MONTHS) -> list[dt.date]:
    """The month-ends up to and including ``as_of``, the last ``months`` of them."""
    ends, day = [], parse_date(as_of)
    for _ in range(months):
        ends.append(day)
        day = day.replace(day=1) - dt.timedelta(days=1)
    return ends[::-1]


def agent_scorecards(loads: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Per month-end and writing agent: issued policies, their owners, and sales and lapses of the year before.

    A load holds from the day it arrives until the next one of its policy, so all
    month-ends come from one pass over the feed and a late load leaves earlier ones alone.
    """
    loads = loads.dropDuplicates(["policy_id", "loaded_at"])
    until = F.lead("loaded_at").over(Window.partitionBy("policy_id").orderBy("loaded_at"))
    loads = loads.withColumn("until", until)
    known = lambda end: (F.col("loaded_at") < day_after(end)) & (F.col("until").isNull() | (F.col("until") >= day_after(end)))
    rows = loads.withColumn("month_end", F.explode(F.filter(F.array(*map(F.lit, ends)), known)))
    end, year_before = F.col("month_end"), month_end_back(F.col("month_end"), 12)
    rows = rows.where((F.col("effective_on") <= end) & (F.col("issued_on") <= end))
    recent = F.col("issued_on") > year_before
    status, ended_on = F.col("status"), F.col("ended_on")
    lapsed = in_codes(status, config.STATUS_LAPSED) & ended_by(ended_on, end) & (ended_on > year_before)
    ape = F.coalesce(F.sum(F.when(recent, F.col("ape"))), F.lit(0)).cast("decimal(38,2)")
    return rows.groupBy("month_end", "writer_id").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_distinct("owner_id").alias("owners"),
        F.sum(flag(in_force_at(status, ended_on, end))).alias("in_force"),
        F.count_if(recent).alias("issued_12m"),
        ape.alias("ape_12m"),
        F.count_if(lapsed).alias("lapsed_12m"),
    )


def backfill_scorecards(spark: SparkSession, loads: DataFrame, path: str, ends: list[dt.date]) -> None:
    """Write the scorecards of ``ends`` into the history table at ``path``, leaving its other months as they are."""
    values = {"rows": F.lit(1), "total_ape": F.col("ape_12m")}
    write_verified(agent_scorecards(loads, ends), path, ends, values, key="month_end")


def scorecard_changes(history: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Per agent with a scorecard in the last month: its change since the month before, in policies and APE."""
    before, last = (history.where(F.col("month_end") == F.lit(end)) for end in ends[-2:])
    values = ("policies", "in_force", "ape_12m", "lapsed_12m")
    before = before.select("writer_id", *[F.col(name).alias(f"{name}_before") for name in values])
    change = lambda name: F.col(name) - F.coalesce(f"{name}_before", F.lit(0))
    both = last.join(before, "writer_id", "left")
    return both.select("month_end", "writer_id", *values, *[change(name).alias(f"{name}_change") for name in values])
