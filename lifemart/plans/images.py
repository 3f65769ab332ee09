"""What monthly images of clients and agents show over time: changed details, and spells in one rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifemart.functions.dates import as_date, month_end_back
from lifemart.functions.rules import flag
from lifemart.functions.text import fold_code

MAJOR_CITIES = {"city_hcm": "Hồ Chí Minh", "city_hn": "Hà Nội", "city_dn": "Đà Nẵng"}
LIFE_STAGES = {
    "adult_self_insured": "Adult Self Insured",
    "family": "Family",
    "family_with_kids": "Family with Kids",
    "empty_nester": "Empty Nester",
    "undefined_segment": "Undefined Segmentation",
}
CHANGE_MONTHS = (1, 3, 6, 12)


def images_of(images: DataFrame, kind: str, as_of) -> DataFrame:
    """The images of one kind of entity up to ``as_of``."""
    return images.where((F.col("entity_kind") == kind) & (F.col("period") <= as_date(as_of)))


def changed_on(value: Column, entity: str = "entity_id", period: str = "period") -> Column:
    """The image's period if ``value`` differs from the last one known before; images without a value are left out."""
    earlier = Window.partitionBy(entity).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    return F.when(value != F.last(value, ignorenulls=True).over(earlier), F.col(period))


def customer_segment_flags(images: DataFrame, holders: DataFrame, as_of) -> DataFrame:
    """Per client with an image: city, life-stage and gender flags, and recent changes of address and occupation.

    A repeated image equals the one before it, so it is never a change. A value that
    changed and changed back has changed.
    """
    changes = {"address": "address", "occupation": "occupation_code"}
    found = images_of(images, "client", as_of).select(
        F.col("entity_id").alias("client_id"),
        F.struct("period", "city", "life_stage").alias("image"),
        *[changed_on(fold_code(F.col(column))).alias(name) for name, column in changes.items()],
    )
    # The latest change decides for every span of months.
    found = found.groupBy("client_id").agg(F.max("image").alias("image"), *[F.max(name).alias(name) for name in changes])
    city, stage = F.col("image.city"), F.col("image.life_stage")
    found = found.join(holders.select("client_id", "sex"), "client_id", "left")
    return found.select(
        "client_id",
        *[flag(city == name).alias(out) for out, name in MAJOR_CITIES.items()],
        flag(~city.isin(list(MAJOR_CITIES.values()))).alias("city_other"),
        *[flag(stage == name).alias(out) for out, name in LIFE_STAGES.items()],
        flag(fold_code(F.col("sex")) == "M").alias("male"),
        *[flag(F.col(name) > month_end_back(as_of, n)).alias(f"{name}_changed_{n}") for name in changes for n in CHANGE_MONTHS],
    )


def agent_rank_spells(images: DataFrame, agents: DataFrame, as_of) -> DataFrame:
    """Every unbroken spell of an agent in one rank: since, until (null for the present one), ranks and 30-day months.

    A month without an image does not end a spell. The last spell runs to the day the
    agent left, or to ``as_of``.
    """
    a, order = as_date(as_of), Window.partitionBy("agent_id").orderBy("since")
    ranks = images_of(images, "agent", as_of).where(F.col("rank_code").isNotNull())
    ranks = ranks.select(F.col("entity_id").alias("agent_id"), F.col("period").alias("since"), "rank_code")
    begins = ranks.withColumn("previous_rank", F.lag("rank_code").over(order))
    begins = begins.where(F.col("previous_rank").isNull() | (F.col("previous_rank") != F.col("rank_code")))
    spells = begins.withColumn("until", F.lead("since").over(order)).join(agents.select("agent_id", "terminated_on"), "agent_id", "left")
    left = F.when(F.col("terminated_on") <= a, F.col("terminated_on")).otherwise(a)
    days = F.datediff(F.coalesce("until", left), "since")
    months = F.greatest(F.floor(days / 30), F.lit(0)).cast("int").alias("months_in_rank")
    return spells.select("agent_id", "since", "until", "rank_code", "previous_rank", months)


def present_ranks(images: DataFrame, agents: DataFrame, as_of) -> DataFrame:
    """Per agent: the present rank and the months in it."""
    last = agent_rank_spells(images, agents, as_of).where(F.col("until").isNull())
    return last.select("agent_id", "rank_code", "months_in_rank")
