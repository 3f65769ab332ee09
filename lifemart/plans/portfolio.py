"""The policy portfolio over time: movements, due premiums, tier changes, score checks and policy versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date, month_index
from lifemart.functions.rules import flag, in_codes, in_force_at
from lifemart.operators.ranking import best_row_per_key
from lifemart.operators.windows import sequence_events, state_transitions
from lifemart.plans.customer_value import lapse_probability, vip_tier
from lifemart.sources.snapshots import latest_scores

LEAVING = {
    "lapsed": config.STATUS_LAPSED,
    "matured": config.STATUS_MATURED,
    "claimed": config.STATUS_CLAIMED,
    "rejected": ("X",),
}


def inforce_movement(current_as_of: DataFrame, as_of) -> DataFrame:
    """Per month and channel: policies in force at the start, joined, left by reason, and in force at the end.

    Every policy adds one row for its first month and, if it has ended, one for
    its last; the running total then covers one row per month and channel.
    """
    a, ended = as_date(as_of), F.col("ended_on")
    left = in_codes(F.col("status"), config.ENDED_LATER_IN_FORCE) & (F.col("effective_on") < ended) & (ended <= a)
    policies = current_as_of.where(F.col("effective_on") <= a).where(in_force_at(F.col("status"), ended, as_of) | left)
    moves = policies.select(
        "channel_code",
        F.explode(
            F.array(
                F.struct(F.last_day("effective_on").alias("month_end"), F.lit(None).cast("string").alias("left")),
                F.struct(F.when(left, F.last_day(ended)).alias("month_end"), F.col("status").alias("left")),
            )
        ).alias("move"),
    ).select("channel_code", "move.*")
    counts = {"joined": F.col("left").isNull()} | {name: in_codes(F.col("left"), codes) for name, codes in LEAVING.items()}
    months = moves.where(F.col("month_end").isNotNull()).groupBy("month_end", "channel_code").agg(
        *[F.count(F.when(test, 1)).alias(name) for name, test in counts.items()]
    )
    change = F.col("joined") - sum((F.col(name) for name in LEAVING), F.lit(0))
    so_far = F.sum(change).over(Window.partitionBy("channel_code").orderBy("month_end"))
    return months.withColumn("closing", so_far).select(
        "month_end", "channel_code", (F.col("closing") - change).alias("opening"), *counts, "closing"
    )


def premium_income_forecast(current_as_of: DataFrame, plans: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """Per coming month and channel: premiums due, in full and weighted by the chance that the policy stays."""
    a = as_date(as_of)
    single = plans.groupBy("plan_id").agg(F.max(flag(F.col("single_premium"))).alias("single"))
    policies = (
        current_as_of.where(
            (F.col("effective_on") <= a)
            & in_codes(F.col("status"), config.IN_FORCE_STRICT)
            & F.col("pay_mode").isin(1, 3, 6, 12)
            & F.col("paid_to").isNotNull()
        )
        .join(single, "plan_id", "left")
        .where(F.coalesce("single", F.lit(0)) == 0)
        .join(lapse_probability(scores, as_of), "policy_id", "left")
    )
    # The first premium that can fall due after the reporting date, and all within a year of it.
    behind = F.floor((month_index(a) - month_index(F.col("paid_to"))) / F.col("pay_mode")).cast("int")
    first = F.greatest(behind - 1, F.lit(0))
    nth = F.explode(F.sequence(first, first + (F.lit(12) / F.col("pay_mode")).cast("int") + 2))
    due = policies.withColumn("nth", nth).withColumn("due_on", F.add_months("paid_to", F.col("nth") * F.col("pay_mode")))
    due = due.where((F.col("due_on") > a) & (F.col("due_on") <= F.add_months(a, 12)) & (F.col("due_on") < F.col("expiry_on")))
    stays = F.lit(1) - F.coalesce(F.col("p_lapse").cast("decimal(6,4)"), F.lit(0).cast("decimal(6,4)"))
    per_policy = due.groupBy(F.last_day("due_on").alias("month_end"), "channel_code", "policy_id").agg(
        F.count(F.lit(1)).alias("premiums"),
        F.sum("modal_premium").alias("due_amount"),
        F.sum(F.col("modal_premium") * stays).alias("expected_amount"),
    )
    return per_policy.groupBy("month_end", "channel_code").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("premiums").alias("premiums"),
        F.sum("due_amount").cast("decimal(38,2)").alias("due_amount"),
        F.sum("expected_amount").cast("decimal(38,6)").alias("expected_amount"),
    )


def vip_tier_migration(current_as_of: DataFrame, as_of) -> DataFrame:
    """Owners by VIP tier twelve months before ``as_of`` and on it, with their APE on both days."""
    days = {"before": F.add_months(as_date(as_of), -12), "now": as_date(as_of)}
    totals = []
    for name, day in days.items():
        live = (F.col("effective_on") <= day) & in_force_at(F.col("status"), F.col("ended_on"), day)
        totals += [
            F.max(flag(live)).alias(f"any_{name}"),
            F.sum(F.when(live, F.col("ape"))).alias(f"sum_{name}"),
            F.count(F.when(live & (F.col("effective_on") <= F.add_months(day, -120)), 1)).alias(f"long_{name}"),
        ]
    owners = current_as_of.groupBy("owner_id").agg(*totals).where("any_before + any_now > 0")
    for name in days:
        ape = F.coalesce(F.col(f"sum_{name}").cast("double") / F.lit(config.FX_RATE), F.lit(0.0))
        tier = F.when(F.col(f"any_{name}") == 0, "none").otherwise(vip_tier(ape, F.col(f"long_{name}")))
        owners = owners.withColumn(f"ape_{name}", ape).withColumn(f"tier_{name}", tier)
    return owners.groupBy("tier_before", "tier_now").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("ape_before").alias("ape_before"), F.sum("ape_now").alias("ape_now")
    )


def lapse_score_backtest(scores: DataFrame, current_as_of: DataFrame, as_of) -> DataFrame:
    """Per scored month and decile: in-force policies, how many have lapsed since, their mean score and the lift."""
    a, ended = as_date(as_of), F.col("ended_on")
    rows = scores.where((F.col("model") == "lapse") & (F.col("entity_kind") == "policy") & (F.col("period") < a))
    latest = best_row_per_key(rows, ["entity_id", "period"], [F.col("scored_at").desc()])
    policies = current_as_of.select(F.col("policy_id").alias("entity_id"), "status", "effective_on", "ended_on")
    held = latest.join(policies, "entity_id").where(
        (F.col("effective_on") <= F.col("period")) & in_force_at(F.col("status"), ended, F.col("period"))
    )
    lapsed = (F.col("status") == "B") & (ended > F.col("period")) & (ended <= a)
    groups = held.groupBy("period", "decile").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count(F.when(lapsed, 1)).alias("lapsed"),
        (F.sum("score").cast("double") / F.count("score")).alias("mean_score"),
    )
    month = Window.partitionBy("period")  # at most eleven rows a month
    overall = F.sum("lapsed").over(month) / F.sum("policies").over(month)
    rate = F.col("lapsed") / F.col("policies")
    return groups.select(
        "period",
        "decile",
        "policies",
        "lapsed",
        rate.alias("lapse_rate"),
        "mean_score",
        F.when(overall > 0, rate / overall).alias("lift"),
    )


def policy_versions(loads: DataFrame) -> DataFrame:
    """Every load of a policy as a version that holds from its load time until the next one's.

    ``loads`` may repeat rows and come in any order.
    """
    once = loads.dropDuplicates(["policy_id", "loaded_at"])
    content = F.struct(*(name for name in loads.columns if name != "loaded_at"))
    loaded = [F.col("loaded_at")]  # a policy is loaded a few times
    once = state_transitions(once.withColumn("content", content), "policy_id", loaded, "content", "status")
    once = sequence_events(once, "policy_id", loaded, "version_no")
    before = F.col("prev_content")
    return once.select(
        "policy_id",
        F.col("loaded_at").alias("known_from"),
        F.lead("loaded_at").over(Window.partitionBy("policy_id").orderBy("loaded_at")).alias("known_to"),
        F.col("version_no").cast("int").alias("version_no"),
        "status",
        "ended_on",
        "servicer_id",
        F.col("prev_status").alias("previous_status"),
        flag(before.isNotNull() & ~before.eqNullSafe(F.col("content"))).alias("is_changed"),
    ).withColumn("is_current", flag(F.col("known_to").isNull()))
