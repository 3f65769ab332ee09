"""Month-end agent RFM features and their blocks.

Sales blocks belong to the writing agent; service blocks (book, lapsed,
maturing, claiming, new customers, upsell, win-back) to the servicing agent.
Windows include both ends. Distinct customer counts are computed as flags
per (agent, customer) that are then summed, so each block is two
map-side-combined aggregates instead of an ``Expand`` per distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import (
    as_date,
    month_end_ahead,
    month_end_back,
    thirty_day_bucket,
    whole_months,
)
from lifemart.functions.rules import annual_premium, ended_by, flag, in_codes, in_force_at, not_in_codes
from lifemart.functions.text import contains_any
from lifemart.operators.horizons import col_name, stack_horizons, trailing_horizon_flags
from lifemart.operators.joins import attach_features
from lifemart.operators.staging import stage
from lifemart.sources.ingest import distinct_coverages

SALES_HORIZONS = ("ltd", "3m", "12m")


def status_as_of(current: DataFrame, as_of) -> DataFrame:
    """Point-in-time status flags of each policy effective by ``as_of``."""
    a = as_date(as_of)
    s, e = F.col("status"), F.col("ended_on")
    ended = ended_by(e, as_of)
    return current.where(F.col("effective_on") <= a).select(
        "policy_id",
        flag(in_force_at(s, e, as_of)).alias("in_force"),
        flag(in_codes(s, config.STATUS_LAPSED) & ended).alias("lapsed"),
        flag(in_codes(s, config.STATUS_MATURED) & ended).alias("matured"),
        flag(in_codes(s, config.STATUS_NOT_TAKEN) & ended).alias("not_taken"),
        flag(in_codes(s, config.STATUS_REJECTED) & ended).alias("rejected"),
        flag(in_codes(s, config.STATUS_CLAIMED) & ended).alias("claimed"),
        flag(F.col("issued_on").isNotNull() & (F.col("issued_on") <= a)).alias("issued"),
    )


def agent_violations(agents: DataFrame, words=config.VIOLATION_WORDS) -> DataFrame:
    """Per agent, remarks that mention any disciplinary keyword (each remark counts once)."""
    matching = F.filter(F.col("remarks"), lambda r: r.isNotNull() & contains_any(r, words))
    return agents.select("agent_id", F.coalesce(F.size(matching), F.lit(0)).cast("long").alias("violations"))


def agent_rank_jump(agents: DataFrame, scale: config.AgentRankScale = config.AgentRankScale()) -> DataFrame:
    """Scaled distance between an agent's current rank and the rank offered at recruitment.

    A rank code ``R<n>`` has order ``scale.base + n``; g(x) = x below the
    knee, else 10 (x - knee) + knee. The jump is (g(current) - g(offered)) / 10,
    and 0 outside the agency channel.
    """

    def order(code):
        n = F.regexp_extract(code, r"^[Rr](\d+)$", 1)
        return F.when(n != "", n.try_cast("int") + F.lit(scale.base))

    def g(x):
        return F.when(x < scale.knee, x).otherwise(F.lit(10) * (x - F.lit(scale.knee)) + F.lit(scale.knee))

    jump = (g(order(F.col("rank_code"))) - g(order(F.col("offered_rank")))) / F.lit(10.0)
    return agents.select(
        "agent_id",
        "rank_code",
        "offered_rank",
        F.when(F.col("channel") == scale.agency_channel, jump).otherwise(F.lit(0.0)).alias("rank_jump"),
    )


def agent_profile(agents: DataFrame, as_of) -> DataFrame:
    """Per agent joined by ``as_of``: channel flags, status, age, tenure, lead time, contact and manager flags.

    Durations are in 30-day months; tenure runs to termination if the agent
    has left by ``as_of``, else to ``as_of``.
    """
    a = as_date(as_of)
    end = F.when(F.col("terminated_on").isNotNull() & (F.col("terminated_on") <= a), F.col("terminated_on")).otherwise(a)
    joined = agents.where(F.col("joined_on") <= a)
    return joined.select(
        "agent_id",
        flag(F.col("channel") == "Agency").alias("is_agency"),
        flag(F.col("channel") == "Bank").alias("is_bank"),
        "class_code",
        "location",
        flag((F.col("status") == "1") & ~(F.col("terminated_on").isNotNull() & (F.col("terminated_on") <= a))).alias(
            "is_active"
        ),
        (F.datediff(a, F.col("birth_date")) / F.lit(365.0)).alias("age_years"),
        F.floor(F.datediff(end, F.col("joined_on")) / F.lit(30)).cast("int").alias("tenure_months"),
        F.floor(F.datediff(F.col("joined_on"), F.col("applied_on")) / F.lit(30)).cast("int").alias("lead_months"),
        flag(F.col("email").isNotNull()).alias("has_email"),
        flag(F.col("mobile").isNotNull()).alias("has_mobile"),
        flag(F.col("manager_id").isNotNull()).alias("has_manager"),
        "award",
        "title",
    )


def _sales_coverages(current: DataFrame, coverages: DataFrame, as_of) -> DataFrame:
    """Distinct coverages effective by ``as_of`` with their policy's writer, owner, status and pay mode."""
    # Repeated coverage rows are exact copies, so filtering before de-duplicating is equivalent and
    # lets the date filter reach the scan.
    cov = distinct_coverages(coverages.where(F.col("effective_on") <= as_date(as_of)))
    pol = current.select(
        "policy_id", "writer_id", "owner_id", F.col("status").alias("policy_status"), "pay_mode", "issued_on", "ended_on"
    )
    return cov.join(pol, "policy_id").withColumn(
        "issued", not_in_codes(F.col("policy_status"), config.RFM_NOT_ISSUED)
    )


def agent_sales(current: DataFrame, coverages: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon (ltd, 3m, 12m): customers, coverages, APE and issued APE and counts.

    One scan, two aggregates: first per (writer, owner) with every measure per
    horizon, then per writer, where a customer counts in a horizon when it
    has a coverage there.
    """
    facts = _sales_coverages(current, coverages, as_of).withColumn(
        "_ape", annual_premium(F.col("premium"), F.col("pay_mode"))
    )
    flags = trailing_horizon_flags(F.col("effective_on"), as_of)
    issued = F.col("issued")
    measures = []
    for h, cond in flags.items():
        measures += [
            F.count(F.when(cond, 1)).alias(col_name("coverages", h)),
            F.sum(F.when(cond, F.col("_ape"))).alias(col_name("ape", h)),
            F.sum(F.when(cond & issued, F.col("_ape"))).alias(col_name("issued_ape", h)),
            F.count(F.when(cond & issued & (F.col("kind") == "B"), 1)).alias(col_name("issued_base", h)),
            F.count(F.when(cond & issued & (F.col("kind") == "R"), 1)).alias(col_name("issued_rider", h)),
        ]
    per_owner = facts.groupBy("writer_id", "owner_id").agg(*measures)
    totals = []
    for h in flags:
        totals += [
            F.count(F.when(F.col(col_name("coverages", h)) > 0, 1)).alias(col_name("customers", h)),
            F.sum(col_name("coverages", h)).alias(col_name("coverages", h)),
            F.sum(col_name("ape", h)).alias(col_name("ape", h)),
            F.sum(col_name("issued_ape", h)).alias(col_name("issued_ape", h)),
            F.sum(col_name("issued_base", h)).alias(col_name("issued_base", h)),
            F.sum(col_name("issued_rider", h)).alias(col_name("issued_rider", h)),
        ]
    wide = per_owner.groupBy("writer_id").agg(*totals)
    names = ["customers", "coverages", "ape", "issued_ape", "issued_base", "issued_rider"]
    out = stack_horizons(wide, ["writer_id"], SALES_HORIZONS, names)
    return out.where(F.col("coverages") > 0).select(
        "writer_id",
        "horizon",
        F.col("customers").cast("long"),
        F.col("coverages").cast("long"),
        F.col("ape").cast("decimal(38,6)"),
        F.col("issued_ape").cast("decimal(38,6)"),
        F.col("issued_base").cast("long"),
        F.col("issued_rider").cast("long"),
    )


def agent_need_breadth(current: DataFrame, coverages: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: mean number of distinct needs per customer on issued coverages."""
    facts = _sales_coverages(current, coverages, as_of).where(F.col("issued"))
    needs = plans.select("plan_id", "need")
    facts = facts.join(needs, "plan_id")
    # One row per (writer, owner, need): the latest sale decides the trailing windows.
    per_need = facts.groupBy("writer_id", "owner_id", "need").agg(F.max("effective_on").alias("_last"))
    flags = trailing_horizon_flags(F.col("_last"), as_of)
    per_owner = per_need.groupBy("writer_id", "owner_id").agg(
        *[F.count(F.when(c, 1)).alias(h) for h, c in flags.items()]
    )
    wide = per_owner.groupBy("writer_id").agg(
        *[
            agg
            for h in flags
            for agg in (
                F.count(F.when(F.col(h) > 0, 1)).alias(col_name("customers", h)),
                F.avg(F.when(F.col(h) > 0, F.col(h))).alias(col_name("need_breadth", h)),
            )
        ]
    )
    out = stack_horizons(wide, ["writer_id"], SALES_HORIZONS, ["customers", "need_breadth"])
    return out.where(F.col("customers") > 0).select(
        "writer_id", "horizon", F.col("customers").cast("long"), F.col("need_breadth").cast("double")
    )


def agent_activeness(current: DataFrame, as_of) -> DataFrame:
    """Per writing agent: share of the last 3 and 12 thirty-day periods with an issued sale."""
    a = as_date(as_of)
    sales = current.where(
        F.col("issued_on").isNotNull() & (F.col("issued_on") <= a) & not_in_codes(F.col("status"), config.RFM_NOT_ISSUED)
    ).select("writer_id", thirty_day_bucket(as_of, F.col("issued_on")).alias("_b"))
    per_bucket = sales.distinct()
    return per_bucket.groupBy("writer_id").agg(
        (F.count(F.when(F.col("_b") <= 2, 1)) / F.lit(3.0)).alias("activeness_3"),
        (F.count(F.when(F.col("_b") <= 11, 1)) / F.lit(12.0)).alias("activeness_12"),
    )


def policy_commissions(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Per (policy, agent): first-year commission and renewal commission (debits minus credits)."""
    # Repeated entries are exact copies: filtering first lets the predicates reach the scan.
    rows = entries.where(
        (F.col("entry_code") == "commission") & F.col("extract_type").isin("N", "X") & F.col("agent_id").isNotNull()
    ).dropDuplicates(["entry_id"])
    known = plans.select("plan_id", "version")
    rows = rows.join(known, ["plan_id", "version"], "left_semi")
    signed = F.when(F.col("side") == "D", F.col("amount")).when(F.col("side") == "C", -F.col("amount"))
    return rows.groupBy("policy_id", "agent_id").agg(
        F.sum(F.when(F.col("account") == "first_year", signed)).cast("decimal(28,2)").alias("fyc"),
        F.sum(F.when(F.col("account").isin("year2", "later"), signed)).cast("decimal(28,2)").alias("ryc"),
    )


def serviced_policies(current_as_of: DataFrame, as_of) -> DataFrame:
    """Issued policies effective by ``as_of`` (the relationship and book base)."""
    return current_as_of.where(F.col("issued_on").isNotNull() & (F.col("effective_on") <= as_date(as_of)))


def customer_relationship(current_as_of: DataFrame, as_of) -> DataFrame:
    """Per owner: join date, active / new / existing-buyer flags, last end date and relationship tenure."""
    a = as_date(as_of)
    pol = serviced_policies(current_as_of, as_of)
    agg = pol.groupBy("owner_id").agg(
        F.min("effective_on").alias("joined_on"),
        F.max(flag(in_force_at(F.col("status"), F.col("ended_on"), as_of))).alias("is_active"),
        F.max("effective_on").alias("_last_bought"),
        F.max(F.when(F.col("ended_on") <= a, F.col("ended_on"))).alias("last_ended"),
    )
    is_new = F.datediff(a, F.col("joined_on")) <= 365
    return agg.select(
        "owner_id",
        "joined_on",
        F.col("is_active").cast("int"),
        flag(is_new).alias("is_new"),
        flag(~is_new & (F.col("_last_bought") > F.date_sub(a, 365))).alias("bought_last_year"),
        "last_ended",
        F.when(F.col("is_active") == 1, F.datediff(a, F.col("joined_on")))
        .otherwise(F.datediff(F.col("last_ended"), F.col("joined_on")))
        .alias("tenure_days"),
    )


def _book(policies: DataFrame) -> DataFrame:
    return policies.where(F.col("servicer_id").isNotNull()).select("servicer_id", "owner_id").distinct()


def agent_book(current_as_of: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: customer counts by state and tenure statistics of the active ones."""
    rel = customer_relationship(current_as_of, as_of)
    pairs = _book(serviced_policies(current_as_of, as_of)).join(rel, "owner_id", "left")
    active = F.col("is_active") == 1
    agg = pairs.groupBy("servicer_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(F.col("is_new") == 1, 1)).alias("new"),
        F.min(F.when(active, F.col("tenure_days"))).alias("min_tenure"),
        F.max(F.when(active, F.col("tenure_days"))).alias("max_tenure"),
        F.avg(F.when(active, F.col("tenure_days"))).alias("mean_tenure"),
        F.sum("tenure_days").alias("total_tenure"),
    )
    return agg.select(
        "servicer_id",
        F.col("customers").cast("long"),
        F.col("active").cast("long"),
        (F.col("customers") - F.col("active")).cast("long").alias("terminated"),
        F.col("new").cast("long"),
        (F.col("customers") - F.col("new")).cast("long").alias("existing"),
        F.col("min_tenure").cast("int"),
        F.col("max_tenure").cast("int"),
        F.col("mean_tenure").cast("double"),
        F.col("total_tenure").cast("long"),
    )


def _count_windows(pairs: DataFrame, date_col: str, windows: dict, prefix: str) -> DataFrame:
    """Per servicer: owners whose ``date_col`` falls in each window (zeros kept)."""
    return pairs.groupBy("servicer_id").agg(
        *[
            F.count(F.when(cond, 1)).cast("long").alias(f"{prefix}_{name}")
            for name, cond in windows.items()
        ]
    )


def agent_lapsed_customers(current: DataFrame, coverages: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: distinct owners with a lapsed policy ended in the last 3 or 12 months, or ever."""
    a = as_date(as_of)
    pol = current.where((F.col("effective_on") <= a) & F.col("servicer_id").isNotNull())
    lapsed_ids = (
        coverages.where(F.col("status").isin(list(config.STATUS_LAPSED))).select("policy_id").distinct()
    )
    lapsed = pol.join(lapsed_ids, "policy_id", "left_semi").where(ended_by(F.col("ended_on"), as_of))
    last = lapsed.groupBy("servicer_id", "owner_id").agg(F.max("ended_on").alias("_last"))
    book = _book(pol).join(last, ["servicer_id", "owner_id"], "left")
    d = F.col("_last")
    return _count_windows(
        book,
        "_last",
        {"3m": d >= month_end_back(as_of, 3), "12m": d >= month_end_back(as_of, 12), "ever": d.isNotNull()},
        "lapsed",
    )


def agent_maturing_customers(current: DataFrame, coverages: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: distinct owners with a coverage expiring within 3, 6 or 12 months either side of ``as_of``."""
    a = as_date(as_of)
    pol = current.where((F.col("effective_on") <= a) & F.col("servicer_id").isNotNull()).select(
        "policy_id", "servicer_id", "owner_id"
    )
    cov = coverages.select("policy_id", "expiry_on")  # copies cannot change a maximum
    spans = {n: F.col("expiry_on").between(month_end_back(as_of, n), month_end_ahead(as_of, n)) for n in (3, 6, 12)}
    per_owner = (
        pol.join(cov, "policy_id", "left")
        .groupBy("servicer_id", "owner_id")
        .agg(*[F.max(flag(c)).alias(f"_m{n}") for n, c in spans.items()])
    )
    return per_owner.groupBy("servicer_id").agg(
        *[F.sum(f"_m{n}").cast("long").alias(f"maturing_{n}m") for n in spans]
    )


def agent_claiming_customers(current: DataFrame, claims: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: distinct owners with an approved claim received in the last 3, 6 or 12 months, or ever."""
    a = as_date(as_of)
    pol = current.where((F.col("effective_on") <= a) & F.col("servicer_id").isNotNull())
    last_claim = (
        claims.where((F.col("status") == "A") & F.col("received_on").isNotNull() & (F.col("received_on") < a))
        .groupBy(F.col("client_id").alias("owner_id"))
        .agg(F.max("received_on").alias("_last"))
    )
    book = _book(pol).join(last_claim, "owner_id", "left")
    d = F.col("_last")
    windows = {f"{n}m": d >= month_end_back(as_of, n) for n in (3, 6, 12)}
    windows["ever"] = d.isNotNull()
    return _count_windows(book, "_last", windows, "claiming")


def agent_new_customers(current_as_of: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: serviced customers who joined in the last 3, 6 and 12 months."""
    a = as_date(as_of)
    pol = serviced_policies(current_as_of, as_of)
    joined = pol.groupBy("owner_id").agg(F.min("effective_on").alias("_joined"))
    book = _book(pol).join(joined, "owner_id", "left")
    d = F.col("_joined")
    return _count_windows(book, "_joined", {f"{n}m": d.between(month_end_back(as_of, n), a) for n in (3, 6, 12)}, "new")


def agent_upsell(current: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: issued policies sold more than 10 days after the owner's first policy."""
    a = as_date(as_of)
    pol = current.where(
        F.col("issued_on").isNotNull() & (F.col("effective_on") <= a) & F.col("servicer_id").isNotNull()
    ).select("policy_id", "owner_id", "servicer_id", "effective_on")
    first = pol.groupBy("owner_id").agg(F.min("effective_on").alias("_first"))
    up = pol.join(first, "owner_id").withColumn("_up", F.col("effective_on") > F.date_add(F.col("_first"), 10))
    return up.groupBy("servicer_id").agg(
        F.count(F.when(F.col("_up"), 1)).cast("long").alias("upsell_ltd"),
        F.count(F.when(F.col("_up") & (F.col("effective_on") >= F.add_months(a, -3)), 1)).cast("long").alias("upsell_3m"),
        F.count(F.when(F.col("_up") & (F.col("effective_on") >= F.add_months(a, -12)), 1)).cast("long").alias("upsell_12m"),
    )


def _judged_policies(current: DataFrame, as_of) -> DataFrame:
    a = as_date(as_of)
    pol = current.where(F.col("issued_on").isNotNull() & (F.col("effective_on") <= a))
    judged = (
        F.when(ended_by(F.col("ended_on"), as_of), F.col("ended_on"))
        .when(F.col("status").isin("F", "H") & (F.col("expiry_on") <= a), F.col("expiry_on"))
        .otherwise(a)
    )
    live = (judged == a) & (
        F.col("status").isin(list(config.IN_FORCE)) | (F.col("ended_on").isNotNull() & (F.col("ended_on") > a))
    )
    return pol.withColumn("judged_on", judged).withColumn("_live", live)


def customer_state_timeline(current: DataFrame, as_of) -> DataFrame:
    """Per owner and decision date: Inforce, Lapsed or Unknown, each issued policy judged at its own end."""
    a = as_date(as_of)
    per_date = _judged_policies(current, as_of).groupBy("owner_id", "judged_on").agg(
        F.max(flag(F.col("_live"))).alias("_any_live"), F.count(F.lit(1)).alias("policies")
    )
    return per_date.select(
        "owner_id",
        "judged_on",
        F.when(F.col("_any_live") == 1, "Inforce").when(F.col("judged_on") < a, "Lapsed").otherwise("Unknown").alias("state"),
        F.col("policies").cast("long"),
    )


def winback_policies(current: DataFrame, as_of) -> DataFrame:
    """Policies that won back a lapsed customer, with gap and recency in months.

    A live policy is only ever judged at ``as_of``, so an Inforce state can
    only be the owner's last timeline date, and the state directly before it
    is the owner's latest date before ``as_of`` (always Lapsed). The pairs
    therefore come from one aggregate per owner instead of a window over each
    owner's timeline.
    """
    a = as_date(as_of)
    timeline = customer_state_timeline(current, as_of)
    pairs = (
        timeline.groupBy("owner_id")
        .agg(
            F.max(F.when(F.col("state") == "Inforce", F.col("judged_on"))).alias("_inforce_on"),
            F.max(F.when(F.col("judged_on") < a, F.col("judged_on"))).alias("_prev_on"),
            F.max(F.when(F.col("judged_on") < a, F.col("state"))).alias("_prev_state"),
        )
        .where(F.col("_inforce_on").isNotNull() & (F.col("_prev_state") == "Lapsed"))
        .select("owner_id", F.col("_prev_on").alias("lapsed_on"), "_inforce_on")
    )
    pol = current.where(F.col("issued_on").isNotNull()).select("owner_id", "policy_id", "effective_on", "servicer_id")
    wins = pol.join(pairs, "owner_id").where(
        (F.col("effective_on") > F.col("lapsed_on")) & (F.col("effective_on") <= F.col("_inforce_on"))
    )
    return wins.select(
        "owner_id",
        "policy_id",
        "lapsed_on",
        "effective_on",
        "servicer_id",
        whole_months(F.col("effective_on"), F.col("lapsed_on")).alias("gap_months"),
        flag(F.datediff(F.col("effective_on"), F.col("lapsed_on")) < 180).alias("within_180"),
        whole_months(a, F.col("effective_on")).alias("recency_months"),
    )


def agent_winback(winbacks: DataFrame) -> DataFrame:
    """Per servicing agent: win-back customers within 180 days, mean gap and recency, and the 180-day share."""
    w = winbacks.where(F.col("servicer_id").isNotNull())
    inside = F.col("within_180") == 1
    return w.groupBy("servicer_id").agg(
        F.countDistinct(F.when(inside, F.col("owner_id"))).cast("long").alias("winback_customers"),
        F.avg(F.when(inside, F.col("gap_months"))).cast("double").alias("mean_gap"),
        F.avg(F.when(inside, F.col("recency_months"))).cast("double").alias("mean_recency"),
        (F.count(F.when(inside, 1)) / F.count(F.lit(1))).cast("double").alias("share_180"),
    )


def coverage_commissions(facts: DataFrame, commissions: DataFrame) -> DataFrame:
    """First-year commission of the writing agent on each coverage that has any: policy_id, coverage_no, fyc.

    ``facts`` has one row per coverage with its policy's writer. Ledger entries
    name the insured, plan and version; where coverages of a policy share all
    three, the one with the lowest number gets the whole sum.
    """
    keys = ["policy_id", "insured_id", "plan_id", "version", "writer_id"]
    earned = (
        commissions.where(
            (F.col("entry_code") == "commission")
            & (F.col("account") == "first_year")
            & F.col("extract_type").isin("N", "X")
            & F.col("side").isin("D", "C")
        )
        .dropDuplicates(["entry_id"])
        .groupBy("policy_id", "insured_id", "plan_id", "version", F.col("agent_id").alias("writer_id"))
        .agg(F.sum(F.when(F.col("side") == "D", F.col("amount")).otherwise(-F.col("amount"))).alias("fyc"))
    )
    credited = facts.groupBy(*keys).agg(F.min("coverage_no").alias("coverage_no"))
    return credited.join(earned, keys).select("policy_id", "coverage_no", F.col("fyc").cast("decimal(38,2)").alias("fyc"))


def agent_first_year_commission(current: DataFrame, coverages: DataFrame, commissions: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: first-year commission in total, on base coverages and on riders."""
    facts = _sales_coverages(current, coverages, as_of)
    earned = facts.join(coverage_commissions(facts, commissions), ["policy_id", "coverage_no"])
    sums = []
    for h, cond in trailing_horizon_flags(F.col("effective_on"), as_of).items():
        part = lambda test: F.coalesce(F.sum(F.when(cond & test, F.col("fyc"))), F.lit(0)).cast("decimal(38,2)")
        base = F.coalesce(F.col("kind") == "B", F.lit(False))
        sums += [
            F.count(F.when(cond, 1)).alias(col_name("_n", h)),
            part(F.lit(True)).alias(col_name("fyc", h)),
            part(base).alias(col_name("fyc_base", h)),
            part(~base).alias(col_name("fyc_rider", h)),
        ]
    wide = earned.groupBy("writer_id").agg(*sums)
    out = stack_horizons(wide, ["writer_id"], SALES_HORIZONS, ["fyc", "fyc_base", "fyc_rider", "_n"])
    return out.where(F.col("_n") > 0).drop("_n")


def agent_sales_outcomes(current: DataFrame, coverages: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: coverages and APE not taken or rejected, and issued coverages per need."""
    facts = _sales_coverages(current, coverages, as_of)
    facts = facts.join(plans.select("plan_id", "need"), "plan_id", "left")
    ended, ape = ended_by(F.col("ended_on"), as_of), annual_premium(F.col("premium"), F.col("pay_mode"))
    outcomes = {
        "not_taken": in_codes(F.col("policy_status"), config.STATUS_NOT_TAKEN) & ended,
        "rejected": in_codes(F.col("policy_status"), config.STATUS_REJECTED) & ended,
    }
    sums = []
    for h, cond in trailing_horizon_flags(F.col("effective_on"), as_of).items():
        sums.append(F.count(F.when(cond, 1)).alias(col_name("_n", h)))
        for name, test in outcomes.items():
            sums.append(F.count(F.when(cond & test, 1)).alias(col_name(name, h)))
            sums.append(F.sum(F.when(cond & test, ape)).cast("decimal(38,6)").alias(col_name(f"{name}_ape", h)))
        for need in config.NEEDS:
            sums.append(F.count(F.when(cond & F.col("issued") & (F.col("need") == need), 1)).alias(col_name(need, h)))
    names = ["not_taken", "not_taken_ape", "rejected", "rejected_ape", *config.NEEDS]
    out = stack_horizons(facts.groupBy("writer_id").agg(*sums), ["writer_id"], SALES_HORIZONS, [*names, "_n"])
    return out.where(F.col("_n") > 0).drop("_n")


def coverage_sales_facts(
    current: DataFrame, coverages: DataFrame, roles: DataFrame, plans: DataFrame, commissions: DataFrame, as_of
) -> DataFrame:
    """Per coverage effective by ``as_of``: the sales facts behind the agent RFM sales blocks.

    APE, the writing agent's first-year commission on the coverage, base or
    rider, one flag per need, bought and issued in the last 3 and 12 months,
    expiry within six months either side, tenure and month of sale, and
    whether the owner still holds an active owner link.
    """
    a = as_date(as_of)
    facts = _sales_coverages(current, coverages, as_of)
    fyc = coverage_commissions(facts, commissions)
    need = plans.select("plan_id", "need")
    facts = facts.join(need, "plan_id", "left")
    facts = facts.join(fyc, ["policy_id", "coverage_no"], "left")
    owners = (
        roles.where((F.col("status") == "A") & (F.col("role") == "O"))
        .select("policy_id", F.col("client_id").alias("owner_id"))
        .distinct()
    )
    facts = facts.join(owners.withColumn("_owner_link", F.lit(1)), ["policy_id", "owner_id"], "left")
    e, i = F.col("effective_on"), F.col("issued_on")
    return facts.select(
        "policy_id",
        "coverage_no",
        "writer_id",
        "owner_id",
        "insured_id",
        "plan_id",
        "kind",
        "need",
        annual_premium(F.col("premium"), F.col("pay_mode")).alias("ape"),
        F.col("fyc").cast("decimal(28,2)").alias("fyc"),
        flag(F.col("issued")).alias("is_issued"),
        flag(F.col("kind") == "B").alias("is_base"),
        flag(F.col("kind") == "R").alias("is_rider"),
        *[flag(F.col("need") == n).alias(f"need_{n}") for n in config.NEEDS],
        flag(e.between(F.add_months(a, -3), a)).alias("bought_3m"),
        flag(e.between(F.add_months(a, -12), a)).alias("bought_12m"),
        flag(i.between(F.add_months(a, -3), a)).alias("issued_3m"),
        flag(i.between(F.add_months(a, -12), a)).alias("issued_12m"),
        flag(F.col("expiry_on").between(F.add_months(a, -6), F.add_months(a, 6))).alias("expiring_6m"),
        F.floor(F.datediff(a, e) / F.lit(30)).cast("int").alias("tenure_months"),
        F.date_format(e, "yyyy-MM").alias("sale_month"),
        F.coalesce(F.col("_owner_link"), F.lit(0)).alias("active_owner"),
    )


def _wide(df: DataFrame, key: str, horizon_col: str, measures, horizons) -> DataFrame:
    """One row per key with ``<measure>_<horizon>`` columns, from a (key, horizon) table."""
    return df.groupBy(key).agg(
        *[
            F.max(F.when(F.col(horizon_col) == h, F.col(m))).alias(f"{m}_{h}")
            for h in horizons
            for m in measures
        ]
    )


def agent_linked_owners(current: DataFrame, roles: DataFrame, as_of) -> DataFrame:
    """Per servicing agent: clients with an active owner link to a policy it services."""
    links = roles.where((F.col("status") == "A") & (F.col("role") == "O")).select("policy_id", "client_id")
    served = current.where(F.col("effective_on") <= as_date(as_of)).select("policy_id", "servicer_id")
    pairs = served.join(links, "policy_id").groupBy("servicer_id", "client_id").agg(F.lit(1).alias("one"))
    return pairs.groupBy("servicer_id").agg(F.count("one").alias("linked_owners"))


def agent_rfm(
    agents: DataFrame,
    current: DataFrame,
    coverages: DataFrame,
    roles: DataFrame,
    plans: DataFrame,
    claims: DataFrame,
    commissions: DataFrame,
    as_of,
) -> DataFrame:
    """Month-end agent RFM table: one row per agent joined by ``as_of``.

    The profile is joined with the sales blocks (as writer) and the service
    blocks (as servicer); agents without sales or a book keep NULLs there.
    ``current`` holds the policies as known at the end of the reporting day.
    Coverages are de-duplicated and written once, then shared by the sales,
    need, lapse and maturity blocks.
    """
    coverages = stage(distinct_coverages(coverages))
    profile = attach_features(
        agent_profile(agents, as_of),
        [agent_violations(agents), agent_rank_jump(agents).select("agent_id", "rank_jump")],
        "agent_id",
    )
    sales = _wide(
        agent_sales(current, coverages, as_of),
        "writer_id",
        "horizon",
        ["customers", "coverages", "ape", "issued_ape", "issued_base", "issued_rider"],
        SALES_HORIZONS,
    )
    breadth = _wide(
        agent_need_breadth(current, coverages, plans, as_of), "writer_id", "horizon", ["need_breadth"], SALES_HORIZONS
    )
    earned = _wide(
        agent_first_year_commission(current, coverages, commissions, as_of),
        "writer_id",
        "horizon",
        ["fyc", "fyc_base", "fyc_rider"],
        SALES_HORIZONS,
    )
    outcomes = agent_sales_outcomes(current, coverages, plans, as_of)
    counts = [name for name in outcomes.columns if name not in ("writer_id", "horizon")]
    outcomes = _wide(outcomes, "writer_id", "horizon", counts, SALES_HORIZONS)
    writer_blocks = [
        b.withColumnRenamed("writer_id", "agent_id")
        for b in (sales, breadth, earned, outcomes, agent_activeness(current, as_of))
    ]
    servicer_blocks = [
        b.withColumnRenamed("servicer_id", "agent_id")
        for b in (
            agent_book(current, as_of),
            agent_lapsed_customers(current, coverages, as_of),
            agent_maturing_customers(current, coverages, as_of),
            agent_claiming_customers(current, claims, as_of),
            agent_new_customers(current, as_of),
            agent_upsell(current, as_of),
            agent_winback(winback_policies(current, as_of)),
            agent_linked_owners(current, roles, as_of),
        )
    ]
    out = attach_features(profile, writer_blocks + servicer_blocks, "agent_id")
    return out.select(as_date(as_of).alias("image_date"), "*")


def serviced_policy_facts(current: DataFrame, commissions: DataFrame, as_of, family_plans=()) -> DataFrame:
    """Per policy with a servicing agent, effective by ``as_of``: the facts behind the service blocks.

    Whether either writer still services it, plan-family membership (plan ids
    supplied by the caller), issued in the last 3, 12 and 36 months, tenure in
    30-day months (to the end date when the policy has ended), point-in-time
    status flags, APE, and the servicing agent's first-year and renewal
    commission (``commissions`` as from ``policy_commissions``).
    """
    a = as_date(as_of)
    pol = current.where((F.col("effective_on") <= a) & F.col("servicer_id").isNotNull())
    flags = status_as_of(pol, as_of)
    comm = commissions.select(F.col("policy_id"), F.col("agent_id").alias("servicer_id"), "fyc", "ryc")
    rows = pol.join(flags, "policy_id").join(comm, ["policy_id", "servicer_id"], "left")
    end = F.when(ended_by(F.col("ended_on"), as_of), F.col("ended_on")).otherwise(a)
    issued = F.col("issued_on")
    return rows.select(
        "policy_id",
        "owner_id",
        "servicer_id",
        "writer_id",
        flag(
            (F.col("servicer_id") == F.col("writer_id")) | F.col("servicer_id").eqNullSafe(F.col("co_writer_id"))
        ).alias("serviced_by_writer"),
        flag(F.col("plan_id").isin(list(family_plans)) if family_plans else F.lit(False)).alias("plan_family"),
        *[flag(issued.between(F.add_months(a, -n), a)).alias(f"issued_{n}m") for n in (3, 12, 36)],
        F.floor(F.datediff(end, F.col("effective_on")) / F.lit(30)).cast("int").alias("tenure_months"),
        "in_force",
        "lapsed",
        "matured",
        "not_taken",
        "rejected",
        "claimed",
        "issued",
        "ape",
        F.col("fyc").alias("servicing_fyc"),
        F.col("ryc").alias("servicing_ryc"),
    )
