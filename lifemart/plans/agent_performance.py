"""Month-end agent scorecard and its KPI blocks.

KPIs belong to the writing agent. Horizons are calendar months by coverage
(or policy) start, with the ``as_of`` month numbered 0: rolling m1, m3, m6,
m9 and m12, plus year to date, the prior calendar year and the total.
All KPIs come from one shared fact table of credited coverages, and each
block is a single conditional aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date, month_index, whole_months, whole_years_by_months
from lifemart.functions.rules import (
    AMOUNT,
    adjusted_ape as adjusted_ape_rule,
    annual_premium,
    declared_relationship,
    flag,
    in_codes,
    inferred_relationship,
    not_in_codes,
    quality_ratio,
    single_premium_credit,
)
from lifemart.operators.horizons import (
    ALL_HORIZONS,
    ROLLING,
    calendar_horizon_flags,
    col_name,
    stack_horizons,
)
from lifemart.operators.joins import attach_features
from lifemart.operators.ranking import average_rank_desc, ordered_list, top_k_per_key
from lifemart.operators.staging import stage
from lifemart.sources.ingest import distinct_coverages
from lifemart.sources.snapshots import latest_scores, scores_of_month


def agent_workshops(agents: DataFrame) -> DataFrame:
    """Per active in-scope agent: number of completed workshops (non-null dates)."""
    scoped = agents.where(F.col("class_code").isin(list(config.ROSTER_CLASSES)) & F.col("terminated_on").isNull())
    done = F.filter(F.coalesce(F.col("workshop_dates"), F.array().cast("array<date>")), lambda d: d.isNotNull())
    return scoped.select("agent_id", F.size(done).cast("long").alias("workshops"))


def agent_roster(agents: DataFrame, as_of) -> DataFrame:
    """Active agency agents on ``as_of`` with tier (award, else title tier, else Unranked) and tenure."""
    a = as_date(as_of)
    active = agents.where(
        (F.col("channel") == "Agency")
        & F.col("class_code").isin(list(config.ROSTER_CLASSES))
        & (F.col("status") == "1")
        & (F.col("joined_on") <= a)
        & (F.col("terminated_on").isNull() | (F.col("terminated_on") > a))
    )
    title = F.try_element_at(F.create_map(*[F.lit(x) for kv in config.TITLE_TIERS.items() for x in kv]), F.col("title"))
    months = whole_months(a, F.col("joined_on"))
    return active.select(
        "agent_id",
        F.coalesce(F.col("award"), title, F.lit("Unranked")).alias("tier"),
        months.alias("tenure_months"),
        F.format_string("%dy %dm", F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12))).alias("tenure_text"),
    )


def _coverage_days(current: DataFrame, coverages: DataFrame) -> DataFrame:
    cov = distinct_coverages(coverages)
    pol = current.select(
        "policy_id",
        "owner_id",
        "writer_id",
        F.col("insured_id").alias("policy_insured_id"),
        F.col("status").alias("policy_status"),
        F.col("effective_on").alias("policy_effective_on"),
        "issued_on",
        "ended_on",
        "pay_mode",
    )
    joined = cov.join(pol, "policy_id")
    end = F.least(F.col("ended_on"), F.col("deleted_on"))
    return joined.withColumn("_days", F.datediff(end, F.col("policy_effective_on")))


def adjusted_ape_detail(current: DataFrame, coverages: DataFrame, plans: DataFrame) -> DataFrame:
    """Per distinct coverage of a current policy: APE and the credit after early termination, with policy keys."""
    rows = _coverage_days(current, coverages)
    single = plans.select("plan_id", F.col("single_premium").alias("_single"))
    rows = rows.join(single, "plan_id", "left")
    ape = annual_premium(F.col("premium"), F.col("pay_mode"))
    credit = F.when(F.col("_single"), single_premium_credit(F.col("_days"), F.col("premium"))).otherwise(
        adjusted_ape_rule(F.col("_days"), F.col("pay_mode"), F.col("premium"), ape)
    )
    return rows.withColumn("ape", ape).withColumn("credit", credit.cast(AMOUNT))


def adjusted_ape(current: DataFrame, coverages: DataFrame, plans: DataFrame) -> DataFrame:
    """Per coverage: APE credited to the writer after early termination (single premium: 10 percent)."""
    return adjusted_ape_detail(current, coverages, plans).select("policy_id", "coverage_no", "ape", "credit")


def policy_relationship_detail(current: DataFrame, coverages: DataFrame, holders: DataFrame) -> DataFrame:
    """Per coverage: declared relationship label and the one inferred from ages and sexes."""
    cov = distinct_coverages(coverages).select("policy_id", "coverage_no", "insured_id", "relationship")
    pol = current.select("policy_id", "owner_id", "effective_on")
    sentinel = as_date(config.SENTINEL_DATE)
    people = holders.select(
        "client_id", F.when(F.col("birth_date") != sentinel, F.col("birth_date")).alias("_birth"), "sex"
    )
    own = people.select(F.col("client_id").alias("owner_id"), F.col("_birth").alias("_ob"), F.col("sex").alias("_os"))
    ins = people.select(F.col("client_id").alias("insured_id"), F.col("_birth").alias("_ib"), F.col("sex").alias("_is"))
    rows = cov.join(pol, "policy_id").join(own, "owner_id", "left").join(ins, "insured_id", "left")
    eff = F.col("effective_on")
    gap = whole_years_by_months(eff, F.col("_ob")) - whole_years_by_months(eff, F.col("_ib"))
    return rows.select(
        "policy_id",
        "coverage_no",
        declared_relationship(F.col("relationship")).alias("declared"),
        inferred_relationship(
            F.col("insured_id") == F.col("owner_id"), gap, F.col("_os"), F.col("_is")
        ).alias("inferred"),
    )


def repeat_sales(current: DataFrame) -> DataFrame:
    """Flag each owner's first issued policy; every later issued policy is a repeat sale."""
    issued = current.where(not_in_codes(F.col("status"), config.PERF_NOT_ISSUED) & F.col("issued_on").isNotNull())
    issued = issued.select("policy_id", "owner_id", "effective_on")
    first = issued.groupBy("owner_id").agg(
        F.min(F.struct("effective_on", "policy_id")).getField("policy_id").alias("_first")
    )
    return issued.join(first, "owner_id").select(
        "policy_id",
        "owner_id",
        flag(F.col("policy_id") == F.col("_first")).alias("is_first"),
        flag(F.col("policy_id") != F.col("_first")).alias("is_repeat"),
    )


def margin_history_lookup(history: DataFrame) -> DataFrame:
    """Dated margins grouped by (plan, month index) of the coverages they may apply to.

    A rate applies while floor(months_between(start, valid_from)) is 0, 1 or
    2, which needs the coverage's month to be 0 to 3 months after the rate's;
    each rate is listed under those four months, so the lookup is an equi-join
    on a fixed-size reference table followed by an exact test per candidate.
    """
    rows = history.select(
        "plan_id",
        F.explode(F.sequence(F.lit(0), F.lit(3))).alias("_k"),
        F.struct("valid_from", "margin_agency", "need").alias("_rate"),
        month_index(F.col("valid_from")).alias("_m"),
    )
    return rows.groupBy("plan_id", (F.col("_m") + F.col("_k")).alias("_month")).agg(
        F.collect_list("_rate").alias("_rates")
    )


def sales_nbv_detail(current, coverages, plans, history) -> DataFrame:
    """Per coverage: the margin and need in force at sale (dated history, else plan default) and NBV on the credit."""
    rows = adjusted_ape_detail(current, coverages, plans)
    lookup = margin_history_lookup(history)
    rows = rows.withColumn("_month", month_index(F.col("effective_on"))).join(lookup, ["plan_id", "_month"], "left")
    eff = F.col("effective_on")
    applicable = F.filter(
        F.col("_rates"),
        lambda r: F.floor(F.months_between(eff, r["valid_from"], False)).between(0, 2),
    )
    rows = rows.withColumn("_rate", F.array_max(applicable))
    defaults = plans.select("plan_id", F.col("margin_agency").alias("_pm"), F.col("need").alias("_pn"))
    rows = rows.join(defaults, "plan_id", "left")
    margin = F.coalesce(F.col("_rate.margin_agency"), F.col("_pm"))
    return rows.withColumn("margin", margin.cast("decimal(6,4)")).withColumn(
        "need", F.coalesce(F.col("_rate.need"), F.col("_pn"))
    ).withColumn("nbv", (F.col("credit") * F.col("margin")).cast(AMOUNT))


def sales_nbv(current, coverages, plans, history) -> DataFrame:
    """Per coverage: margin from the dated history in force at sale, else the plan default, and NBV."""
    return sales_nbv_detail(current, coverages, plans, history).select(
        "policy_id", "coverage_no", "margin", "need", "nbv"
    )


def _roster_ids(roster: DataFrame, name: str = "writer_id") -> DataFrame:
    return roster.select(F.col("agent_id").alias(name))


def _of_roster(per_writer: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows of roster writers only.

    Joined after the facts are summed up per writer: before that, the join
    would bring all rows of an agent with very many sales into one task.
    """
    return per_writer.join(_roster_ids(roster), "writer_id")


def performance_facts(current, coverages, plans, history, as_of) -> DataFrame:
    """Issued coverages effective by ``as_of``, with credit, NBV, need and keys."""
    return sales_nbv_detail(current, coverages, plans, history).where(
        not_in_codes(F.col("policy_status"), config.PERF_NOT_ISSUED) & (F.col("effective_on") <= as_date(as_of))
    )


def _stack_nonempty(wide: DataFrame, horizons, measures, count_measure: str) -> DataFrame:
    out = stack_horizons(wide, ["writer_id"], horizons, measures + [count_measure])
    return out.where(F.col(count_measure) > 0).drop(count_measure)


def value_wide(facts: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writer, one row: issued APE, NBV and coverage count for every horizon (``<measure>__<horizon>``)."""
    flags = calendar_horizon_flags(F.col("effective_on"), as_of)
    aggs = []
    for h, c in flags.items():
        aggs += [
            F.sum(F.when(c, F.col("credit"))).cast(AMOUNT).alias(col_name("issued_ape", h)),
            F.sum(F.when(c, F.col("nbv"))).cast(AMOUNT).alias(col_name("nbv", h)),
            F.count(F.when(c, 1)).alias(col_name("_n", h)),
        ]
    return _of_roster(facts.groupBy("writer_id").agg(*aggs), roster)


def agent_value_kpis(facts: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: issued APE credited and NBV."""
    return _stack_nonempty(value_wide(facts, roster, as_of), ALL_HORIZONS, ["issued_ape", "nbv"], "_n")


VOLUME = ("owners", "insureds", "policies")


def volume_wide(facts: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writer, one row: distinct owners, insureds and policies issued for every horizon.

    The three distinct counts share one pass: each coverage is tagged as
    (kind, id) pairs, collapsed to one row per (agent, kind, id) with a flag
    per horizon, then summed per agent.
    """
    flags = calendar_horizon_flags(F.col("effective_on"), as_of)
    tagged = facts.select(
        "writer_id",
        "effective_on",
        F.explode(
            F.array(
                F.struct(F.lit("owners").alias("k"), F.col("owner_id").alias("id")),
                F.struct(F.lit("insureds").alias("k"), F.col("insured_id").alias("id")),
                F.struct(F.lit("policies").alias("k"), F.col("policy_id").alias("id")),
            )
        ).alias("_t"),
    )
    per_id = tagged.groupBy("writer_id", F.col("_t.k").alias("k"), F.col("_t.id").alias("id")).agg(
        *[F.max(flag(c)).alias(h) for h, c in flags.items()]
    )
    per_writer = per_id.where(F.col("id").isNotNull()).groupBy("writer_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("k") == m, F.col(h))), F.lit(0)).cast("long").alias(col_name(m, h))
            for h in flags
            for m in VOLUME
        ]
    )
    return _of_roster(per_writer, roster)


def agent_volume_kpis(facts: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: distinct owners, insureds and policies issued."""
    out = stack_horizons(volume_wide(facts, roster, as_of), ["writer_id"], ALL_HORIZONS, list(VOLUME))
    return out.where(F.col("policies") > 0)


QUALITY = ("issued", "not_taken", "rejected", "lapsed")


def quality_wide(current, roster, as_of) -> DataFrame:
    """Per roster writer with policies: issued, not-taken, rejected, lapsed and all policy counts per rolling horizon."""
    pol = current.where(F.col("effective_on") <= as_date(as_of))
    flags = {h: c for h, c in calendar_horizon_flags(F.col("effective_on"), as_of).items() if h in ROLLING}
    s = F.col("status")
    kinds = {
        "issued": not_in_codes(s, config.PERF_NOT_ISSUED),
        "not_taken": s.isin("A", "N"),
        "rejected": s == "R",
        "lapsed": s == "B",
        "_n": F.lit(True),
    }
    per_writer = pol.groupBy("writer_id").agg(
        *[F.count(F.when(c & k, 1)).alias(col_name(name, h)) for h, c in flags.items() for name, k in kinds.items()]
    )
    return _of_roster(per_writer, roster)


def _with_ratios(wide: DataFrame) -> DataFrame:
    """Adds ``q_<kind>__<horizon>`` = 1 - kind / issued (1 when nothing was issued) to a quality-wide row."""
    ratios = [
        quality_ratio(F.coalesce(F.col(col_name(k, h)), F.lit(0)), F.coalesce(F.col(col_name("issued", h)), F.lit(0)))
        .alias(col_name(f"q_{k}", h))
        for h in ROLLING
        for k in ("not_taken", "rejected", "lapsed")
    ]
    return wide.select("*", *ratios)


def agent_quality_ratios(current: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per roster agent and rolling horizon: bad-outcome counts and one minus each over issued policies."""
    spine = _roster_ids(roster).join(quality_wide(current, roster, as_of), "writer_id", "left")
    measures = list(QUALITY) + ["q_not_taken", "q_rejected", "q_lapsed"]
    out = stack_horizons(_with_ratios(spine), ["writer_id"], ROLLING, measures)
    return out.select(
        "writer_id",
        "horizon",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in QUALITY],
        "q_not_taken",
        "q_rejected",
        "q_lapsed",
    )


def agent_attrition_kpis(current: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent and rolling horizon with any such policy: distinct not-taken, rejected and lapsed policies."""
    kinds = ["not_taken", "rejected", "lapsed"]
    out = stack_horizons(quality_wide(current, roster, as_of), ["writer_id"], ROLLING, kinds)
    out = out.select("writer_id", "horizon", *[F.col(kind).cast("long") for kind in kinds])
    return out.where(F.col("not_taken") + F.col("rejected") + F.col("lapsed") > 0)


TICKET_HORIZONS = ROLLING + ("prior_year",)


def ticket_wide(value: DataFrame, volume: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster agent, one row: issued APE per policy and per owner for each ticket horizon (1 when the count is 0)."""
    joined = _roster_ids(roster).join(value, "writer_id", "left").join(volume, "writer_id", "left")
    cols = []
    for h in TICKET_HORIZONS:
        ape = F.coalesce(F.col(col_name("issued_ape", h)).cast("double"), F.lit(0.0))
        for out, count in (("per_policy", "policies"), ("per_owner", "owners")):
            c = F.coalesce(F.col(col_name(count, h)), F.lit(0))
            cols.append(F.when(c > 0, ape / c).otherwise(F.lit(1.0)).alias(col_name(out, h)))
    return joined.select("writer_id", *cols)


def agent_ticket_size(value_w: DataFrame, volume_w: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster agent and horizon: issued APE per policy and per owner (1 when the count is 0)."""
    wide = ticket_wide(value_w, volume_w, roster)
    return stack_horizons(wide, ["writer_id"], TICKET_HORIZONS, ["per_policy", "per_owner"])


def diversity_wide(facts: DataFrame, relationships: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writer, one row: distinct needs (all horizons) and inferred relationships (rolling horizons)."""
    flags = calendar_horizon_flags(F.col("effective_on"), as_of)
    rows = facts.join(relationships.select("policy_id", "coverage_no", "inferred"), ["policy_id", "coverage_no"], "left")
    tagged = rows.select(
        "writer_id",
        "effective_on",
        F.explode(
            F.array(
                F.struct(F.lit("needs").alias("k"), F.col("need").alias("v")),
                F.struct(F.lit("relationships").alias("k"), F.col("inferred").alias("v")),
                F.struct(F.lit("_n").alias("k"), F.lit("any").alias("v")),
            )
        ).alias("_t"),
    )
    per_val = tagged.groupBy("writer_id", F.col("_t.k").alias("k"), F.col("_t.v").alias("v")).agg(
        *[F.max(flag(c)).alias(h) for h, c in flags.items()]
    )
    per_val = per_val.where(F.col("v").isNotNull())
    cols = []
    for h in flags:
        cols.append(F.coalesce(F.sum(F.when(F.col("k") == "needs", F.col(h))), F.lit(0)).cast("long").alias(col_name("needs", h)))
        rel = F.coalesce(F.sum(F.when(F.col("k") == "relationships", F.col(h))), F.lit(0)).cast("long")
        cols.append((rel if h in ROLLING else F.lit(None).cast("long")).alias(col_name("relationships", h)))
        cols.append(F.sum(F.when(F.col("k") == "_n", F.col(h))).alias(col_name("_n", h)))
    return _of_roster(per_val.groupBy("writer_id").agg(*cols), roster)


def agent_diversity_kpis(facts: DataFrame, relationships: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: distinct needs sold, and distinct inferred relationships (rolling only)."""
    wide = diversity_wide(facts, relationships, roster, as_of)
    return _stack_nonempty(wide, ALL_HORIZONS, ["needs", "relationships"], "_n")


RIDER_REPEAT = ("rider_ape", "repeat_ape", "repeat_nbv")


def rider_repeat_wide(facts: DataFrame, repeats: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writer, one row: rider APE, repeat-sale APE and repeat-sale NBV for every horizon (0 when missing)."""
    rows = facts.join(repeats.where(F.col("is_repeat") == 1).select("policy_id", F.lit(True).alias("_rep")), "policy_id", "left")
    flags = calendar_horizon_flags(F.col("effective_on"), as_of)
    rider = F.col("kind") == "R"
    rep = F.coalesce(F.col("_rep"), F.lit(False))
    zero = F.lit(0).cast(AMOUNT)
    aggs = []
    for h, c in flags.items():
        aggs += [
            F.coalesce(F.sum(F.when(c & rider, F.col("credit"))).cast(AMOUNT), zero).alias(col_name("rider_ape", h)),
            F.coalesce(F.sum(F.when(c & rep, F.col("credit"))).cast(AMOUNT), zero).alias(col_name("repeat_ape", h)),
            F.coalesce(F.sum(F.when(c & rep, F.col("nbv"))).cast(AMOUNT), zero).alias(col_name("repeat_nbv", h)),
            F.count(F.when(c, 1)).alias(col_name("_n", h)),
        ]
    return _of_roster(rows.groupBy("writer_id").agg(*aggs), roster)


def agent_rider_repeat_kpis(facts: DataFrame, repeats: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent and horizon: rider APE, repeat-sale APE and repeat-sale NBV credited (0 when missing)."""
    return _stack_nonempty(rider_repeat_wide(facts, repeats, roster, as_of), ALL_HORIZONS, list(RIDER_REPEAT), "_n")


def agent_persistency(current: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per roster agent: share of issued policies not lapsed within 14, 20 and 26 months of issue."""
    a = as_date(as_of)
    pol = current.where(
        F.col("issued_on").isNotNull()
        & not_in_codes(F.col("status"), config.PERF_NOT_ISSUED)
        & (F.col("effective_on") <= a)
    )
    lapsed = (F.col("status") == "B") & (F.col("ended_on") <= a)
    months = F.months_between(F.col("ended_on"), F.col("issued_on"), False)
    # One row per policy in the current table, so plain counts are distinct counts.
    aggs = [F.count(F.lit(1)).alias("issued")]
    aggs += [F.count(F.when(lapsed & (months < n), 1)).alias(f"_l{n}") for n in (14, 20, 26)]
    agg = _of_roster(pol.groupBy("writer_id").agg(*aggs), roster)
    return agg.select(
        "writer_id",
        F.col("issued").cast("long"),
        *[(F.lit(1.0) - F.col(f"_l{n}") / F.col("issued")).alias(f"persistency_{n}") for n in (14, 20, 26)],
    )


def _last_12_months(d, as_of):
    k = month_index(as_date(as_of)) - month_index(d)
    return k.between(0, 11)


def monthly_sales_vs_peers(facts: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Issued APE per agent and calendar month over the last 12 months, with the mean over agents who sold."""
    rows = facts.where(_last_12_months(F.col("effective_on"), as_of))
    per = rows.groupBy("writer_id", F.trunc("effective_on", "month").alias("month")).agg(
        F.sum("credit").cast(AMOUNT).alias("issued_ape")
    )
    per = _of_roster(per, roster)
    # At most 12 months: the peer table is tiny.
    peers = per.groupBy("month").agg(F.avg(F.col("issued_ape").cast("double")).alias("peer_mean"))
    return per.join(F.broadcast(peers), "month").select("writer_id", "month", "issued_ape", "peer_mean")


def product_mix_vs_peers(facts: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Twelve-month issued APE per agent and need, with the total over all agents for that need."""
    rows = facts.where(_last_12_months(F.col("effective_on"), as_of))
    per = _of_roster(rows.groupBy("writer_id", "need").agg(F.sum("credit").cast(AMOUNT).alias("issued_ape")), roster)
    totals = per.groupBy(F.col("need").alias("_need")).agg(F.sum("issued_ape").cast(AMOUNT).alias("all_agents_ape"))
    return per.join(F.broadcast(totals), per["need"].eqNullSafe(totals["_need"])).select(
        "writer_id", "need", "issued_ape", "all_agents_ape"
    )


def agent_claim_kpis(claims: DataFrame, current: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent: claims received over three years on its policies, approvals and pending claims."""
    a = as_date(as_of)
    recent = claims.where(F.col("received_on").between(F.date_add(F.add_months(a, -36), 1), a))
    rows = recent.join(current.select("policy_id", "writer_id"), "policy_id")
    approved = F.col("status") == "A"
    agg = rows.groupBy("writer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claimed_amount").cast("decimal(28,2)").alias("claimed"),
        F.count(F.when(approved, 1)).alias("approved"),
        F.sum(F.when(approved, F.col("approved_amount"))).cast("decimal(28,2)").alias("approved_amount"),
        F.count(F.when((F.col("status") == "I") & (F.col("received_on") > F.add_months(a, -12)), 1)).alias("pending_1y"),
    )
    agg = _of_roster(agg, roster)
    return agg.select(
        "writer_id",
        F.col("claims").cast("long"),
        "claimed",
        F.col("approved").cast("long"),
        "approved_amount",
        (F.col("approved") / F.col("claims")).cast("double").alias("approval_rate"),
        F.col("pending_1y").cast("long"),
    )


def lapse_watchlist(scores: DataFrame, current: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Per writing agent: its three in-force policies most likely to lapse (score at least 0.05), as a list."""
    lapse = latest_scores(scores.where(F.col("model") == "lapse"), as_of).select(
        F.col("entity_id").alias("policy_id"), "score"
    )
    pol = current.where(in_codes(F.col("status"), config.IN_FORCE)).select("policy_id", "writer_id")
    pol = pol.join(_roster_ids(roster), "writer_id", "left_semi")
    rows = pol.join(lapse, "policy_id").where(F.col("score") >= F.lit(0.05))
    top = top_k_per_key(rows, "writer_id", [F.col("score").desc(), F.col("policy_id").asc()], 3, "_rn")
    return top.groupBy("writer_id").agg(
        ordered_list(F.col("_rn"), F.col("policy_id")).alias("policies"),
        F.max("score").alias("top_score"),
    )


RECOMMENDED = (
    ("health_base", "product_health_base"),
    ("investment", "product_investment"),
    ("health_rider", "product_health_rider"),
    ("riders", "product_riders"),
)


def product_recommendations(scores: DataFrame, as_of) -> DataFrame:
    """Per client: the best of four product scores, and which products to suggest."""
    rows = scores_of_month(scores, as_of, "client", [m for _, m in RECOMMENDED])
    wide = rows.groupBy(F.col("entity_id").alias("client_id")).agg(
        *[F.coalesce(F.max(F.when(F.col("model") == m, F.col("score"))), F.lit(0)).alias(n) for n, m in RECOMMENDED]
    )
    names = [n for n, _ in RECOMMENDED]
    top = F.greatest(*[F.col(n) for n in names])
    best = None
    for n in names:
        best = F.when(F.col(n) == top, n) if best is None else best.when(F.col(n) == top, n)
    wide = wide.withColumn("best", best)
    return wide.select(
        "client_id",
        "best",
        flag(F.col("health_base") > 0.1).alias("mark_health_base"),
        flag(F.col("best") == "investment").alias("mark_investment"),
        flag(F.col("health_rider") > 0.1).alias("mark_health_rider"),
        flag(F.col("riders") > 0.1).alias("mark_riders"),
    )


def owner_agent(current: DataFrame) -> DataFrame:
    """Each owner's agent: the writer of the owner's latest issued policy (latest start, then highest policy id)."""
    issued = current.where(F.col("issued_on").isNotNull())
    latest = issued.groupBy("owner_id").agg(F.max(F.struct("effective_on", "policy_id", "writer_id")).alias("_l"))
    return latest.select("owner_id", F.col("_l.writer_id").alias("agent_id"))


def cross_sell_leads(scores: DataFrame, current: DataFrame, recommendations: DataFrame, as_of) -> DataFrame:
    """Per agent: its top owners by purchase propensity who have a product recommendation, at most three."""
    prop = latest_scores(scores.where((F.col("model") == "propensity") & (F.col("entity_kind") == "client")), as_of)
    prop = prop.select(F.col("entity_id").alias("owner_id"), F.col("score").alias("_p"))
    rows = owner_agent(current).join(prop, "owner_id")
    top10 = top_k_per_key(rows, "agent_id", [F.col("_p").desc_nulls_last(), F.col("owner_id").asc()], 10, "_r10")
    kept = top10.join(recommendations.select(F.col("client_id").alias("owner_id")), "owner_id", "left_semi")
    top3 = top_k_per_key(kept, "agent_id", [F.col("_r10").asc()], 3, "_r3")
    return top3.groupBy("agent_id").agg(ordered_list(F.col("_r3"), F.col("owner_id")).alias("owners"))


def agent_tier_progress(roster: DataFrame, value_w: DataFrame) -> DataFrame:
    """Per roster agent: rank by last month's APE, next tier on the award ladder, its target and the gap to it.

    ``value_w`` is the one-row-per-writer value table (``issued_ape__m1``,
    ``issued_ape__ytd``).
    """
    ladder = [t for t, _ in config.TIER_LADDER]
    nxt = {"Unranked": ladder[0]}
    nxt.update({t: ladder[min(i + 1, len(ladder) - 1)] for i, t in enumerate(ladder)})
    targets = dict(config.TIER_LADDER)
    next_tier = F.try_element_at(F.create_map(*[F.lit(x) for kv in nxt.items() for x in kv]), F.col("tier"))
    target = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in targets.items() for x in kv]), next_tier
    ).cast("decimal(18,2)")
    kpi = value_w.select(
        F.col("writer_id").alias("agent_id"),
        F.col(col_name("issued_ape", "m1")).alias("_m1"),
        F.col(col_name("issued_ape", "ytd")).alias("_ytd"),
    )
    base = roster.select("agent_id", "tier").join(kpi, "agent_id", "left").withColumn(
        "_m1", F.coalesce(F.col("_m1"), F.lit(0).cast(AMOUNT))
    )
    ranked = average_rank_desc(base, "_m1", "rank")
    gap = F.greatest(F.col("target") - F.coalesce(F.col("_ytd"), F.lit(0).cast(AMOUNT)), F.lit(0).cast(AMOUNT))
    return ranked.withColumn("next_tier", next_tier).withColumn("target", target).select(
        "agent_id", "rank", "next_tier", "target", gap.cast(AMOUNT).alias("gap")
    )


def _flatten(wide: DataFrame, key: str, measures, horizons) -> DataFrame:
    """Keep ``<measure>__<horizon>`` columns of a one-row-per-key table, renamed ``<measure>_<horizon>``."""
    return wide.select(
        F.col(key).alias("agent_id"), *[F.col(col_name(m, h)).alias(f"{m}_{h}") for h in horizons for m in measures]
    )


def agent_performance(
    agents: DataFrame,
    current: DataFrame,
    coverages: DataFrame,
    plans: DataFrame,
    history: DataFrame,
    claims: DataFrame,
    scores: DataFrame,
    holders: DataFrame,
    as_of,
) -> DataFrame:
    """Month-end agent scorecard: one row per roster agent with KPIs, persistency, claims, lists and tier gap.

    Each KPI block is one aggregate per writer kept in its wide form, so the
    scorecard is a chain of one-to-one joins on the agent. Agents without
    issued sales keep NULL KPIs.
    """
    roster = agent_roster(agents, as_of)
    facts = stage(performance_facts(current, coverages, plans, history, as_of))
    # Each is one row per agent and read more than once.
    value = stage(value_wide(facts, roster, as_of))
    volume = stage(volume_wide(facts, roster, as_of))
    rels = policy_relationship_detail(current, coverages, holders)
    quality = _with_ratios(quality_wide(current, roster, as_of))
    diversity = diversity_wide(facts, rels, roster, as_of)
    repeats = rider_repeat_wide(facts, repeat_sales(current), roster, as_of)
    blocks = [
        _flatten(value, "writer_id", ["issued_ape", "nbv"], ALL_HORIZONS),
        _flatten(volume, "writer_id", list(VOLUME), ALL_HORIZONS),
        _flatten(quality, "writer_id", ["q_not_taken", "q_rejected", "q_lapsed"], ROLLING),
        _flatten(ticket_wide(value, volume, roster), "writer_id", ["per_policy", "per_owner"], TICKET_HORIZONS),
        _flatten(diversity, "writer_id", ["needs"], ALL_HORIZONS),
        _flatten(diversity, "writer_id", ["relationships"], ROLLING),
        _flatten(repeats, "writer_id", list(RIDER_REPEAT), ALL_HORIZONS),
        agent_persistency(current, roster, as_of).withColumnRenamed("writer_id", "agent_id"),
        agent_claim_kpis(claims, current, roster, as_of).withColumnRenamed("writer_id", "agent_id"),
        lapse_watchlist(scores, current, roster, as_of)
        .withColumnRenamed("writer_id", "agent_id")
        .withColumnRenamed("policies", "watch_policies"),
    ]
    recs = product_recommendations(scores, as_of)
    blocks.append(cross_sell_leads(scores, current, recs, as_of).withColumnRenamed("owners", "lead_owners"))
    blocks.append(agent_tier_progress(roster, value))
    blocks.append(agent_workshops(agents))
    out = attach_features(roster, blocks, "agent_id")
    return out.select(as_date(as_of).alias("image_date"), "*")
