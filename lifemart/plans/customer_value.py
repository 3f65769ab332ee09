"""Month-end customer value table and its blocks.

Amounts are converted to the reporting currency with a fixed rate; years are
days / 365.25. Margin lookups use the two fixed reference tables (plans and
margin history), which are broadcast; everything that grows with the
business is joined by key and aggregated before it meets the owner spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date, quarter_label, whole_years_365
from lifemart.functions.numbers import exact_sum
from lifemart.functions.rules import flag, in_codes
from lifemart.functions.text import fold_code, fold_name, trim_space
from lifemart.operators.joins import attach_in_steps, join_roles
from lifemart.operators.ranking import best_row_per_key, exact_ntile, top_k_per_key
from lifemart.operators.staging import stage
from lifemart.plans.contacts import campaign_response
from lifemart.plans.customer_profile import dependant_count
from lifemart.plans.images import customer_segment_flags
from lifemart.sources.ingest import distinct_coverages, distinct_payments
from lifemart.sources.schemas import MARGIN_COLUMNS
from lifemart.sources.snapshots import latest_scores

FX = config.FX_RATE
# Policy type codes, and the ones that give protection cover (term, endowment, whole life).
POLICY_TYPES = ("T0", "T1", "T2", "T3", "T4", "T5")
PROTECTION_TYPES = ("T0", "T1", "T3")


def in_force_policies(current: DataFrame, as_of, codes=config.IN_FORCE) -> DataFrame:
    """Current policies in force (by status) and effective by ``as_of``."""
    return current.where(in_codes(F.col("status"), codes) & (F.col("effective_on") <= as_date(as_of)))


def agent_tier_flags(agents: DataFrame) -> DataFrame:
    """Per agent: award level and title flags (0/1)."""
    award = fold_code(F.col("award"))
    return agents.select(
        "agent_id",
        flag(award == "MDRT").alias("is_mdrt"),
        flag(award == "COT").alias("is_cot"),
        flag(award == "TOT").alias("is_tot"),
        flag(F.col("award").isNotNull()).alias("any_award"),
        flag(F.col("title") == "S").alias("is_silver"),
        flag(F.col("title") == "G").alias("is_gold"),
        flag(F.col("title") == "P").alias("is_platinum"),
    )


def premium_schedule(current: DataFrame, as_of) -> DataFrame:
    """Per policy: premium years paid and left, years in force and the two previous due dates."""
    a = as_date(as_of)
    pol = current.where(F.col("effective_on") <= a)
    yif = whole_years_365(a, F.col("effective_on"))
    paid = F.least(yif, F.col("term_years"))
    mode = F.col("pay_mode")
    regular = mode.isin(1, 3, 6, 12) & F.col("paid_to").isNotNull()
    return pol.select(
        "policy_id",
        yif.alias("years_in_force"),
        paid.alias("years_paid"),
        (F.col("term_years") - paid).alias("years_left"),
        F.when(regular, F.add_months(F.col("paid_to"), -mode)).alias("due_prev_1"),
        F.when(regular, F.add_months(F.col("paid_to"), -2 * mode)).alias("due_prev_2"),
    )


def margin_column(location: Column, channel: Column, rules: config.ChannelMargins = config.ChannelMargins()) -> Column:
    """Name of the plan margin column that applies to a sale.

    Without an agent location the policy channel decides; with one, the
    wildcard channel is agency business and partner locations have their own
    margins. Everything else takes the 'other' margin.
    """
    no_loc = None
    for code, col in rules.no_location.items():
        no_loc = (F.when(channel == code, col) if no_loc is None else no_loc.when(channel == code, col))
    no_loc = no_loc.when(channel == rules.fixed_channel, "fixed").otherwise("margin_other")
    with_loc = F.when(channel == "*", "margin_agency")
    for prefix, col in rules.partner_prefixes:
        with_loc = with_loc.when(location.startswith(prefix), col)
    with_loc = with_loc.otherwise("margin_other")
    return F.when(location.isNull(), no_loc).otherwise(with_loc)


def _pick(name: Column, prefix: str = "") -> Column:
    out = F.when(name == "fixed", F.lit(config.FIXED_MARGIN).cast("decimal(6,4)"))
    for m in MARGIN_COLUMNS:
        out = out.when(name == m, F.col(f"{prefix}{m}"))
    return out


def coverage_nbv_detail(
    current: DataFrame, coverages: DataFrame, agents: DataFrame, plans: DataFrame, history: DataFrame, as_of
) -> DataFrame:
    """Per coverage of a policy effective by ``as_of``: margin column, margin, NBV and APE in reporting currency, policy keys."""
    a = as_date(as_of)
    cov = distinct_coverages(coverages)
    pol = current.where(F.col("effective_on") <= a)
    pol = pol.select("policy_id", "owner_id", "writer_id", "servicer_id", "channel_code", "pay_mode")
    loc = agents.select(F.col("agent_id").alias("writer_id"), F.col("location").alias("_loc"))
    base = cov.join(pol, "policy_id").join(loc, "writer_id", "left")
    base = base.withColumn("margin_column", margin_column(F.col("_loc"), F.col("channel_code")))
    plan_margins = plans.select("plan_id", *[F.col(m).alias(f"p_{m}") for m in MARGIN_COLUMNS])
    # One row per (plan, quarter).
    hist = history.groupBy("plan_id", F.col("quarter").alias("_q")).agg(
        *[F.max(m).alias(f"h_{m}") for m in MARGIN_COLUMNS]
    )
    base = (
        base.join(plan_margins, "plan_id", "left")
        .withColumn("_q", quarter_label(F.add_months(F.col("effective_on"), -6)))
        .join(hist, ["plan_id", "_q"], "left")
    )
    name = F.col("margin_column")
    margin = F.when(name == "fixed", F.lit(config.FIXED_MARGIN).cast("decimal(6,4)")).otherwise(
        F.coalesce(_pick(name, "p_"), _pick(name, "h_"))
    )
    premium = F.col("premium").cast("double")
    return base.select(
        "policy_id",
        "coverage_no",
        "owner_id",
        "writer_id",
        "servicer_id",
        "kind",
        "plan_id",
        "channel_code",
        "effective_on",
        "face_amount",
        "margin_column",
        margin.cast("decimal(6,4)").alias("margin"),
        (premium * margin.cast("double") / FX).alias("nbv"),
        F.when(F.col("pay_mode").isNotNull() & (F.col("pay_mode") != 0), premium * 12 / F.col("pay_mode")).alias("ape"),
    )


def coverage_nbv(current, coverages, agents, plans, history, as_of) -> DataFrame:
    """Per live coverage: the margin picked by channel and agent location, and NBV in reporting currency."""
    return coverage_nbv_detail(current, coverages, agents, plans, history, as_of).select(
        "policy_id", "coverage_no", "margin_column", "margin", "nbv", "ape"
    )


def pure_agency_owners(current: DataFrame, agents: DataFrame, as_of) -> DataFrame:
    """Owners whose live agency-serviced policies were all written by agency agents."""
    pol = in_force_policies(current, as_of)
    ch = agents.select("agent_id", "channel")
    srv = ch.select(F.col("agent_id").alias("servicer_id"), F.col("channel").alias("_srv"))
    wrt = ch.select(F.col("agent_id").alias("writer_id"), F.col("channel").alias("_wrt"))
    agency = pol.join(srv, "servicer_id").where(F.col("_srv") == "Agency").join(wrt, "writer_id", "left")
    return (
        agency.groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("agency_policies"),
            F.min(flag(F.col("_wrt") == "Agency")).alias("_all"),
        )
        .where(F.col("_all") == 1)
        .select("owner_id", "agency_policies")
    )


def orphan_status(current: DataFrame, agents: DataFrame, as_of) -> DataFrame:
    """Per in-force policy of an in-scope agent: original, reassigned or orphaned; and per owner, any unassigned."""
    a = as_date(as_of)
    pol = in_force_policies(current, as_of, config.IN_FORCE_STRICT)
    roles = {"writer_id": "writer", "servicer_id": "servicer"}
    scoped = join_roles(pol, agents, "agent_id", roles, ["class_code", "terminated_on"]).where(
        F.col("writer_class_code").isin(list(config.ORPHAN_WRITER_CLASSES))
        & F.col("servicer_class_code").isin(list(config.ORPHAN_SERVICER_CLASSES))
    )
    class_code, left_on = F.col("servicer_class_code"), F.col("servicer_terminated_on")
    status = (
        F.when(left_on.isNotNull() & (left_on <= a), "orphaned")
        .when((class_code == "01") & (F.col("servicer_id") == F.col("writer_id")), "original")
        .when(class_code == "01", "reassigned")
        .when(class_code == "04", "orphaned_collector")
        .otherwise("orphaned_manager")
    )
    rows = scoped.select("policy_id", "owner_id", status.alias("orphan_status"))
    owners = rows.groupBy("owner_id").agg(
        F.max(flag(~F.col("orphan_status").isin("original", "reassigned"))).alias("owner_unassigned")
    )
    return rows.join(owners, "owner_id").select("policy_id", "owner_id", "orphan_status", "owner_unassigned")


def owner_rollup(current: DataFrame, as_of) -> DataFrame:
    """Per owner, one aggregate over its current policies effective by ``as_of``.

    Holds everything the owner-level blocks need (policy count, in-force
    flag, in-force APE and face amount, ten-year policies, next expiry,
    largest face amount, last end and last purchase), so the value table
    shuffles the policy table by owner once instead of once per block.
    """
    a = as_date(as_of)
    live = in_codes(F.col("status"), config.IN_FORCE)
    return (
        current.where(F.col("effective_on") <= a)
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("policies"),
            F.max(flag(live)).alias("any_in_force"),
            F.sum(F.when(live, F.col("ape"))).alias("in_force_ape"),
            F.sum(F.when(live, F.col("face_amount"))).alias("in_force_face"),
            F.sum(F.when(live & F.col("policy_type").isin(list(PROTECTION_TYPES)), F.col("face_amount"))).alias(
                "in_force_protection_face"
            ),
            F.count(F.when(live & (F.col("effective_on") <= F.add_months(a, -120)), 1)).cast("long").alias(
                "long_policies"
            ),
            F.min(F.when(F.col("expiry_on") >= a, F.col("expiry_on"))).alias("next_expiry"),
            F.max("face_amount").alias("max_face"),
            F.max(F.when(F.col("ended_on") <= a, F.col("ended_on"))).alias("last_ended"),
            F.max("effective_on").alias("last_bought"),
        )
    )


def inactive_owners(rollup: DataFrame) -> DataFrame:
    """Owners with no policy in force at the reporting date, with their last termination date and policy count."""
    return rollup.where(F.col("any_in_force") == 0).select("owner_id", "last_ended", "policies")


def owner_exposure(rollup: DataFrame) -> DataFrame:
    """Per owner: next policy expiry on or after the reporting date and the largest face amount."""
    return rollup.select("owner_id", "next_expiry", "max_face")


def best_propensity(scores: DataFrame, as_of) -> DataFrame:
    """Per client: the best (lowest) product decile across the purchase-propensity models."""
    a = as_date(as_of)
    rows = scores.where(
        (F.col("entity_kind") == "client") & F.col("model").startswith("decile_") & (F.col("period") == F.last_day(a))
    )
    latest = best_row_per_key(rows, ["model", "entity_id"], [F.col("scored_at").desc()])
    best = (
        latest.where(F.col("decile").isNotNull())
        .groupBy(F.col("entity_id").alias("client_id"))
        .agg(F.min(F.struct(F.col("decile").cast("int").alias("d"), F.col("model").alias("m"))).alias("_b"))
    )
    return best.select("client_id", F.col("_b.d").alias("best_decile"), F.col("_b.m").alias("best_model"))


def owner_is_agent(current: DataFrame, holders: DataFrame, agents: DataFrame) -> DataFrame:
    """Per owner: 1 if the owner is the writing agent of one of its own policies.

    Matched on national id, or on folded name, birth date and sex together
    with email or mobile. NULLs never match.
    """
    pol = current.select("owner_id", "writer_id").distinct()
    names = ("nid", "name", "birth", "sex", "email", "mobile")
    own = holders.select(
        F.col("client_id").alias("owner_id"), *[c.alias(f"o_{n}") for c, n in zip(_key_cols(), names)]
    )
    agt = agents.select(
        F.col("agent_id").alias("writer_id"), *[c.alias(f"a_{n}") for c, n in zip(_key_cols(), names)]
    )
    joined = pol.join(own, "owner_id", "left").join(agt, "writer_id", "left")
    same = (F.col("o_nid") == F.col("a_nid")) | (
        (F.col("o_name") == F.col("a_name"))
        & (F.col("o_birth") == F.col("a_birth"))
        & (F.col("o_sex") == F.col("a_sex"))
        & ((F.col("o_email") == F.col("a_email")) | (F.col("o_mobile") == F.col("a_mobile")))
    )
    return joined.groupBy("owner_id").agg(F.max(flag(same)).alias("is_agent"))


def _key_cols():
    return [
        F.col("national_id"),
        fold_name(F.col("full_name")),
        F.col("birth_date"),
        F.upper(F.col("sex")),
        F.lower(trim_space(F.col("email"))),
        F.col("mobile"),
    ]


def family_flags(current: DataFrame, coverages: DataFrame, as_of) -> DataFrame:
    """Per owner: which family members are insured on policies issued by ``as_of`` (owners with any only)."""
    pol = current.where(F.col("issued_on") <= as_date(as_of)).select("policy_id", "owner_id")
    cov = coverages.select("policy_id", "relationship")  # copies cannot change a maximum
    rel = F.col("relationship")
    agg = pol.join(cov, "policy_id").groupBy("owner_id").agg(
        *[F.max(flag(rel.isin(list(codes)))).alias(name) for name, codes in config.FAMILY_CODES.items()]
    )
    any_family = F.greatest(*[F.col(n) for n in config.FAMILY_CODES])
    return agg.withColumn("any_family", any_family).where(F.col("any_family") == 1)


def first_two_products(current: DataFrame, as_of) -> DataFrame:
    """Per owner: plan, type, date and APE of the first and second policy, and whole years between them."""
    pol = current.where(F.col("issued_on").isNotNull() & (F.col("effective_on") <= as_date(as_of)))
    top = top_k_per_key(pol, "owner_id", [F.col("effective_on").asc(), F.col("policy_id").asc()], 2, "_rn")

    def pick(n, c):
        return F.max(F.when(F.col("_rn") == n, F.col(c)))

    agg = top.groupBy("owner_id").agg(
        pick(1, "plan_id").alias("first_plan_id"),
        pick(1, "policy_type").alias("first_type"),
        pick(1, "effective_on").alias("first_on"),
        pick(1, "ape").alias("first_ape"),
        pick(2, "plan_id").alias("second_plan_id"),
        pick(2, "policy_type").alias("second_type"),
        pick(2, "effective_on").alias("second_on"),
        pick(2, "ape").alias("second_ape"),
    )
    return agg.withColumn("years_between", whole_years_365(F.col("second_on"), F.col("first_on")))


def policy_ltv(nbv_detail: DataFrame, schedule: DataFrame, current: DataFrame) -> DataFrame:
    """Per policy: APE, rider APE and count, margin, lifetime value and its earned and future parts."""
    rider = F.col("kind") == "R"
    per_policy = nbv_detail.groupBy("policy_id").agg(
        exact_sum("ape").alias("ape"),
        exact_sum(F.when(rider, F.col("ape"))).alias("rider_ape"),
        F.count(F.when(rider, 1)).cast("long").alias("riders"),
        exact_sum("nbv").alias("ltv"),
    )
    terms = schedule.select("policy_id", "years_paid").join(current.select("policy_id", "term_years"), "policy_id")
    joined = per_policy.join(terms, "policy_id", "left")
    earned = F.when(F.col("term_years") != 0, F.col("ltv") * F.col("years_paid") / F.col("term_years"))
    return joined.select(
        "policy_id",
        F.col("ape").cast("double"),
        F.col("rider_ape").cast("double"),
        "riders",
        F.when(F.col("ape") != 0, F.col("ltv") / F.col("ape")).cast("double").alias("margin"),
        F.col("ltv").cast("double"),
        earned.cast("double").alias("earned"),
        (F.col("ltv") - earned).cast("double").alias("future"),
    )


def lapse_probability(scores: DataFrame, as_of) -> DataFrame:
    """Per policy: lapse score of the latest scored month, else the early-lapse score."""
    s = latest_scores(scores.where(F.col("model").isin("lapse", "early_lapse")), as_of)
    return s.groupBy(F.col("entity_id").alias("policy_id")).agg(
        F.coalesce(
            F.max(F.when(F.col("model") == "lapse", F.col("score"))),
            F.max(F.when(F.col("model") == "early_lapse", F.col("score"))),
        )
        .cast("double")
        .alias("p_lapse")
    )


def risk_adjusted_ltv(ltv: DataFrame, claims: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """Per policy: value less approved claims, weighted by the probability that the policy stays."""
    a = as_date(as_of)
    paid = (
        claims.where((F.col("status") == "A") & (F.col("decided_on") <= a))
        .groupBy("policy_id")
        .agg(F.sum("approved_amount").alias("_claims"))
    )
    joined = ltv.join(paid, "policy_id", "left").join(lapse_probability(scores, as_of), "policy_id", "left")
    p = F.coalesce(F.col("p_lapse"), F.lit(0.0))
    c = F.coalesce(F.col("_claims").cast("double") / FX, F.lit(0.0))
    keep = F.lit(1.0) - p
    return joined.select(
        "policy_id",
        p.alias("p_lapse"),
        c.alias("claims"),
        ((F.col("ltv") - c) * keep).alias("adj_total"),
        ((F.col("earned") - c) * keep).alias("adj_earned"),
        ((F.col("future") - c) * keep).alias("adj_future"),
    )


def vip_tier(total_ape: Column, long_policies: Column) -> Column:
    """VIP tier of an owner by total APE in reporting currency; silver also needs a policy in force ten years."""
    return (
        F.when(total_ape >= config.VIP_ELITE, "elite")
        .when(total_ape >= config.VIP_PLATINUM, "platinum")
        .when(total_ape >= config.VIP_GOLD, "gold")
        .when((total_ape >= config.VIP_SILVER) & (long_policies > 0), "silver")
        .otherwise("other")
    )


def vip_segment(rollup: DataFrame) -> DataFrame:
    """Per in-force owner: VIP tier by total APE in reporting currency; silver also needs a policy in force ten years."""
    agg = rollup.where(F.col("any_in_force") == 1).select(
        "owner_id", (F.col("in_force_ape").cast("double") / FX).alias("total_ape"), "long_policies"
    )
    return agg.withColumn("tier", vip_tier(F.col("total_ape"), F.col("long_policies")))


def adjusted_income(holders: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """Per client: declared monthly income converted, grown by tenure, and bounded (capped and floored)."""
    a = as_date(as_of)
    first = current.groupBy(F.col("owner_id").alias("client_id")).agg(F.min("effective_on").alias("_first"))
    joined = holders.select("client_id", "monthly_income").join(first, "client_id", "left")
    tenure = F.coalesce(F.datediff(a, F.col("_first")).cast("double") / F.lit(365.25), F.lit(0.0))
    adj = F.col("monthly_income").cast("double") / FX * (F.lit(1.0) + F.lit(config.INCOME_GROWTH) * tenure)
    capped = (
        F.when(F.col("monthly_income").isNull(), F.lit(None).cast("double"))
        .when(adj < 0, F.lit(config.INCOME_NEGATIVE))
        .when(adj > config.INCOME_CAP, F.lit(config.INCOME_CAP))
        .otherwise(adj)
    )
    return joined.select(
        "client_id",
        capped.alias("income_capped"),
        F.when(capped.isNotNull(), F.greatest(capped, F.lit(config.INCOME_FLOOR))).alias("income_floored"),
    )


def payment_timeliness(current: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Per in-force policy: days between the previous due date and its earliest payment, banded, with owner flags."""
    a = as_date(as_of)
    pol = in_force_policies(current, as_of)
    due = premium_schedule(current, as_of).select("policy_id", F.col("due_prev_1").alias("due"))
    base = pol.select("policy_id", "owner_id").join(due, "policy_id", "left")
    pay = distinct_payments(payments.where(F.col("loaded_on") <= a)).select("policy_id", "paid_on")
    matched = (
        base.where(F.col("due").isNotNull())
        .join(pay, "policy_id")
        .where(F.col("paid_on").between(F.add_months(F.col("due"), -2), F.add_months(F.col("due"), 2)))
        .groupBy("policy_id")
        .agg(F.min("paid_on").alias("_paid"))
    )
    rows = base.join(matched, "policy_id", "left").withColumn("days", F.datediff(F.col("_paid"), F.col("due")))
    d = F.col("days")
    band = (
        F.when(d.isNull(), "none")
        .when(d < -30, "early_over_30")
        .when(d < 0, "early_1_30")
        .when(d == 0, "on_time")
        .when(d <= 30, "late_1_30")
        .otherwise("late_over_30")
    )
    rows = rows.withColumn("band", band)
    late = rows.groupBy("owner_id").agg(
        F.max(flag(F.col("band").isin("late_1_30", "late_over_30"))).alias("owner_ever_late")
    )
    return rows.join(late, "owner_id").select("policy_id", "owner_id", "days", "band", "owner_ever_late")


def annual_payments(payments: DataFrame, as_of) -> DataFrame:
    """Per client: premium paid in the trailing twelve calendar months, by load date."""
    a = as_date(as_of)
    window = F.col("client_id").isNotNull() & F.col("loaded_on").between(F.date_add(F.add_months(a, -12), 1), a)
    # Repeated receipts are exact copies, so the window filter can run before de-duplication.
    rows = distinct_payments(payments.where(window))
    return rows.groupBy("client_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("paid"), F.count(F.lit(1)).cast("long").alias("payments")
    )


def owner_value(risk_ltv: DataFrame, current: DataFrame) -> DataFrame:
    """Per owner: sum of risk-adjusted lifetime value over its policies."""
    return (
        risk_ltv.join(current.select("policy_id", "owner_id"), "policy_id")
        .groupBy("owner_id")
        .agg(exact_sum("adj_total").alias("value"))
    )


def value_deciles(owners: DataFrame, income: DataFrame, value: DataFrame) -> DataFrame:
    """Exact income and value deciles over the owner population (1 = highest, NULLs last, ties by owner id)."""
    base = owners.join(
        income.select(F.col("client_id").alias("owner_id"), F.col("income_capped").alias("income")), "owner_id", "left"
    ).join(value, "owner_id", "left")
    with_income = exact_ntile(base, [F.col("income").desc_nulls_last(), F.col("owner_id").asc()], 10, "income_decile")
    with_value = exact_ntile(
        with_income, [F.col("value").desc_nulls_last(), F.col("owner_id").asc()], 10, "value_decile"
    )
    return with_value.select(
        "owner_id", F.col("income").cast("double"), "income_decile", F.col("value").cast("double"), "value_decile"
    )


def protection_gap(rollup: DataFrame, income: DataFrame, roles: DataFrame) -> DataFrame:
    """Per in-force owner: ten years of income less face amount held, and the remaining premium wallet."""
    agg = rollup.where(F.col("any_in_force") == 1).select(
        "owner_id",
        F.col("in_force_face").cast("double").alias("_face"),
        (F.col("in_force_ape").cast("double") / FX).alias("_ape"),
    )
    m = F.col("income_capped")
    joined = (
        agg.join(income.select(F.col("client_id").alias("owner_id"), "income_capped"), "owner_id", "left")
        .join(dependant_count(roles), "owner_id", "left")
    )
    face = F.coalesce(F.col("_face"), F.lit(0.0))
    ape = F.coalesce(F.col("_ape"), F.lit(0.0))
    return joined.select(
        "owner_id",
        F.when((m > 0) & F.col("dependants").isNotNull(), F.lit(120.0) * m - face).alias("gap"),
        F.when(m > 0, F.lit(12.0) * m - ape).alias("wallet"),
    )


def customer_holdings(nbv_detail: DataFrame, current: DataFrame, agents: DataFrame, rollup: DataFrame, as_of) -> DataFrame:
    """Per owner: tenure, policy counts by type and status, face amounts, payment methods and multi-policy flags.

    Payment-method counts and the mean servicing-agent tenure are per
    coverage row, as in the source report; policy counts are taken after
    reducing the coverages to one row per policy, so no distinct-count
    expansion is needed.
    """
    a = as_date(as_of)
    pol = current.select("policy_id", "status", "policy_type", "pay_method")
    rows = nbv_detail.select("policy_id", "owner_id", "servicer_id", "effective_on").join(pol, "policy_id")
    tenure = agents.select(F.col("agent_id").alias("servicer_id"), F.col("joined_on").alias("_agent_joined"))
    per_coverage = (
        rows.join(tenure, "servicer_id", "left")
        .groupBy("owner_id")
        .agg(
            F.min("effective_on").alias("_first"),
            F.count(F.when(F.lower(F.col("pay_method")).contains("cash"), 1)).cast("long").alias("pay_cash_rows"),
            F.count(F.when(~F.lower(F.col("pay_method")).contains("cash"), 1)).cast("long").alias("pay_other_rows"),
            (F.avg(F.datediff(a, F.col("_agent_joined"))) / F.lit(365.25)).alias("mean_agent_tenure_years"),
        )
    )
    s = F.col("status")
    status_groups = {
        "in_force": config.IN_FORCE,
        "lapsed": ("B",),
        "surrendered": ("E",),
        "matured": ("F", "H", "D", "M", "T"),
        "terminated": ("C", "L", "N", "R", "X"),
        "other_paid": ("4", "9"),
        "not_taken": ("A",),
    }
    per_policy = (
        rows.select("owner_id", "policy_id", "status", "policy_type", "servicer_id")
        .dropDuplicates(["owner_id", "policy_id"])
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("policies"),
            *[F.count(F.when(F.col("policy_type") == t, 1)).cast("long").alias(f"type_{t.lower()}") for t in POLICY_TYPES],
            *[F.count(F.when(s.isin(list(c)), 1)).cast("long").alias(f"status_{n}") for n, c in status_groups.items()],
            F.countDistinct("servicer_id").cast("long").alias("servicing_agents"),
        )
    )
    face = rollup.select("owner_id", "in_force_protection_face", "in_force_face")
    out = per_coverage.join(per_policy, "owner_id").join(face, "owner_id", "left")
    return out.select(
        "owner_id",
        whole_years_365(a, F.col("_first")).alias("tenure_years"),
        *[c for c in per_policy.columns if c != "owner_id"],
        "pay_cash_rows",
        "pay_other_rows",
        "mean_agent_tenure_years",
        F.col("in_force_protection_face").alias("protection_face"),
        F.col("in_force_face").alias("total_face"),
        flag(F.col("policies") > 1).alias("multi_policy"),
    )


def customer_recency(rollup: DataFrame, portal: DataFrame, app: DataFrame, as_of) -> DataFrame:
    """Per owner: 30-day months since purchase and termination and to maturity, banded; portal and app recency in days."""
    a = as_date(as_of)
    agg = rollup.select(
        "owner_id",
        F.col("last_bought").alias("_bought"),
        F.col("last_ended").alias("_ended"),
        F.col("next_expiry").alias("_matures"),
    )
    since_buy = F.floor(F.datediff(a, F.col("_bought")) / F.lit(30))
    since_end = F.floor(F.datediff(a, F.col("_ended")) / F.lit(30))
    to_mat = F.floor(F.datediff(F.col("_matures"), a) / F.lit(30))
    p = portal.select(
        F.col("client_id").alias("owner_id"), F.col("registered_at").alias("_preg"), F.col("last_login_at").alias("_plast")
    )
    ap = app.select(F.col("client_id").alias("owner_id"), F.col("first_day").alias("_areg"), F.col("last_login_day").alias("_alast"))
    joined = agg.join(p, "owner_id", "left").join(ap, "owner_id", "left")
    return joined.select(
        "owner_id",
        since_buy.cast("int").alias("months_since_purchase"),
        flag(since_buy < 6).alias("bought_0_6m"),
        flag((since_buy >= 6) & (since_buy < 12)).alias("bought_6_12m"),
        flag((since_buy >= 12) & (since_buy < 18)).alias("bought_12_18m"),
        since_end.cast("int").alias("months_since_termination"),
        flag(since_end < 6).alias("ended_0_6m"),
        flag((since_end >= 6) & (since_end < 12)).alias("ended_6_12m"),
        flag((since_end >= 12) & (since_end < 18)).alias("ended_12_18m"),
        to_mat.cast("int").alias("months_to_maturity"),
        flag(to_mat < 12).alias("matures_0_12m"),
        flag((to_mat >= 12) & (to_mat < 24)).alias("matures_12_24m"),
        flag(F.col("_preg").isNotNull()).alias("portal_registered"),
        F.datediff(a, F.to_date("_preg")).alias("portal_days_since_joining"),
        F.datediff(a, F.to_date("_plast")).alias("portal_days_since_login"),
        flag(F.col("_areg").isNotNull()).alias("app_registered"),
        F.datediff(a, F.col("_areg")).alias("app_days_since_joining"),
        F.datediff(a, F.col("_alast")).alias("app_days_since_login"),
    )


def customer_value(
    holders: DataFrame,
    agents: DataFrame,
    current: DataFrame,
    coverages: DataFrame,
    plans: DataFrame,
    history: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    scores: DataFrame,
    roles: DataFrame,
    portal: DataFrame,
    app: DataFrame,
    images: DataFrame,
    entries: DataFrame,
    as_of,
) -> DataFrame:
    """Month-end customer value table: one row per in-force owner whose agency book is purely agency-written."""
    a = as_date(as_of)
    live = in_force_policies(current, as_of)
    owners = live.select("owner_id").distinct()
    # One row per coverage, policy or owner: merged by key, as the policies are.
    kept = lambda rows: stage(rows).hint("merge")
    detail = kept(coverage_nbv_detail(current, coverages, agents, plans, history, as_of))
    schedule = premium_schedule(current, as_of)
    ltv = kept(policy_ltv(detail, schedule, current))
    risk = kept(risk_adjusted_ltv(ltv, claims, scores, as_of))
    income = kept(adjusted_income(holders, current, as_of))
    owner_ltv = (
        ltv.join(risk, "policy_id")
        .join(live.select("policy_id", "owner_id"), "policy_id")
        .groupBy("owner_id")
        .agg(
            exact_sum("ltv").alias("ltv"),
            exact_sum("earned").alias("ltv_earned"),
            exact_sum("future").alias("ltv_future"),
            exact_sum("adj_total").alias("risk_ltv"),
            exact_sum("adj_earned").alias("risk_ltv_earned"),
            exact_sum("adj_future").alias("risk_ltv_future"),
            F.min("p_lapse").alias("min_p_lapse"),
        )
    )
    deciles = value_deciles(owners, income, owner_value(risk, current)).drop("income")
    # The deciles rank the value of all an owner's policies, not only those in force.
    deciles = deciles.withColumnRenamed("value", "ranked_value")
    timeliness = payment_timeliness(current, payments, as_of)
    pay_habits = timeliness.groupBy("owner_id").agg(
        F.max("owner_ever_late").alias("ever_late"),
        *[F.count(F.when(F.col("band") == b, 1)).cast("long").alias(f"policies_{b}") for b in
          ("early_over_30", "early_1_30", "on_time", "late_1_30", "late_over_30", "none")],
    )
    paid = annual_payments(payments, as_of).withColumnRenamed("client_id", "owner_id")
    rollup = kept(owner_rollup(current, as_of))
    vip = vip_segment(rollup).select("owner_id", "total_ape", "tier")
    gap = protection_gap(rollup, income, roles)
    propensity = best_propensity(scores, as_of).withColumnRenamed("client_id", "owner_id")
    pure = stage(pure_agency_owners(current, agents, as_of))
    spine = pure.join(owners, "owner_id", "left_semi")
    risks = customer_lifetime_value(pure, ltv, risk, current, scores, as_of)
    servicing = owner_servicing_profile(current, coverages, agents, as_of)
    methods = {name: f"{name}_coverages" for name in ("cash", "cheque", "transfer")}
    renamed = {"coverages": "agency_coverages", "other_method": "other_method_coverages"} | methods
    blocks = [
        customer_holdings(detail, current, agents, rollup, as_of),
        owner_ltv,
        vip,
        deciles,
        gap,
        income.withColumnRenamed("client_id", "owner_id"),
        pay_habits,
        paid,
        propensity,
        owner_is_agent(current, holders, agents),
        family_flags(current, coverages, as_of).drop("any_family"),
        first_two_products(current, as_of),
        owner_exposure(rollup),
        customer_recency(rollup, portal, app, as_of),
        risks.select("owner_id", "shortest_term", "lapse_decile", "early_lapse_decile", "lapse_prone"),
        servicing.withColumnsRenamed(renamed),
        customer_segment_flags(images, holders, as_of).withColumnRenamed("client_id", "owner_id"),
        campaign_response(holders, entries, detail, as_of).withColumnRenamed("client_id", "owner_id"),
    ]
    out = attach_in_steps(spine, blocks, "owner_id")
    return out.select(a.alias("image_date"), "*")


def customer_lifetime_value(
    owners: DataFrame, ltv: DataFrame, risk_ltv: DataFrame, current: DataFrame, scores: DataFrame, as_of
) -> DataFrame:
    """Per pure agency owner: lifetime value before and after claims and lapse risk, shortest term, lapse deciles.

    ``owners``, ``ltv`` and ``risk_ltv`` come from ``pure_agency_owners``,
    ``policy_ltv`` and ``risk_adjusted_ltv``.
    """
    deciles = latest_scores(scores.where(F.col("model").isin("lapse", "early_lapse")), as_of)
    deciles = deciles.groupBy(F.col("entity_id").alias("policy_id")).agg(
        *[F.min(F.when(F.col("model") == m, F.col("decile").cast("int"))).alias(f"{m}_decile") for m in ("lapse", "early_lapse")]
    )
    policies = (
        ltv.join(risk_ltv.drop("p_lapse"), "policy_id", "left")
        .join(current.select("policy_id", "owner_id", "term_years"), "policy_id")
        .join(deciles, "policy_id", "left")
    )
    sums = ["ape", "rider_ape", "riders", "ltv", "earned", "future", "claims", "adj_total", "adj_earned", "adj_future"]
    lowest = {"shortest_term": "term_years", "lapse_decile": "lapse_decile", "early_lapse_decile": "early_lapse_decile"}
    # Summed up per owner first, so that an owner of very many policies is one row in the join.
    per_owner = policies.groupBy("owner_id").agg(
        *[(F.sum(name) if name == "riders" else exact_sum(name)).alias(name) for name in sums], *[F.min(name).cast("int").alias(out) for out, name in lowest.items()]
    )
    found = per_owner.join(owners.select("owner_id"), "owner_id")
    return found.select(
        "owner_id",
        *sums[:3],
        F.when(F.col("ape") != 0, F.col("ltv") / F.col("ape")).alias("margin"),
        *sums[3:],
        *lowest,
        flag((F.col("lapse_decile") < 4) | (F.col("early_lapse_decile") < 4)).alias("lapse_prone"),
    )


def owner_servicing_profile(current: DataFrame, coverages: DataFrame, agents: DataFrame, as_of) -> DataFrame:
    """Per owner of live agency business: coverages by payment method, and who services them."""
    a = as_date(as_of)
    agency = agents.where(F.col("channel") == "Agency")
    last_day = F.when(F.col("terminated_on") <= a, F.col("terminated_on")).otherwise(a)
    days = F.when(~F.col("class_code").isin("04", "05", "97", "98"), F.datediff(last_day, "joined_on"))
    servicers = agency.join(agent_tier_flags(agents), "agent_id").select(
        F.col("agent_id").alias("servicer_id"), "is_mdrt", "is_cot", "is_tot", days.alias("days")
    )
    policies = current.where((F.col("effective_on") <= a) & ~F.col("status").isin("6", "8"))
    live = distinct_coverages(coverages.where(in_codes(F.col("status"), config.IN_FORCE))).groupBy("policy_id")
    # One row per policy before the agents are joined.
    rows = (
        policies.join(live.agg(F.count(F.lit(1)).alias("n")), "policy_id")
        .join(agency.select(F.col("agent_id").alias("writer_id")), "writer_id")
        .join(servicers, "servicer_id")
    )
    method, known = fold_code(F.col("pay_method")), ["cash", "cheque", "transfer"]
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("long")
    other = method.isNull() | ~F.lower(method).isin(known)
    per_owner = rows.groupBy("owner_id").agg(
        F.sum("n").cast("long").alias("coverages"),
        *[count(F.lower(method) == name).alias(name) for name in known],
        count(other).alias("other_method"),
        F.max(flag(F.col("servicer_id") == F.col("writer_id"))).alias("same_agent"),
        *[F.max(f"is_{name}").alias(f"has_{name}") for name in ("mdrt", "cot", "tot")],
        (F.sum(F.col("days") * F.col("n")) / F.sum(F.when(F.col("days").isNotNull(), F.col("n"))) / 365.25).alias("servicer_years"),
    )
    orphans = orphan_status(current, agents, as_of).groupBy("owner_id").agg(F.max("owner_unassigned").alias("_unassigned"))
    out = per_owner.join(orphans, "owner_id", "left")
    return out.withColumn("owner_unassigned", F.coalesce("_unassigned", F.lit(0))).select(
        "owner_id",
        "coverages",
        *known,
        "other_method",
        "same_agent",
        "has_mdrt",
        "has_cot",
        "has_tot",
        "owner_unassigned",
        "servicer_years",
    )
