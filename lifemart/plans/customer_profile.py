"""Month-end customer profile and its building blocks.

Every block ends in one row per client (an aggregate or a best-row pick)
before it is joined to the client spine, so the final left joins cannot fan
out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date, whole_years_by_months
from lifemart.functions.rules import flag
from lifemart.functions.text import fold_code, trim_space
from lifemart.operators.joins import attach_features
from lifemart.operators.ranking import best_row_per_key
from lifemart.sources.ingest import valid_user_hits

ACTIVE_ROLES = ("O", "I", "T")


def active_roles(roles: DataFrame) -> DataFrame:
    """Active owner and insured links, once each."""
    return (
        roles.where((F.col("status") == "A") & F.col("role").isin(list(ACTIVE_ROLES)))
        .select("policy_id", "role", "client_id")
        .dropDuplicates()
    )


def customer_address(holders: DataFrame, roles: DataFrame, provinces: DataFrame) -> DataFrame:
    """Address text and the province, district and ward decoded from the six-digit postcode.

    Each level needs its parent: an unknown province blanks the district and
    ward. ``provinces`` is a small code table (key, name).
    """
    clients = holders.join(active_roles(roles).select("client_id"), "client_id", "left_semi")
    pc = F.col("postcode")
    ok = F.coalesce(pc.rlike(r"^[0-9]{6}\z"), F.lit(False))
    coded = clients.select(
        "client_id",
        "address",
        F.when(ok, F.substring(pc, 1, 2)).alias("province_code"),
        F.when(ok, F.substring(pc, 3, 2)).alias("_district"),
        F.when(ok, F.substring(pc, 5, 2)).alias("_ward"),
    )
    names = provinces.select(F.col("n_nationkey").alias("_pkey"), F.col("n_name").alias("province_name"))
    joined = coded.join(F.broadcast(names), F.col("province_code").cast("int") == F.col("_pkey"), "left")
    known = F.col("_pkey").isNotNull()
    return joined.select(
        "client_id",
        "address",
        "province_code",
        "province_name",
        F.when(known, F.col("_district")).alias("district_code"),
        F.when(known, F.col("_ward")).alias("ward_code"),
    )


def _ended(as_of) -> Column:
    a = as_date(as_of)
    return (
        F.col("status").isin(list(config.PROFILE_ENDED))
        & F.col("ended_on").isNotNull()
        & (F.col("ended_on") <= a)
    )


def owner_policy_picks(current: DataFrame, as_of) -> DataFrame:
    """Per owner, in one aggregate: the first policy, the latest policy and the last ended policy.

    Each pick is the min or max of a struct that leads with the sort key and
    breaks ties on the policy id (negated where the smallest id must win), so
    the three picks cost one map-side-combined shuffle by owner; an owner
    with a million policies ships one partial row per task.
    """
    live = current.where(F.col("effective_on") <= as_date(as_of))
    neg_id = -F.col("policy_id")
    return live.groupBy("owner_id").agg(
        F.min(F.struct("effective_on", "policy_id", "plan_id", "channel_code")).alias("_first"),
        F.max(F.struct("effective_on", neg_id.alias("neg_id"), "policy_id", "status", "plan_id", "channel_code")).alias(
            "_latest"
        ),
        F.max(
            F.when(_ended(as_of), F.struct("ended_on", neg_id.alias("neg_id"), "policy_id", "status", "channel_code"))
        ).alias("_ended"),
    )


def last_terminated_policy(current: DataFrame, as_of) -> DataFrame:
    """Per owner, the ended policy with the latest end date (ties: smallest policy id)."""
    picks = owner_policy_picks(current, as_of).where(F.col("_ended").isNotNull())
    return picks.select(
        "owner_id",
        F.col("_ended.policy_id").alias("policy_id"),
        F.col("_ended.status").alias("status"),
        F.col("_ended.ended_on").alias("ended_on"),
        F.col("_ended.channel_code").alias("channel_code"),
    )


def latest_policy(current: DataFrame, as_of) -> DataFrame:
    """Per owner, the policy with the latest effective date, of any status (ties: smallest policy id)."""
    return owner_policy_picks(current, as_of).select(
        "owner_id",
        F.col("_latest.policy_id").alias("policy_id"),
        F.col("_latest.status").alias("status"),
        F.col("_latest.effective_on").alias("effective_on"),
        F.col("_latest.plan_id").alias("plan_id"),
        F.col("_latest.channel_code").alias("channel_code"),
    )


def first_policy(current: DataFrame, as_of) -> DataFrame:
    """Per owner, the earliest policy and the channel that acquired the customer."""
    return owner_policy_picks(current, as_of).select(
        "owner_id",
        F.col("_first.policy_id").alias("policy_id"),
        F.col("_first.effective_on").alias("effective_on"),
        F.col("_first.plan_id").alias("plan_id"),
        F.col("_first.channel_code").alias("acquisition_channel"),
    )


def web_activity(hits: DataFrame, as_of) -> DataFrame:
    """Per product and login, up to the reporting day: first and last valid hit, hits, first, last and active days.

    One pass over the log serves portal and app. Days come first, so that a
    shared login with very many hits is one row per day and task.
    """
    valid = valid_user_hits(hits, as_of)
    per_day = valid.groupBy("product", "login", F.to_date("hit_at").alias("day")).agg(
        F.min("hit_at").alias("first_at"), F.max("hit_at").alias("last_at"), F.count(F.lit(1)).alias("hits")
    )
    return per_day.groupBy("product", "login").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("hits").alias("hits"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
    )


def _accounts(holders: DataFrame, activity: DataFrame, product: str) -> DataFrame:
    accounts = holders.where(F.col("portal_login").isNotNull()).select("client_id", "portal_login")
    logins = activity.where(F.col("product") == product)
    return accounts.join(logins, accounts["portal_login"] == logins["login"])


def portal_activity(holders: DataFrame, activity: DataFrame) -> DataFrame:
    """Per portal account: registration (first valid portal hit), last login other than it, and hits.

    ``activity`` comes from ``web_activity``. The latest hit other than the
    first is the latest of all whenever there are two or more.
    """
    last = F.when(F.col("hits") > 1, F.col("last_at")).alias("last_login_at")
    rows = _accounts(holders, activity, "portal")
    return rows.select("client_id", "portal_login", F.col("first_at").alias("registered_at"), last, "hits")


def app_activity(holders: DataFrame, activity: DataFrame) -> DataFrame:
    """Per app user: first and last active day (a day after the first) and number of active days."""
    last = F.when(F.col("last_day") > F.col("first_day"), F.col("last_day")).alias("last_login_day")
    return _accounts(holders, activity, "app").select("client_id", "first_day", last, "active_days")


def dependant_count(roles: DataFrame) -> DataFrame:
    """Per owner: distinct other people insured on the owner's policies; NULL when there are none."""
    active = roles.where(F.col("status") == "A").select("policy_id", "role", "client_id").dropDuplicates()
    owners = active.where(F.col("role") == "O").select("policy_id", F.col("client_id").alias("owner_id"))
    insured = active.where(F.col("role").isin("I", "T")).select("policy_id", F.col("client_id").alias("_dep"))
    pairs = owners.join(insured, "policy_id", "left").select(
        "owner_id", F.when(F.col("_dep") != F.col("owner_id"), F.col("_dep")).alias("_dep")
    )
    counted = pairs.groupBy("owner_id").agg(F.countDistinct("_dep").alias("_n"))
    return counted.select("owner_id", F.when(F.col("_n") > 0, F.col("_n")).alias("dependants"))


def customer_policy_summary(roles: DataFrame, current: DataFrame) -> DataFrame:
    """Per client with an active policy role: roles held and first and last policy dates."""
    links = active_roles(roles).join(
        current.select(
            "policy_id", "first_issued_on", "issued_on", "effective_on", "restriction"
        ),
        "policy_id",
    )
    return links.groupBy("client_id").agg(
        F.array_sort(F.collect_set("role")).alias("roles"),
        F.coalesce(F.min("first_issued_on"), F.min("issued_on")).alias("first_issue_date"),
        F.min("effective_on").alias("first_effective"),
        F.max("effective_on").alias("last_effective"),
        F.max("restriction").alias("restriction"),
    )


def customer_lifecycle(holders: DataFrame, summary: DataFrame, as_of) -> DataFrame:
    """Age, vintage and new, active, company and restricted flags at the reporting date."""
    a = as_date(as_of)
    joined = summary.join(holders.select("client_id", "birth_date", "sex"), "client_id", "left")
    joined_on = F.coalesce(F.col("first_issue_date"), F.col("first_effective"))

    def years_to(d):
        return F.when(d.isNotNull() & (d <= a), whole_years_by_months(a, d))

    return joined.select(
        "client_id",
        joined_on.alias("joined_on"),
        years_to(F.col("birth_date")).alias("age"),
        years_to(joined_on).alias("vintage_years"),
        flag(fold_code(F.col("sex")) == "G").alias("is_company"),
        flag(joined_on > F.add_months(a, -3)).alias("is_new"),
        flag(F.col("last_effective") >= F.add_months(a, -36)).alias("is_active"),
        flag(F.col("restriction").isNotNull()).alias("is_restricted"),
    )


def customer_profile(
    holders: DataFrame,
    roles: DataFrame,
    current: DataFrame,
    activity: DataFrame,
    provinces: DataFrame,
    as_of,
) -> DataFrame:
    """Month-end customer profile: one row per client with an active policy role.

    Demographics, address, lifecycle, first / latest / last ended policy,
    dependants and portal and app engagement (``activity``, from
    ``web_activity``), stamped with ``image_date``.
    """
    summary = customer_policy_summary(roles, current)
    # Every client with an active policy role keeps a row, even without a client record.
    spine = summary.join(holders, "client_id", "left").select(
        "client_id",
        "full_name",
        "birth_date",
        fold_code(F.col("sex")).alias("sex"),
        F.lower(trim_space(F.col("email"))).alias("email"),
        "mobile",
        "nationality",
        "occupation_code",
        "monthly_income",
        "roles",
        "first_issue_date",
        "first_effective",
        "last_effective",
    )
    life = customer_lifecycle(holders, summary, as_of)
    address = customer_address(holders, roles, provinces)
    picks = owner_policy_picks(current, as_of).select(
        F.col("owner_id").alias("client_id"),
        F.col("_first.policy_id").alias("first_policy_id"),
        F.col("_first.effective_on").alias("first_policy_on"),
        F.col("_first.channel_code").alias("acquisition_channel"),
        F.col("_latest.policy_id").alias("latest_policy_id"),
        F.col("_latest.status").alias("latest_policy_status"),
        F.col("_latest.effective_on").alias("latest_policy_on"),
        F.col("_latest.channel_code").alias("latest_policy_channel"),
        F.col("_ended.policy_id").alias("last_ended_policy_id"),
        F.col("_ended.status").alias("last_ended_status"),
        F.col("_ended.ended_on").alias("last_ended_on"),
        F.col("_ended.channel_code").alias("last_ended_channel"),
    )
    deps = dependant_count(roles).withColumnRenamed("owner_id", "client_id")
    portal = portal_activity(holders, activity).select(
        "client_id",
        F.col("registered_at").alias("portal_registered_at"),
        F.col("last_login_at").alias("portal_last_login_at"),
    )
    app = app_activity(holders, activity).select(
        "client_id", F.col("first_day").alias("app_first_day"), F.col("last_login_day").alias("app_last_login_day")
    )
    profile = attach_features(
        spine,
        [life, address, picks, deps, portal, app],
        "client_id",
    )
    return profile.select(
        as_date(as_of).alias("image_date"),
        "*",
        F.when(F.col("portal_registered_at").isNotNull(), "Y").otherwise("N").alias("portal_user"),
        F.when(F.col("app_first_day").isNotNull(), "Y").otherwise("N").alias("app_user"),
    )


def merge_backfilled_logins(activity: DataFrame, backfill: DataFrame, as_of) -> DataFrame:
    """Merge each client's latest login from a correction (backfill) feed into the portal activity.

    ``activity`` has (client_id, last_login_at); ``backfill`` has (client_id,
    login_at). Backfilled logins after the end of the reporting day are
    ignored; the merged value is the later of the real and the backfilled
    login, so a correction never hides a newer real login.
    """
    cut = F.date_add(as_date(as_of), 1).cast("timestamp_ntz")
    latest = (
        backfill.where(F.col("login_at") < cut)
        .groupBy("client_id")
        .agg(F.max("login_at").alias("backfill_login_at"))
    )
    real = activity.select("client_id", "last_login_at")
    merged = real.join(latest, "client_id", "full")
    last = F.greatest(F.col("last_login_at"), F.col("backfill_login_at"))
    return merged.select(
        "client_id",
        "last_login_at",
        "backfill_login_at",
        last.alias("merged_login_at"),
        F.when(F.col("backfill_login_at").isNotNull() & (F.col("backfill_login_at") == last)
               & ~F.col("last_login_at").eqNullSafe(last), "backfill")
        .otherwise("real")
        .alias("source"),
    )
