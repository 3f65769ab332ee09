"""Runnable jobs: each reads the source tables under a data root and returns one result DataFrame.

Every job has the signature ``job(spark, root, as_of=DEFAULT_AS_OF)`` (jobs
that do not depend on a reporting date take no ``as_of``). They are thin:
open the tables, pick the current policy view the result is defined on, and
call the DataFrame function that does the work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifemart.config import DEFAULT_AS_OF
from lifemart.functions.dates import day_after
from lifemart.plans import agent_performance as perf
from lifemart.plans import agent_rfm as rfm
from lifemart.plans import customer_profile as prof
from lifemart.plans import customer_value as val
from lifemart.models import lapse as lapse_model
from lifemart.models import segments
from lifemart.plans import approximate, batch, contacts, households, images, portfolio, quality, references, retention
from lifemart.plans import scorecards, settlement, teams
from lifemart.sources import ingest
from lifemart.plans.snapshots import policy_month_image, write_policy_month
from lifemart.sources.files import write_bucketed_table
from lifemart.sources.snapshots import latest_scores, scan_snapshot
from lifemart.operators.joins import attach_features
from lifemart.operators.staging import run_folder, stage
from lifemart.sources.tables import SourceTables, table_path
from lifemart.streaming import incremental


def _open(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)


def _current(t: SourceTables) -> DataFrame:
    return ingest.current_policies(t.policies)


# Sources and ingestion ---------------------------------------------------


def policy_current_state(spark, root) -> DataFrame:
    """Upsert the policy feed into a fresh versioned current table and read the committed version back."""
    t = _open(spark, root)
    table = os.path.join(run_folder(spark, "policy_current_state"), "current_policies")
    ingest.upsert_current_policies(spark, t.policies, table)
    return ingest.read_current_table(spark, table).select(*t.policies.columns)


def policy_month_snapshot(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the month image into a fresh image table (replacing only that month) and read the month back."""
    t = _open(spark, root)
    path = os.path.join(run_folder(spark, "policy_month_snapshot"), "policy_images")
    write_policy_month(t.policies, as_of, path)
    image = scan_snapshot(spark, path, as_of)
    return image.select(*policy_month_image(t.policies, as_of).columns)


def hit_validation_quarantine(spark, root) -> DataFrame:
    """Write valid and quarantined hits as two tables and return both, read back, as one."""
    t = _open(spark, root)
    checked = ingest.validate_hits(t.web_hits)
    folder = run_folder(spark, "hit_validation_quarantine")
    valid, quarantined = os.path.join(folder, "valid_hits"), os.path.join(folder, "quarantined_hits")
    ingest.write_hit_split(checked, valid, quarantined)
    # With their schema given, tables without a single row read as empty.
    read = spark.read.schema(checked.schema)
    return read.parquet(valid).unionByName(read.parquet(quarantined))


def payment_ingest_dedup(spark, root) -> DataFrame:
    """Write the de-duplicated receipts and read them back."""
    cleaned = ingest.clean_payments(_open(spark, root).premium_payments)
    path = os.path.join(run_folder(spark, "payment_ingest_dedup"), "payments")
    ingest.write_payments(cleaned, path)
    return spark.read.parquet(path).select(*cleaned.columns)


def score_snapshot_with_fallback(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_scores(_open(spark, root).model_scores, as_of)


# Portfolio over time ------------------------------------------------------


def _current_as_of(t: SourceTables, as_of) -> DataFrame:
    return ingest.current_policies(t.policies, as_of)


def inforce_movement(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return portfolio.inforce_movement(_current_as_of(_open(spark, root), as_of), as_of)


def premium_income_forecast(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return portfolio.premium_income_forecast(_current_as_of(t, as_of), t.plans, t.model_scores, as_of)


def vip_tier_migration(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return portfolio.vip_tier_migration(_current_as_of(_open(spark, root), as_of), as_of)


def lapse_score_backtest(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return portfolio.lapse_score_backtest(t.model_scores, _current_as_of(t, as_of), as_of)


def policy_version_history(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the loads known by ``as_of`` as a history table, merge the whole feed into it and read the versions."""
    policies = _open(spark, root).policies
    table = os.path.join(run_folder(spark, "policy_version_history"), "policy_loads")
    ingest.merge_policy_loads(spark, policies.where(F.col("loaded_at") < day_after(as_of)), table)
    ingest.merge_policy_loads(spark, policies, table)
    return portfolio.policy_versions(ingest.read_policy_loads(spark, table))


# Customer profile --------------------------------------------------------


def customer_address(spark, root) -> DataFrame:
    t = _open(spark, root)
    return prof.customer_address(t.policy_holders, t.policy_roles, t.nation)


def last_terminated_policy(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.last_terminated_policy(_current(_open(spark, root)), as_of)


def latest_policy(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.latest_policy(_current(_open(spark, root)), as_of)


def first_policy(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.first_policy(_current(_open(spark, root)), as_of)


def portal_activity(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return prof.portal_activity(t.policy_holders, prof.web_activity(t.web_hits, as_of))


def app_activity(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return prof.app_activity(t.policy_holders, prof.web_activity(t.web_hits, as_of))


def dependant_count(spark, root) -> DataFrame:
    return prof.dependant_count(_open(spark, root).policy_roles)


def customer_policy_summary(spark, root) -> DataFrame:
    t = _open(spark, root)
    return prof.customer_policy_summary(t.policy_roles, _current(t))


def customer_lifecycle(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    summary = prof.customer_policy_summary(t.policy_roles, _current(t))
    return prof.customer_lifecycle(t.policy_holders, summary, as_of)


def customer_profile_month_end(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    activity = stage(prof.web_activity(t.web_hits, as_of))
    return batch.build_output("customer_profile", t, stage(_current_as_of(t, as_of)), activity, as_of)


def customer_services(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return contacts.customer_services(t.policy_holders, t.code_labels, t.system_entries, as_of)


def customer_segment_flags(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return images.customer_segment_flags(t.monthly_images, t.policy_holders, as_of)


def questionnaire_income(spark, root) -> DataFrame:
    """Income stated on application forms, together with the income that clients declared."""
    t = _open(spark, root)
    return contacts.customer_income(contacts.questionnaire_income(t.application_answers, t.code_labels), t.policy_holders)


def legacy_portal_activity(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return contacts.legacy_portal_activity(_open(spark, root).system_entries, as_of)


def household_portfolio(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return households.household_portfolio(_current_as_of(t, as_of), t.coverages, as_of)


def digital_retention(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return retention.digital_retention(_open(spark, root).web_hits, as_of)


# Agent RFM ---------------------------------------------------------------


def agent_rank_spells(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return images.agent_rank_spells(t.monthly_images, t.agents, as_of)


def agent_scorecard_changes(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write two months of scorecards into a fresh bucketed table and compare them agent by agent."""
    folder, ends = run_folder(spark, "agent_scorecard_changes"), scorecards.month_ends(as_of, 2)
    name = f"scorecards_{folder[-32:]}"
    cards = scorecards.agent_scorecards(_open(spark, root).policies, ends)
    write_bucketed_table(cards, name, os.path.join(folder, "scorecards"), "writer_id", key="month_end")
    return scorecards.scorecard_changes(spark.table(name), ends)


def agent_training(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return contacts.agent_training(t.system_entries, t.code_labels, as_of)


def agent_scorecard_backfill(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the scorecards of the last twelve month-ends into a fresh history table and read them back."""
    path = os.path.join(run_folder(spark, "agent_scorecard_backfill"), "scorecards")
    loads, ends = _open(spark, root).policies, scorecards.month_ends(as_of)
    scorecards.backfill_scorecards(spark, loads, path, ends)
    expected = scorecards.agent_scorecards(loads, ends)
    return spark.read.schema(expected.schema).parquet(path).select(*expected.columns)


def status_as_of(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.status_as_of(ingest.current_policies(t.policies, as_of), as_of)


def agent_violations(spark, root) -> DataFrame:
    return rfm.agent_violations(_open(spark, root).agents)


def agent_rank_jump(spark, root) -> DataFrame:
    return rfm.agent_rank_jump(_open(spark, root).agents)


def agent_profile(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    ranks = images.present_ranks(t.monthly_images, t.agents, as_of).drop("rank_code")
    return attach_features(rfm.agent_profile(t.agents, as_of), [ranks], "agent_id")


def agent_activeness(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm.agent_activeness(_current(_open(spark, root)), as_of)


def agent_sales(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_sales(_current(t), t.coverages, as_of)


def agent_first_year_commission(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_first_year_commission(_current(t), t.coverages, t.commission_entries, as_of)


def agent_sales_outcomes(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_sales_outcomes(_current(t), t.coverages, t.plans, as_of)


def team_sales_rollup(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return teams.team_sales_rollup(t.agents, rfm.agent_sales(_current(t), t.coverages, as_of))


def agent_need_breadth(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_need_breadth(_current(t), t.coverages, t.plans, as_of)


def policy_commissions(spark, root) -> DataFrame:
    t = _open(spark, root)
    return rfm.policy_commissions(t.commission_entries, t.plans)


def customer_relationship(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.customer_relationship(ingest.current_policies(t.policies, as_of), as_of)


def agent_book(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_book(ingest.current_policies(t.policies, as_of), as_of)


def agent_lapsed_customers(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_lapsed_customers(_current(t), t.coverages, as_of)


def agent_maturing_customers(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_maturing_customers(_current(t), t.coverages, as_of)


def agent_claiming_customers(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_claiming_customers(_current(t), t.claims, as_of)


def agent_new_customers(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.agent_new_customers(ingest.current_policies(t.policies, as_of), as_of)


def agent_upsell(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm.agent_upsell(_current(_open(spark, root)), as_of)


def customer_state_timeline(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm.customer_state_timeline(_current(_open(spark, root)), as_of)


def winback_policies(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm.winback_policies(_current(_open(spark, root)), as_of)


def agent_winback(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm.agent_winback(rfm.winback_policies(_current(_open(spark, root)), as_of))


def serviced_policy_facts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    commissions = rfm.policy_commissions(t.commission_entries, t.plans)
    return rfm.serviced_policy_facts(_current(t), commissions, as_of)


def coverage_sales_facts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return rfm.coverage_sales_facts(_current(t), t.coverages, t.policy_roles, t.plans, t.commission_entries, as_of)


def agent_rfm_month_end(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return batch.build_output("agent_rfm", t, stage(_current_as_of(t, as_of)), None, as_of)


# Customer value ----------------------------------------------------------


def agent_tier_flags(spark, root) -> DataFrame:
    return val.agent_tier_flags(_open(spark, root).agents)


def premium_schedule(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.premium_schedule(_current(_open(spark, root)), as_of)


def coverage_nbv(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.coverage_nbv(_current(t), t.coverages, t.agents, t.plans, t.margin_history, as_of)


def pure_agency_owners(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.pure_agency_owners(_current(t), t.agents, as_of)


def orphan_status(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.orphan_status(_current(t), t.agents, as_of)


def inactive_owners(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.inactive_owners(val.owner_rollup(_current(_open(spark, root)), as_of))


def owner_exposure(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.owner_exposure(val.owner_rollup(_current(_open(spark, root)), as_of))


def best_propensity(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.best_propensity(_open(spark, root).model_scores, as_of)


def owner_is_agent(spark, root) -> DataFrame:
    t = _open(spark, root)
    return val.owner_is_agent(_current(t), t.policy_holders, t.agents)


def family_flags(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.family_flags(_current(t), t.coverages, as_of)


def first_two_products(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.first_two_products(_current(_open(spark, root)), as_of)


def _policy_ltv(t: SourceTables, as_of) -> DataFrame:
    cur = _current(t)
    detail = val.coverage_nbv_detail(cur, t.coverages, t.agents, t.plans, t.margin_history, as_of)
    return val.policy_ltv(detail, val.premium_schedule(cur, as_of), cur)


def policy_ltv(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _policy_ltv(_open(spark, root), as_of)


def risk_adjusted_ltv(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.risk_adjusted_ltv(_policy_ltv(t, as_of), t.claims, t.model_scores, as_of)


def vip_segment(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.vip_segment(val.owner_rollup(_current(_open(spark, root)), as_of))


def adjusted_income(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.adjusted_income(t.policy_holders, _current(t), as_of)


def payment_timeliness(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.payment_timeliness(_current(t), t.premium_payments, as_of)


def annual_payments(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return val.annual_payments(_open(spark, root).premium_payments, as_of)


def value_deciles(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    cur = _current(t)
    owners = val.in_force_policies(cur, as_of).select("owner_id").distinct()
    income = val.adjusted_income(t.policy_holders, cur, as_of)
    risk = val.risk_adjusted_ltv(_policy_ltv(t, as_of), t.claims, t.model_scores, as_of)
    return val.value_deciles(owners, income, val.owner_value(risk, cur))


def protection_gap(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    cur = _current(t)
    income = val.adjusted_income(t.policy_holders, cur, as_of)
    return val.protection_gap(val.owner_rollup(cur, as_of), income, t.policy_roles)


def customer_holdings(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    cur = _current(t)
    detail = val.coverage_nbv_detail(cur, t.coverages, t.agents, t.plans, t.margin_history, as_of)
    return val.customer_holdings(detail, cur, t.agents, val.owner_rollup(cur, as_of), as_of)


def owner_servicing_profile(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return val.owner_servicing_profile(_current(t), t.coverages, t.agents, as_of)


def customer_lifetime_value(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    cur = stage(_current(t))
    detail = val.coverage_nbv_detail(cur, t.coverages, t.agents, t.plans, t.margin_history, as_of)
    ltv = stage(val.policy_ltv(detail, val.premium_schedule(cur, as_of), cur))
    risk = val.risk_adjusted_ltv(ltv, t.claims, t.model_scores, as_of)
    owners = val.pure_agency_owners(cur, t.agents, as_of)
    return val.customer_lifetime_value(owners, ltv, risk, cur, t.model_scores, as_of)


def customer_recency(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    activity = stage(prof.web_activity(t.web_hits, as_of))
    portal = prof.portal_activity(t.policy_holders, activity)
    app = prof.app_activity(t.policy_holders, activity)
    return val.customer_recency(val.owner_rollup(_current(t), as_of), portal, app, as_of)


def customer_value_month_end(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    activity = stage(prof.web_activity(t.web_hits, as_of))
    return batch.build_output("customer_value", t, stage(_current_as_of(t, as_of)), activity, as_of)


# Agent performance -------------------------------------------------------


def agent_roster(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return perf.agent_roster(_open(spark, root).agents, as_of)


def agent_workshops(spark, root) -> DataFrame:
    return perf.agent_workshops(_open(spark, root).agents)


def adjusted_ape(spark, root) -> DataFrame:
    t = _open(spark, root)
    return perf.adjusted_ape(_current(t), t.coverages, t.plans)


def policy_relationship(spark, root) -> DataFrame:
    t = _open(spark, root)
    return perf.policy_relationship_detail(_current(t), t.coverages, t.policy_holders)


def repeat_sales(spark, root) -> DataFrame:
    return perf.repeat_sales(_current(_open(spark, root)))


def sales_nbv(spark, root) -> DataFrame:
    t = _open(spark, root)
    return perf.sales_nbv(_current(t), t.coverages, t.plans, t.margin_history)


def _facts(t: SourceTables, as_of):
    roster = perf.agent_roster(t.agents, as_of)
    return roster, perf.performance_facts(_current(t), t.coverages, t.plans, t.margin_history, as_of)


def agent_value_kpis(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster, facts = _facts(_open(spark, root), as_of)
    return perf.agent_value_kpis(facts, roster, as_of)


def agent_volume_kpis(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster, facts = _facts(_open(spark, root), as_of)
    return perf.agent_volume_kpis(facts, roster, as_of)


def agent_quality_ratios(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return perf.agent_quality_ratios(_current(t), perf.agent_roster(t.agents, as_of), as_of)


def agent_attrition_kpis(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return perf.agent_attrition_kpis(_current(t), perf.agent_roster(t.agents, as_of), as_of)


def agent_ticket_size(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster, facts = _facts(_open(spark, root), as_of)
    return perf.agent_ticket_size(
        perf.value_wide(facts, roster, as_of), perf.volume_wide(facts, roster, as_of), roster
    )


def agent_diversity_kpis(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    roster, facts = _facts(t, as_of)
    rels = perf.policy_relationship_detail(_current(t), t.coverages, t.policy_holders)
    return perf.agent_diversity_kpis(facts, rels, roster, as_of)


def agent_rider_repeat_kpis(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    roster, facts = _facts(t, as_of)
    return perf.agent_rider_repeat_kpis(facts, perf.repeat_sales(_current(t)), roster, as_of)


def agent_persistency(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return perf.agent_persistency(_current(t), perf.agent_roster(t.agents, as_of), as_of)


def monthly_sales_vs_peers(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster, facts = _facts(_open(spark, root), as_of)
    return perf.monthly_sales_vs_peers(facts, roster, as_of)


def product_mix_vs_peers(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster, facts = _facts(_open(spark, root), as_of)
    return perf.product_mix_vs_peers(facts, roster, as_of)


def agent_claim_kpis(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return perf.agent_claim_kpis(t.claims, _current(t), perf.agent_roster(t.agents, as_of), as_of)


def lapse_watchlist(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return perf.lapse_watchlist(t.model_scores, _current(t), perf.agent_roster(t.agents, as_of), as_of)


def product_recommendations(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return perf.product_recommendations(_open(spark, root).model_scores, as_of)


def cross_sell_leads(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    recs = perf.product_recommendations(t.model_scores, as_of)
    return perf.cross_sell_leads(t.model_scores, _current(t), recs, as_of)


def agent_tier_progress(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster, facts = _facts(_open(spark, root), as_of)
    return perf.agent_tier_progress(roster, perf.value_wide(facts, roster, as_of))


def agent_performance_month_end(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return batch.build_output("agent_performance", t, stage(_current_as_of(t, as_of)), None, as_of)


def campaign_response(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    sales = val.coverage_nbv_detail(_current_as_of(t, as_of), t.coverages, t.agents, t.plans, t.margin_history, as_of)
    return contacts.campaign_response(t.policy_holders, t.system_entries, sales, as_of)


def instalment_settlement(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return settlement.instalment_settlement(_current_as_of(t, as_of), t.plans, t.premium_payments, as_of)


# Reconciliation ----------------------------------------------------------

SOURCE_TABLES = (
    "policy_holders",
    "agents",
    "plans",
    "margin_history",
    "policies",
    "coverages",
    "policy_roles",
    "claims",
    "premium_payments",
    "web_hits",
    "commission_entries",
    "model_scores",
)


def broken_references(spark, root) -> DataFrame:
    t = _open(spark, root)
    names = {name for name, _ in references.REFERENCES} | {n for used in references.REFERENCES.values() for n in used}
    return references.broken_references({name: t.read(name) for name in sorted(names)})


def duplicate_policy_keys(spark, root) -> DataFrame:
    return quality.duplicate_policy_keys(_open(spark, root).policies)


def control_totals(spark, root) -> DataFrame:
    t = _open(spark, root)
    return quality.control_totals({name: t.read(name) for name in SOURCE_TABLES})


def premium_profile(spark, root) -> DataFrame:
    return quality.premium_profile(_open(spark, root).policies)


# Streams, approximations, models and the month-end run -----------------


def stream_source(root: str, name: str) -> str:
    """Path that a file stream reads for table ``name``: its folder, or a pattern matching its single file."""
    path = table_path(root, name)
    if os.path.isfile(path):
        return os.path.join(root, f"{name}[.]parquet")
    return path


def portal_activity_stream(spark, root) -> DataFrame:
    state = run_folder(spark, "portal_activity_stream")
    incremental.run_portal_activity_stream(spark, stream_source(root, "web_hits"), state)
    return incremental.portal_activity_table(spark, _open(spark, root).policy_holders, state)


def payment_stream_daily_totals(spark, root) -> DataFrame:
    state = run_folder(spark, "payment_stream_daily_totals")
    incremental.run_payment_stream(spark, stream_source(root, "premium_payments"), state)
    return incremental.payment_daily_totals_table(spark, state)


def approx_daily_active_logins(spark, root) -> DataFrame:
    return approximate.approx_daily_active_logins(_open(spark, root).web_hits)


def approx_value_quantiles(spark, root) -> DataFrame:
    return approximate.approx_value_quantiles(_open(spark, root).policies)


def month_end_batch(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return batch.run_month_end(spark, root, run_folder(spark, "month_end_batch"), as_of)


def lapse_risk_model(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    return lapse_model.lapse_risk_scores(
        t.policies, t.coverages, t.policy_holders, t.agents, t.premium_payments, as_of
    )


def customer_value_clusters(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _open(spark, root)
    cur = _current(t)
    live = val.in_force_policies(cur, as_of)
    owners = live.select("owner_id").distinct()
    income = val.adjusted_income(t.policy_holders, cur, as_of)
    owner_ltv = (
        _policy_ltv(t, as_of).join(live.select("policy_id", "owner_id"), "policy_id").groupBy("owner_id").agg(
            F.sum("ltv").alias("ltv")
        )
    )
    holdings = live.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("face_amount").alias("face")
    )
    activity = stage(prof.web_activity(t.web_hits, as_of))
    portal = prof.portal_activity(t.policy_holders, activity)
    app = prof.app_activity(t.policy_holders, activity)
    return segments.value_segments(segments.owner_features(owners, income, owner_ltv, holdings, portal, app))
