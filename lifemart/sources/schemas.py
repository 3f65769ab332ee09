"""Declared schemas of the raw source tables.

Sources are read with these schemas instead of trusting file footers, so type
drift in a feed fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(6, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


POLICY_HOLDERS = _schema(
    ("client_id", LongType()),
    ("full_name", StringType()),
    ("birth_date", DateType()),
    ("sex", StringType()),
    ("national_id", StringType()),
    ("nationality", StringType()),
    ("email", StringType()),
    ("mobile", StringType()),
    ("occupation_code", StringType()),
    ("postcode", StringType()),
    ("address", StringType()),
    ("monthly_income", MONEY),
    ("portal_login", StringType()),
    ("created_on", DateType()),
    ("updated_at", TimestampNTZType()),
)

AGENTS = _schema(
    ("agent_id", LongType()),
    ("full_name", StringType()),
    ("channel", StringType()),
    ("class_code", StringType()),
    ("rank_code", StringType()),
    ("offered_rank", StringType()),
    ("location", StringType()),
    ("joined_on", DateType()),
    ("applied_on", DateType()),
    ("terminated_on", DateType()),
    ("status", StringType()),
    ("birth_date", DateType()),
    ("sex", StringType()),
    ("national_id", StringType()),
    ("email", StringType()),
    ("mobile", StringType()),
    ("award", StringType()),
    ("title", StringType()),
    ("manager_id", LongType()),
    ("remarks", ArrayType(StringType())),
    ("workshop_dates", ArrayType(DateType())),
)

MARGIN_COLUMNS = (
    "margin_agency",
    "margin_agency_affinity",
    "margin_direct",
    "margin_affinity",
    "margin_other",
    "margin_bank",
    "margin_partner_a",
    "margin_partner_b",
)

PLANS = _schema(
    ("plan_id", LongType()),
    ("version", IntegerType()),
    ("plan_name", StringType()),
    ("need", StringType()),
    ("policy_type", StringType()),
    ("kind", StringType()),
    ("single_premium", BooleanType()),
    *[(name, RATE) for name in MARGIN_COLUMNS],
)

MARGIN_HISTORY = _schema(
    ("plan_id", LongType()),
    ("valid_from", DateType()),
    ("quarter", StringType()),
    ("need", StringType()),
    *[(name, RATE) for name in MARGIN_COLUMNS],
)

POLICIES = _schema(
    ("policy_id", LongType()),
    ("owner_id", LongType()),
    ("insured_id", LongType()),
    ("writer_id", LongType()),
    ("co_writer_id", LongType()),
    ("servicer_id", LongType()),
    ("plan_id", LongType()),
    ("status", StringType()),
    ("effective_on", DateType()),
    ("issued_on", DateType()),
    ("first_issued_on", DateType()),
    ("reissued_on", DateType()),
    ("ended_on", DateType()),
    ("expiry_on", DateType()),
    ("term_years", IntegerType()),
    ("pay_mode", IntegerType()),
    ("paid_to", DateType()),
    ("modal_premium", MONEY),
    ("ape", MONEY),
    ("face_amount", MONEY),
    ("channel_code", StringType()),
    ("policy_type", StringType()),
    ("pay_method", StringType()),
    ("restriction", StringType()),
    ("loaded_at", TimestampNTZType()),
)

COVERAGES = _schema(
    ("policy_id", LongType()),
    ("coverage_no", IntegerType()),
    ("kind", StringType()),
    ("plan_id", LongType()),
    ("version", IntegerType()),
    ("insured_id", LongType()),
    ("relationship", StringType()),
    ("status", StringType()),
    ("effective_on", DateType()),
    ("expiry_on", DateType()),
    ("deleted_on", DateType()),
    ("premium", MONEY),
    ("discounted_premium", MONEY),
    ("face_amount", MONEY),
    ("term_years", IntegerType()),
)

POLICY_ROLES = _schema(
    ("policy_id", LongType()),
    ("role", StringType()),
    ("client_id", LongType()),
    ("status", StringType()),
    ("address_type", IntegerType()),
    ("since_on", DateType()),
)

CLAIMS = _schema(
    ("claim_id", LongType()),
    ("policy_id", LongType()),
    ("client_id", LongType()),
    ("occurred_on", DateType()),
    ("received_on", DateType()),
    ("decided_on", DateType()),
    ("status", StringType()),
    ("claimed_amount", MONEY),
    ("approved_amount", MONEY),
    ("loaded_at", TimestampNTZType()),
)

PREMIUM_PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("policy_id", LongType()),
    ("client_id", LongType()),
    ("amount", MONEY),
    ("paid_on", DateType()),
    ("loaded_on", DateType()),
    ("method", StringType()),
)

WEB_HITS = _schema(
    ("hit_id", LongType()),
    ("product", StringType()),
    ("login_id", StringType()),
    ("hit_at", TimestampNTZType()),
    ("logged_at", TimestampNTZType()),
    ("excluded", IntegerType()),
    ("source", StringType()),
    ("visitor_high", StringType()),
    ("visitor_low", StringType()),
    ("visit_number", IntegerType()),
    ("page", StringType()),
    ("host", StringType()),
    ("os_version", StringType()),
    ("user_agent", StringType()),
)

COMMISSION_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("policy_id", LongType()),
    ("coverage_no", IntegerType()),
    ("agent_id", LongType()),
    ("insured_id", LongType()),
    ("plan_id", LongType()),
    ("version", IntegerType()),
    ("account", StringType()),
    ("entry_code", StringType()),
    ("extract_type", StringType()),
    ("side", StringType()),
    ("amount", MONEY),
    ("posted_on", DateType()),
)

MODEL_SCORES = _schema(
    ("entity_id", LongType()),
    ("entity_kind", StringType()),
    ("model", StringType()),
    ("period", DateType()),
    ("score", RATE),
    ("decile", IntegerType()),
    ("scored_at", TimestampNTZType()),
)

# What codes stand for, in one table for all fields.
CODE_LABELS = _schema(("field", StringType()), ("code", StringType()), ("label", StringType()))

# Features of clients and agents as they were at each month-end.
MONTHLY_IMAGES = _schema(
    ("entity_id", LongType()),
    ("entity_kind", StringType()),
    ("period", DateType()),
    ("city", StringType()),
    ("address", StringType()),
    ("occupation_code", StringType()),
    ("life_stage", StringType()),
    ("rank_code", StringType()),
)

# Entries of smaller systems: service registrations, campaigns, training, the former portal.
SYSTEM_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("kind", StringType()),
    ("party_id", LongType()),
    ("code", StringType()),
    ("value", StringType()),
    ("entered_at", TimestampNTZType()),
)

APPLICATION_ANSWERS = _schema(
    ("application_id", LongType()),
    ("application_type", StringType()),
    ("question_code", StringType()),
    ("answer", StringType()),
)

# Geographic code table: one row per province code.
NATION = _schema(
    ("n_nationkey", IntegerType()),
    ("n_name", StringType()),
    ("n_regionkey", IntegerType()),
)

SOURCE_SCHEMAS = {
    "policy_holders": POLICY_HOLDERS,
    "agents": AGENTS,
    "plans": PLANS,
    "margin_history": MARGIN_HISTORY,
    "policies": POLICIES,
    "coverages": COVERAGES,
    "policy_roles": POLICY_ROLES,
    "claims": CLAIMS,
    "premium_payments": PREMIUM_PAYMENTS,
    "web_hits": WEB_HITS,
    "commission_entries": COMMISSION_ENTRIES,
    "model_scores": MODEL_SCORES,
    "code_labels": CODE_LABELS,
    "monthly_images": MONTHLY_IMAGES,
    "system_entries": SYSTEM_ENTRIES,
    "application_answers": APPLICATION_ANSWERS,
    "nation": NATION,
}
