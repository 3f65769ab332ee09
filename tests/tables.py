"""Builders for small source tables used by hand-computed test cases.

Every row is invented for the tests; columns left out are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lifemart.sources.schemas import SOURCE_SCHEMAS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def m(x) -> Decimal:
    return Decimal(str(x))


def table(spark, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def policy(**kw) -> dict:
    base = {
        "policy_id": 1,
        "owner_id": 100,
        "insured_id": 100,
        "writer_id": 7,
        "servicer_id": 7,
        "plan_id": 1,
        "status": "1",
        "effective_on": d("2000-01-01"),
        "issued_on": d("2000-01-05"),
        "expiry_on": d("2030-01-01"),
        "term_years": 10,
        "pay_mode": 12,
        "modal_premium": m(100),
        "ape": m(100),
        "face_amount": m(1000),
        "channel_code": "AG",
        "policy_type": "T1",
        "loaded_at": ts("2000-01-06 00:00:00"),
    }
    base.update(kw)
    return base


def coverage(**kw) -> dict:
    base = {
        "policy_id": 1,
        "coverage_no": 0,
        "kind": "B",
        "plan_id": 1,
        "version": 1,
        "insured_id": 100,
        "relationship": "01",
        "status": "1",
        "effective_on": d("2000-01-01"),
        "expiry_on": d("2030-01-01"),
        "premium": m(100),
        "face_amount": m(1000),
        "term_years": 10,
    }
    base.update(kw)
    return base


def plan(**kw) -> dict:
    base = {
        "plan_id": 1,
        "version": 1,
        "plan_name": "plan",
        "need": "life",
        "policy_type": "T1",
        "kind": "B",
        "single_premium": False,
        "margin_agency": m("0.5"),
    }
    base.update(kw)
    return base


def agent(**kw) -> dict:
    base = {
        "agent_id": 7,
        "full_name": "Agent Seven",
        "channel": "Agency",
        "class_code": "01",
        "status": "1",
        "joined_on": d("1990-01-01"),
        "sex": "M",
        "national_id": "A7",
        "workshop_dates": [],
    }
    base.update(kw)
    return base
