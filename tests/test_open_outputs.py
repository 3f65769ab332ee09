"""Outputs without a reference query, checked against brute-force Python over the smallest data folder."""

import datetime as dt
import math

import pytest

from lifemart import jobs

AS_OF = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return str(data_dir / "sf0.001")


def _current(spark, root):
    rows = spark.read.parquet(f"{root}/policies.parquet").collect()
    best = {}
    for r in rows:
        if r.policy_id not in best or r.loaded_at > best[r.policy_id].loaded_at:
            best[r.policy_id] = r
    return best


def test_rank_jump_brute_force(spark, sf0001):
    agents = {r.agent_id: r for r in spark.read.parquet(f"{sf0001}/agents.parquet").collect()}

    def g(code):
        if code is None or not code[1:].isdigit():
            return None
        x = 60 + int(code[1:])
        return x if x < 70 else 10 * (x - 70) + 70

    for r in jobs.agent_rank_jump(spark, sf0001).collect():
        a = agents[r.agent_id]
        if a.channel != "Agency":
            assert r.rank_jump == 0.0
        else:
            cur, off = g(a.rank_code), g(a.offered_rank)
            expected = None if cur is None or off is None else (cur - off) / 10
            assert r.rank_jump == expected


def test_holdings_policy_counts_brute_force(spark, sf0001):
    cur = _current(spark, sf0001)
    covs = spark.read.parquet(f"{sf0001}/coverages.parquet").collect()
    live_cov_policies = {c.policy_id for c in covs if c.effective_on <= AS_OF}
    expected = {}
    for p in cur.values():
        if p.policy_id in live_cov_policies:
            expected.setdefault(p.owner_id, set()).add(p.policy_id)
    got = {r.owner_id: r.policies for r in jobs.customer_holdings(spark, sf0001).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_recency_brute_force(spark, sf0001):
    cur = _current(spark, sf0001)
    last = {}
    for p in cur.values():
        if p.effective_on <= AS_OF:
            last[p.owner_id] = max(last.get(p.owner_id, p.effective_on), p.effective_on)
    got = {r.owner_id: r.months_since_purchase for r in jobs.customer_recency(spark, sf0001).collect()}
    assert got == {o: (AS_OF - d).days // 30 for o, d in last.items()}


def test_sales_facts_brute_force(spark, sf0001):
    cur = _current(spark, sf0001)
    seen = {}
    for c in spark.read.parquet(f"{sf0001}/coverages.parquet").collect():
        if c.effective_on <= AS_OF and c.policy_id in cur:
            seen[(c.policy_id, c.coverage_no)] = c
    got = {(r.policy_id, r.coverage_no): r for r in jobs.coverage_sales_facts(spark, sf0001).collect()}
    assert set(got) == set(seen)
    for key, c in seen.items():
        mode = cur[c.policy_id].pay_mode
        want = None if not mode else float(c.premium) * 12 / mode
        have = got[key].ape
        assert (want is None and have is None) or math.isclose(float(have), want, rel_tol=1e-9, abs_tol=1e-6)


def test_agent_profile_brute_force(spark, sf0001):
    agents = spark.read.parquet(f"{sf0001}/agents.parquet").collect()
    got = {r.agent_id: r for r in jobs.agent_profile(spark, sf0001).collect()}
    assert set(got) == {a.agent_id for a in agents if a.joined_on <= AS_OF}
    for a in agents:
        if a.agent_id not in got:
            continue
        end = a.terminated_on if a.terminated_on is not None and a.terminated_on <= AS_OF else AS_OF
        assert got[a.agent_id].tenure_months == (end - a.joined_on).days // 30
