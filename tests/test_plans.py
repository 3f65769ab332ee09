"""Plan checks: no Python evaluation, no cartesian products, exchanges only where expected."""

import pytest

from lifemart import jobs

HEAVY = [
    "agent_performance_month_end",
    "customer_value_month_end",
    "agent_rfm_month_end",
    "customer_profile_month_end",
    "agent_volume_kpis",
    "value_deciles",
    "portal_activity",
    "coverage_nbv",
    "sales_nbv",
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_are_pruned_and_filtered(spark, sf001):
    df = jobs.agent_roster(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), IsNotNull(status)" in plan or "EqualTo(channel,Agency)" in plan
    assert "remarks" not in plan


def test_best_row_uses_partial_group_limit(spark, sf001):
    plan = _plan(jobs.latest_policy(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_customer_value_joins_few_blocks_at_once(spark, sf001):
    """Each block joined in a stage takes memory in every task, so eighteen at once would be too many."""
    plan = jobs.customer_value_month_end(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Join LeftOuter, (owner_id#") <= 4


HOT_KEYS = ("owner_id", "login", "writer_id", "servicer_id", "client_id")


@pytest.mark.parametrize(
    "name", ["customer_profile_month_end", "customer_value_month_end", "agent_rfm_month_end", "portal_activity"]
)
def test_no_full_window_over_hot_keys(spark, sf001, name):
    """Windows partitioned by a hot key only run behind a partial group limit (top-k), never over all rows."""
    import re

    plan = _plan(getattr(jobs, name)(spark, sf001))
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[([^\]]*)\], \[", line)
        if not m:
            continue
        keys = [k.split("#")[0].strip() for k in m.group(1).split(",")]
        if any(k in HOT_KEYS for k in keys):
            assert "row_number()" in line, f"{name}: {line.strip()[:200]}"
            assert "WindowGroupLimit" in plan
