"""Versions, commissions, lifetime value and month-end rules on small invented rows and by invariants."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from lifemart import jobs
from lifemart.plans.agent_performance import agent_attrition_kpis, value_wide
from lifemart.plans.agent_rfm import coverage_commissions
from lifemart.plans.batch import run_month_end
from lifemart.plans.portfolio import policy_versions
from lifemart.plans.teams import team_sales_rollup
from lifemart.sources import ingest


def test_policy_versions_and_merging_feeds(spark, scratch):
    at = lambda month: dt.datetime(2026, month, 1)
    first = [(1, at(1), "1", None, 5, 10), (2, at(1), "1", None, None, 10)]
    late = [(1, at(4), "B", dt.date(2026, 3, 1), 5, 10), (1, at(2), "1", None, 5, 10), *first]
    schema = "policy_id long, loaded_at timestamp_ntz, status string, ended_on date, servicer_id long, plan_id long"
    table = os.path.join(scratch, "loads")
    assert ingest.read_policy_loads(spark, table) is None
    for feed in (first, late, late):
        ingest.merge_policy_loads(spark, spark.createDataFrame(feed, schema), table)
    # Each feed writes only what it brings.
    assert [spark.read.parquet(f"{table}/version={n}").count() for n in (1, 2, 3)] == [2, 2, 0]
    rows = policy_versions(ingest.read_policy_loads(spark, table)).orderBy("policy_id", "known_from").collect()
    got = [(r.policy_id, r.version_no, r.known_to, r.previous_status, r.is_changed, r.is_current) for r in rows]
    assert got == [
        (1, 1, at(2), None, 0, 0),
        (1, 2, at(4), "1", 0, 0),
        (1, 3, None, "1", 1, 1),
        (2, 1, None, None, 0, 1),
    ]


def test_unfinished_versions_do_not_count(spark, scratch):
    table = os.path.join(scratch, "loads")
    feed = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "1")], "policy_id long, loaded_at timestamp_ntz, status string")
    assert ingest.merge_policy_loads(spark, feed, table) == 1
    os.makedirs(os.path.join(table, "version=2"))
    assert ingest.read_policy_loads(spark, table).count() == 1


def test_commission_is_credited_once(spark):
    # One policy with two riders on the same plan, sold by agent 7.
    facts = spark.createDataFrame(
        [(1, 0, 5, 100, 1, 7), (1, 1, 5, 200, 1, 7), (1, 2, 5, 200, 1, 7)],
        "policy_id long, coverage_no int, insured_id long, plan_id long, version int, writer_id long",
    )
    entry = lambda i, plan, amount, side="D", kind="N", agent=7: (i, 1, agent, 5, plan, 1, "first_year", "commission", kind, side, amount)
    rows = [entry(1, 200, 10.0), entry(1, 200, 10.0), entry(2, 200, 4.0, "C"), entry(3, 200, 99.0, kind="Z"), entry(4, 100, 1.0)]
    rows += [entry(5, 100, 50.0, agent=8), entry(6, 300, 50.0)]
    names = "entry_id policy_id agent_id insured_id plan_id version account entry_code extract_type side amount".split()
    entries = spark.createDataFrame(rows, names).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    entries = entries.withColumn("version", F.col("version").cast("int"))
    got = {(r.policy_id, r.coverage_no): r.fyc for r in coverage_commissions(facts, entries).collect()}
    assert got == {(1, 0): Decimal("1.00"), (1, 1): Decimal("6.00")}


def test_attrition_rows_need_a_lost_policy(spark):
    policies = [(1, "1"), (1, "7"), (2, "B"), (2, "1"), (3, "N")]
    current = spark.createDataFrame(policies, "writer_id long, status string")
    current = current.withColumn("effective_on", F.lit("2026-12-05").cast("date"))
    roster = spark.createDataFrame([(1,), (2,)], "agent_id long")
    rows = agent_attrition_kpis(current, roster, "2026-12-31").collect()
    assert {(r.writer_id, r.not_taken, r.rejected, r.lapsed) for r in rows} == {(2, 0, 0, 1)}


def test_facts_are_summed_before_the_roster_is_joined(spark):
    """With broadcasts and adaptive execution off, rows of one agent are combined on both sides of a shuffle."""
    facts = spark.range(1000).select(
        (F.col("id") % 3).alias("writer_id"), F.lit("2026-12-05").cast("date").alias("effective_on"),
        F.lit(1).cast("decimal(18,2)").alias("credit"), F.lit(1).cast("decimal(18,2)").alias("nbv"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df = value_wide(facts, spark.range(5).withColumnRenamed("id", "agent_id"), "2026-12-31")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    lines = plan.splitlines()
    first = lambda text: next(i for i, line in enumerate(lines) if text in line)
    assert first("Join") < first("Exchange hashpartitioning(writer_id") < first("partial_sum")


def teams_by_hand(managers, ape):
    """Per manager: direct reports, team size, levels and the team's APE, by walking up from everyone."""
    steps = {}
    for agent in managers:
        at, walked = agent, 0
        while (up := managers[at]) in managers and up != at and up != agent and (up, agent) not in steps:
            at, walked = up, walked + 1
            steps[up, agent] = walked
    teams = {}
    for (manager, agent), walked in steps.items():
        teams.setdefault(manager, []).append((walked, ape.get(agent, 0)))
    return {
        manager: (sum(w == 1 for w, _ in team), len(team), max(w for w, _ in team), sum(a for _, a in team))
        for manager, team in teams.items()
    }


def rolled_up(spark, managers, ape):
    agents = spark.createDataFrame(list(managers.items()), "agent_id long, manager_id long")
    sales = [(agent, horizon, Decimal(own)) for agent, own in ape.items() for horizon in ("12m", "3m")]
    sales = spark.createDataFrame(sales, "writer_id long, horizon string, issued_ape decimal(38,6)")
    return {row[0]: tuple(row[1:]) for row in team_sales_rollup(agents, sales).collect()}


def test_teams_end_in_circles(spark):
    # 1 leads 2 and 3; 3 leads 4; 5, 6 and 7 lead each other in a circle; 8 names itself, 9 nobody known.
    managers = {1: None, 2: 1, 3: 1, 4: 3, 5: 6, 6: 7, 7: 5, 8: 8, 9: 99}
    expected = {1: (2, 3, 2, 9), 3: (1, 1, 1, 4), 5: (1, 2, 2, 13), 6: (1, 2, 2, 12), 7: (1, 2, 2, 11)}
    ape = {agent: agent for agent in managers}
    assert teams_by_hand(managers, ape) == expected
    assert rolled_up(spark, managers, ape) == expected


def test_teams_equal_a_walk_up_from_everyone(spark):
    # Random managers make several circles with trees below them; the rest are trees.
    rng = random.Random(5)
    managers = {i: rng.choice([None, *range(60)]) if i < 60 else rng.randrange(i) for i in range(200)}
    # A long circle of its own, with a line of agents below one member.
    managers |= {300 + i: 300 + (i + 1) % 11 for i in range(11)} | {400 + i: 399 + i if i else 304 for i in range(9)}
    ape = {i: rng.randrange(1000) for i in managers if i % 3}
    assert rolled_up(spark, managers, ape) == teams_by_hand(managers, ape)


def test_a_chain_of_ten_thousand_managers(spark):
    last = 10_000
    got = rolled_up(spark, {i: i - 1 if i else None for i in range(last + 1)}, {last: 5})
    assert got == {i: (1, last - i, last - i, 5) for i in range(last)}


def test_lifetime_value_sums_the_policy_tables(spark, sf001):
    ltv = jobs.policy_ltv(spark, sf001).toPandas().set_index("policy_id")
    risk = jobs.risk_adjusted_ltv(spark, sf001).toPandas().set_index("policy_id")
    owners = jobs.policy_current_state(spark, sf001).select("policy_id", "owner_id", "term_years").toPandas()
    both = ltv.join(risk).join(owners.set_index("policy_id"))
    pure = {row.owner_id for row in jobs.pure_agency_owners(spark, sf001).collect()}
    expected = both[both.owner_id.isin(pure)].groupby("owner_id").agg(
        ltv=("ltv", "sum"), adj_total=("adj_total", "sum"), riders=("riders", "sum"), shortest_term=("term_years", "min")
    )
    got = jobs.customer_lifetime_value(spark, sf001).toPandas().set_index("owner_id").sort_index()
    assert list(got.index) == list(expected.index) and len(got)
    for name in expected.columns:
        assert (got[name].fillna(0).astype(float) - expected[name].astype(float)).abs().max() < 1e-6


def test_later_loads_leave_a_past_month_alone(spark, data_dir, scratch):
    source, root, out = data_dir / "sf0.001", os.path.join(scratch, "raw"), os.path.join(scratch, "marts")
    os.makedirs(root)
    for file in source.glob("*.parquet"):
        if file.name != "policies.parquet":
            os.symlink(file, os.path.join(root, file.name))
    policies = spark.read.parquet(str(source / "policies.parquet"))
    policies.write.parquet(os.path.join(root, "policies.parquet"))
    tables = ("customer_profile", "agent_rfm", "customer_value", "agent_performance")
    read = lambda: {t: sorted(map(str, spark.read.parquet(os.path.join(out, t)).collect())) for t in tables}
    run_month_end(spark, root, out, "2026-11-30")
    before = read()
    later = policies.withColumn("status", F.lit("B")).withColumn("loaded_at", F.lit("2027-06-01").cast("timestamp_ntz"))
    later.select(policies.columns).write.mode("append").parquet(os.path.join(root, "policies.parquet"))
    run_month_end(spark, root, out, "2026-11-30", force=True)
    assert read() == before
