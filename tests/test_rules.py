"""Hand-computed cases for thresholds and business rules."""

import datetime as dt

from pyspark.sql import functions as F
from tables import agent, coverage, d, m, plan, policy, table

from lifemart.functions.dates import quarter_label
from lifemart.functions.rules import adjusted_ape, inferred_relationship
from lifemart.plans import agent_performance as perf
from lifemart.plans import agent_rfm as rfm
from lifemart.plans import customer_value as val
from lifemart.operators.ranking import average_rank_desc, exact_ntile, ntile_from_index

AS_OF = "2001-04-30"


def test_adjusted_ape_examples(spark):
    cases = [(None, 3, 400), (21, 3, 0), (22, 3, 100), (92, 3, 200), (182, 6, 100), (62, 1, 300),
             (100, 12, 100), (100, 2, 0), (365, 2, 600)]
    df = spark.createDataFrame(cases, "days int, mode int, expected int")
    ape = F.lit(100) * 12 / F.col("mode")
    out = df.select("expected", adjusted_ape(F.col("days"), F.col("mode"), F.lit(100), ape).alias("got")).collect()
    assert [float(r.got) for r in out] == [float(r.expected) for r in out]


def test_single_premium_credit(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, ended_on=d("2000-01-22")),
        policy(policy_id=2, ended_on=d("2000-01-23")),
        policy(policy_id=3),
    ])
    covs = table(spark, "coverages", [coverage(policy_id=i, premium=m(1000)) for i in (1, 2, 3)])
    plans = table(spark, "plans", [plan(single_premium=True)])
    got = {r.policy_id: float(r.credit) for r in perf.adjusted_ape(pols, covs, plans).collect()}
    assert got == {1: 0.0, 2: 100.0, 3: 100.0}


def test_inferred_relationship(spark):
    cases = [(18, "M", "F", "Child"), (40, "M", "M", "Child"), (41, "M", "F", "Others"), (-18, "M", "F", "Parent"),
             (-17, "M", "F", "Spouse"), (17, "M", "M", "Others"), (None, "M", "F", "Self"), (5, None, "F", "Spouse")]
    df = spark.createDataFrame(cases, "gap int, os string, isx string, expected string")
    out = df.select("expected", inferred_relationship(F.lit(False), F.col("gap"), F.col("os"), F.col("isx")).alias("got"))
    assert all(r.got == r.expected for r in out.collect())


def test_quarter_two_before(spark):
    df = spark.createDataFrame([(d("2001-03-31"),), (d("2001-04-01"),), (d("2001-07-01"),)], "x date")
    got = [r.q for r in df.select(quarter_label(F.add_months("x", -6)).alias("q")).collect()]
    assert got == ["2000 Q3", "2000 Q4", "2001 Q1"]


def test_ntile_sizes(spark):
    for total, sizes in ((23, [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]), (4, [1, 1, 1, 1])):
        df = spark.range(total).select(F.col("id").alias("i"))
        out = df.select(ntile_from_index(F.col("i"), F.lit(total), 10).alias("t")).groupBy("t").count()
        got = [r["count"] for r in out.orderBy("t").collect()]
        assert got == sizes


def test_exact_ntile_matches_sql_ntile(spark):
    df = spark.range(1, 1000).select(F.col("id"), (F.col("id") * 37 % 101).alias("v"))
    ours = exact_ntile(df, [F.col("v").desc(), F.col("id")], 10, "t")
    native = df.selectExpr("id", "ntile(10) over (order by v desc, id) as t")
    assert sorted(ours.select("id", "t").collect()) == sorted(native.collect())


def test_average_rank(spark):
    df = spark.createDataFrame([(1, 50), (2, 40), (3, 40), (4, 10)], "k int, v int")
    got = {r.k: r.r for r in average_rank_desc(df, "v", "r").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4}
    same = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "k int, v int")
    assert {r.r for r in average_rank_desc(same, "v", "r").collect()} == {2}


def test_activeness_buckets(spark):
    a = dt.date.fromisoformat(AS_OF)
    pols = table(spark, "policies", [
        policy(policy_id=i, issued_on=a - dt.timedelta(days=n)) for i, n in ((1, 0), (2, 29), (3, 30))
    ])
    r = rfm.agent_activeness(pols, AS_OF).collect()[0]
    assert (r.activeness_3, r.activeness_12) == (2 / 3, 2 / 12)


def test_upsell_threshold(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, effective_on=d("2000-01-01")),
        policy(policy_id=2, effective_on=d("2000-01-11")),
        policy(policy_id=3, effective_on=d("2000-01-12")),
    ])
    r = rfm.agent_upsell(pols, AS_OF).collect()[0]
    assert r.upsell_ltd == 1


def test_winback_gap_and_share(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, owner_id=1, status="B", effective_on=d("1999-01-01"), ended_on=d("2000-01-01")),
        policy(policy_id=2, owner_id=1, status="1", effective_on=d("2000-06-28")),
        policy(policy_id=3, owner_id=2, status="B", effective_on=d("1999-01-01"), ended_on=d("2000-01-01")),
        policy(policy_id=4, owner_id=2, status="1", effective_on=d("2000-06-29")),
    ])
    rows = {r.policy_id: r for r in rfm.winback_policies(pols, AS_OF).collect()}
    assert rows[2].within_180 == 1 and rows[2].gap_months == 5 and rows[2].recency_months == 10
    assert rows[4].within_180 == 0
    share = rfm.agent_winback(rfm.winback_policies(pols, AS_OF)).collect()[0]
    assert share.share_180 == 0.5 and share.winback_customers == 1


def test_status_flags_at_month_end(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, status="B", ended_on=d(AS_OF)),
        policy(policy_id=2, status="B", ended_on=d("2001-05-01")),
        policy(policy_id=3, status="B"),
    ])
    got = {r.policy_id: (r.lapsed, r.in_force) for r in rfm.status_as_of(pols, AS_OF).collect()}
    assert got == {1: (1, 0), 2: (0, 1), 3: (0, 0)}


def test_vip_thresholds(spark):
    fx = 23.145
    amounts = {1: 12961.76, 2: 6480.88, 3: 2808.38, 4: 864.12, 5: 864.12}
    rows = [policy(policy_id=o, owner_id=o, ape=m(round(v * fx, 2)), effective_on=d("2000-01-01")) for o, v in amounts.items()]
    rows[3]["effective_on"] = d("1990-01-01")
    got = {r.owner_id: r.tier for r in val.vip_segment(val.owner_rollup(table(spark, "policies", rows), AS_OF)).collect()}
    assert got[1] == "elite" and got[2] == "platinum" and got[3] == "gold"
    assert got[4] == "silver" and got[5] == "other"


def test_income_bounds(spark):
    holders = table(spark, "policy_holders", [
        {"client_id": c, "monthly_income": None if v is None else m(round(v * 23.145, 2))}
        for c, v in ((1, 1000), (2, -5), (3, 30000), (4, None), (5, 1))
    ])
    got = {r.client_id: r for r in val.adjusted_income(holders, table(spark, "policies", [policy(owner_id=99)]), AS_OF).collect()}
    assert abs(got[1].income_capped - 1000) < 0.01
    assert got[2].income_capped == 864.0 and got[3].income_capped == 20000.0
    assert got[4].income_capped is None and got[4].income_floored is None
    assert got[5].income_floored == 43.0


def test_payment_bands(spark):
    due = d("2001-03-01")
    pols = table(spark, "policies", [
        policy(policy_id=i, owner_id=i, pay_mode=12, paid_to=d("2002-03-01")) for i in range(1, 9)
    ])
    # 59 days before the due date is the edge of the two-month window; 61 days falls outside it.
    offsets = {1: -59, 2: -31, 3: -30, 4: 30, 5: 31, 6: 0, 8: -61}
    pays = table(spark, "premium_payments", [
        {"payment_id": i, "policy_id": i, "amount": m(1), "paid_on": due + dt.timedelta(days=o), "loaded_on": d("2001-04-01"),
         "method": "cash"} for i, o in offsets.items()
    ])
    got = {r.policy_id: r.band for r in val.payment_timeliness(pols, pays, AS_OF).collect()}
    assert got == {1: "early_over_30", 2: "early_over_30", 3: "early_1_30", 4: "late_1_30", 5: "late_over_30",
                   6: "on_time", 7: "none", 8: "none"}


def test_ltv_parts(spark):
    detail = spark.createDataFrame([(1, "B", 500.0, 1000.0)], "policy_id long, kind string, ape double, nbv double")
    sched = spark.createDataFrame([(1, 3)], "policy_id long, years_paid int")
    cur = table(spark, "policies", [policy(policy_id=1, term_years=10)])
    r = val.policy_ltv(detail, sched, cur).collect()[0]
    assert (r.ltv, r.earned, r.future) == (1000.0, 300.0, 700.0)


def test_quality_ratio_negative(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, effective_on=d("2001-04-02")),
        policy(policy_id=2, effective_on=d("2001-04-03")),
        *[policy(policy_id=10 + i, status="A", effective_on=d("2001-04-04")) for i in range(3)],
    ])
    roster = perf.agent_roster(table(spark, "agents", [agent()]), AS_OF)
    got = {r.horizon: r.q_not_taken for r in perf.agent_quality_ratios(pols, roster, AS_OF).collect()}
    assert got["m1"] == -0.5


def test_product_recommendation_example(spark):
    scores = spark.createDataFrame(
        [(1, "client", f"product_{n}", d(AS_OF), m(s), None, dt.datetime(2001, 5, 1))
         for n, s in (("health_base", "0.15"), ("investment", "0.40"), ("health_rider", "0.10"), ("riders", "0.35"))],
        "entity_id long, entity_kind string, model string, period date, score decimal(6,4), decile int, scored_at timestamp_ntz",
    )
    r = perf.product_recommendations(scores, AS_OF).collect()[0]
    assert r.best == "investment"
    assert (r.mark_health_base, r.mark_investment, r.mark_health_rider, r.mark_riders) == (1, 1, 0, 1)


def test_tier_gap(spark):
    roster = spark.createDataFrame([(7, "Gold")], "agent_id long, tier string")
    kpis = spark.createDataFrame([(7, None, m(450000))], "writer_id long, issued_ape__m1 decimal(38,6), issued_ape__ytd decimal(38,6)")
    r = perf.agent_tier_progress(roster, kpis).collect()[0]
    assert r.next_tier == "Platinum" and float(r.gap) == 150000.0


def test_margin_history_window(spark):
    pols = table(spark, "policies", [policy(policy_id=i, effective_on=e) for i, e in
                                      ((1, d("2000-01-01")), (2, d("2000-03-31")), (3, d("1999-12-31")), (4, d("2000-04-01")))])
    covs = table(spark, "coverages", [coverage(policy_id=i, effective_on=e) for i, e in
                                      ((1, d("2000-01-01")), (2, d("2000-03-31")), (3, d("1999-12-31")), (4, d("2000-04-01")))])
    plans = table(spark, "plans", [plan(margin_agency=m("0.1"))])
    hist = table(spark, "margin_history", [{"plan_id": 1, "valid_from": d("2000-01-01"), "quarter": "2000 Q1",
                                            "margin_agency": m("0.9")}])
    got = {r.policy_id: float(r.margin) for r in perf.sales_nbv(pols, covs, plans, hist).collect()}
    assert got == {1: 0.9, 2: 0.9, 3: 0.1, 4: 0.1}


def test_serviced_policy_facts(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, writer_id=7, servicer_id=7, issued_on=d("2001-03-01")),
        policy(policy_id=2, writer_id=7, servicer_id=8, co_writer_id=8, status="B", ended_on=d("2001-01-30")),
        policy(policy_id=3, writer_id=7, servicer_id=9),
        policy(policy_id=4, servicer_id=None),
    ])
    comm = spark.createDataFrame([(1, 7, m(10), m(5))], "policy_id long, agent_id long, fyc decimal(28,2), ryc decimal(28,2)")
    rows = {r.policy_id: r for r in rfm.serviced_policy_facts(pols, comm, AS_OF, family_plans=(1,)).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].serviced_by_writer, rows[2].serviced_by_writer, rows[3].serviced_by_writer) == (1, 1, 0)
    assert rows[1].issued_3m == 1 and rows[1].plan_family == 1 and float(rows[1].servicing_fyc) == 10.0
    assert rows[2].lapsed == 1 and rows[2].in_force == 0 and rows[2].tenure_months == (d("2001-01-30") - d("2000-01-01")).days // 30


def test_global_index(spark):
    from lifemart.operators.ranking import global_index

    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 101).alias("v"))
    got = {r.id: r._gidx for r in global_index(df, [F.col("v").desc(), F.col("id")], partitions=7).collect()}
    native = df.selectExpr("id", "row_number() over (order by v desc, id) - 1 as i").collect()
    assert got == {r.id: r.i for r in native}
