"""Details from smaller systems and monthly images, on small rows made up for the tests."""

import os

import pytest
from tables import d, m, table, ts

from pyspark.sql import functions as F

from lifemart.functions.numbers import exact_sum
from lifemart.plans import contacts, images, scorecards
from lifemart.plans.customer_profile import merge_backfilled_logins
from lifemart.sources import snapshots

AS_OF = "2001-06-30"


def entries(spark, rows):
    """System entries of (kind, party_id, code, value, day); each row is loaded twice."""
    made = [
        {"entry_id": i, "kind": kind, "party_id": party, "code": code, "value": value, "entered_at": ts(f"{day} 00:00:00")}
        for i, (kind, party, code, value, day) in enumerate(rows, 1)
    ]
    return table(spark, "system_entries", made * 2)


def labels(spark, rows):
    return table(spark, "code_labels", [dict(zip(("field", "code", "label"), row)) for row in rows])


def test_training_counts(spark):
    known = labels(spark, [("exam", "e1", "LICENCE"), ("exam", "e2", "MIT"), ("course", "c1", "SALES"), ("course", "c2", "COL")])
    taken = [(1, "e1", "A"), (1, "e2", "A"), (1, "e9", "A"), (1, "c1", "F"), (1, "c2", "A"), (2, "c2", "A"), (3, "e1", None)]
    rows = [("training", agent, item, grade, "2001-01-01") for agent, item, grade in taken] + [("training", 1, "e1", "A", "2001-07-01")]
    got = contacts.agent_training(entries(spark, rows), known, AS_OF).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 2)]


def test_income_from_questionnaires(spark):
    known = labels(spark, [("income_question", "001", "owner"), ("income_question", "002", "insured"), ("exam", "001", "x")])
    rows = [
        (10, "NB", "001", " 500 "), (10, "NB", "owner", "1"), (10, "NB", "002", "900.7"), (10, "NB", "insured", " 2"),
        (11, "NB", "001", "abc"), (11, "NB", "owner", "1"), (12, "NB", "001", "300"), (12, "NB", "owner", "1"),
        (13, "PS", "001", "9999"), (13, "PS", "owner", "1"), (14, "NB", "001", "700"), (14, "NB", "owner", "nobody"),
        (15, "NB", "owner", "4"), (16, "NB", "001", None),
    ]
    names = "application_id", "application_type", "question_code", "answer"
    stated = contacts.questionnaire_income(table(spark, "application_answers", [dict(zip(names, r)) for r in rows * 2]), known)
    assert {r.client_id: r.questionnaire_income for r in stated.collect()} == {1: 500, 2: 900}
    holders = table(spark, "policy_holders", [{"client_id": 1, "monthly_income": m(800)}, {"client_id": 3, "monthly_income": m(0)}])
    assert {r.client_id: r.income for r in contacts.customer_income(stated, holders).collect()} == {1: m(800), 2: m(900)}


def test_backfill_keeps_the_later_login(spark):
    real = spark.createDataFrame(
        [(1, ts("2001-04-20 10:00:00")), (2, ts("2001-04-01 10:00:00")), (3, None)],
        "client_id long, last_login_at timestamp_ntz",
    )
    backfill = spark.createDataFrame(
        [(1, ts("2001-04-10 10:00:00")), (2, ts("2001-04-25 10:00:00")), (3, ts("2001-05-02 10:00:00"))],
        "client_id long, login_at timestamp_ntz",
    )
    got = {r.client_id: (r.merged_login_at, r.source) for r in merge_backfilled_logins(real, backfill, "2001-04-30").collect()}
    assert got[1] == (ts("2001-04-20 10:00:00"), "real")
    assert got[2] == (ts("2001-04-25 10:00:00"), "backfill")
    assert got[3] == (None, "real")


def test_legacy_accounts_with_a_shared_address(spark):
    rows = [("legacy_account", client, None, " Desk@branch.example", "2001-01-01") for client in range(2000)]
    rows += [("legacy_user", 5000 + user, None, "desk@branch.example", "2001-01-01") for user in range(2000)]
    rows += [("legacy_account", 1, None, "own@mail.example", "2001-01-01"), ("legacy_user", 9000, None, "OWN@mail.example", "2001-01-01")]
    rows += [("legacy_account", 7777, None, None, "2001-01-01")]
    rows += [("legacy_login", 9000, None, None, day) for day in ("2001-02-01", "2001-03-01", "2001-08-01")]
    found = contacts.legacy_portal_activity(entries(spark, rows), AS_OF)
    got = {r.client_id: r for r in found.collect()}
    assert len(got) == 2001 and {r.user_id for client, r in got.items() if client not in (1, 7777)} == {6999}
    assert (got[1].user_id, got[1].account_id, got[1].last_login_at) == (9000, 4001, ts("2001-03-01 00:00:00"))
    assert got[7777].user_id is None and got[7777].account_id is not None


def test_each_sale_answers_one_campaign(spark):
    rows = [
        ("campaign", 1, "mil-up", None, "2001-01-10"), ("campaign", 1, "MIL-SAVE", None, "2001-02-10"),
        ("campaign", 1, "OTHER", None, "2001-03-10"), ("campaign", 1, "MIL-UP", None, "2001-04-10"), ("campaign", 2, "OTHER", None, "2001-01-10"),
    ]
    sold = [(1, 10, "2001-01-09", 1.0), (1, 11, "2001-01-10", 2.0), (1, 12, "2001-03-20", 4.0), (1, 12, "2001-03-20", 8.0),
            (1, 13, "2001-05-01", 16.0), (1, 14, "2001-07-01", 32.0), (2, 15, "2001-05-01", 64.0)]
    sales = spark.createDataFrame([(o, p, d(day), ape, ape / 10) for o, p, day, ape in sold],
                                  "owner_id long, policy_id long, effective_on date, ape double, nbv double")
    got = {r.campaign: (r.policies, r.ape) for r in contacts.campaign_sales(entries(spark, rows), sales, AS_OF).collect()}
    assert got == {"MIL-UP": (2, 18.0), "MIL-SAVE": (1, 12.0)}
    holders = table(spark, "policy_holders", [{"client_id": 1}, {"client_id": 2}])
    response = {r.client_id: r for r in contacts.campaign_response(holders, entries(spark, rows), sales, AS_OF).collect()}
    assert (response[1].targeted, response[1].campaigns, response[1].campaign_policies, response[1].campaign_ape) == (1, 2, 3, 30.0)
    assert (response[2].targeted, response[2].campaign_ape) == (0, 0.0)


def test_a_value_that_changed_back_has_changed(spark):
    names = "entity_id", "period", "address", "occupation_code"
    rows = [
        (1, "2000-12-31", "A", "01"), (1, "2001-01-31", "B", "01"), (1, "2001-02-28", " a ", "01"), (1, "2001-06-30", "A", "02"),
        (2, "2001-01-31", "A", None), (2, "2001-02-28", None, "01"), (2, "2001-05-31", "a", "01"), (2, "2001-07-31", "C", "01"),
    ]
    made = [dict(zip(names, (e, d(p), a, o)), entity_kind="client") for e, p, a, o in rows * 2]
    holders = table(spark, "policy_holders", [{"client_id": 1, "sex": "m"}])
    got = {r.client_id: r for r in images.customer_segment_flags(table(spark, "monthly_images", made), holders, AS_OF).collect()}
    assert [got[1][f"address_changed_{n}"] for n in (1, 3, 6, 12)] == [0, 0, 1, 1]
    assert [got[1][f"occupation_changed_{n}"] for n in (1, 3, 6, 12)] == [1, 1, 1, 1]
    assert not any(got[2][f"{name}_changed_12"] for name in ("address", "occupation"))
    assert (got[1].male, got[2].male, got[1].city_other) == (1, 0, 0)


def test_a_return_to_a_rank_begins_a_new_spell(spark):
    ranks = [("2001-01-31", "R1"), ("2001-02-28", "R2"), ("2001-04-30", "R2"), ("2001-05-31", "R1")]
    made = [{"entity_id": 7, "entity_kind": "agent", "period": d(p), "rank_code": r} for p, r in ranks * 2]
    agents = table(spark, "agents", [{"agent_id": 7}])
    got = images.agent_rank_spells(table(spark, "monthly_images", made), agents, AS_OF).orderBy("since").collect()
    assert [(r.rank_code, r.previous_rank, r.months_in_rank) for r in got] == [("R1", None, 0), ("R2", "R1", 3), ("R1", "R2", 1)]


def load(policy, loaded, **changes):
    row = {"policy_id": policy, "writer_id": 1, "owner_id": policy, "status": "1", "effective_on": d("2001-01-01"), "issued_on": d("2001-01-01")}
    return row | {"ape": m(100), "loaded_at": ts(f"{loaded} 00:00:00")} | changes


def test_scorecards_replace_single_months(spark, scratch):
    path, ends = os.path.join(scratch, "scorecards"), scorecards.month_ends(AS_OF, 3)
    assert ends == [d("2001-04-30"), d("2001-05-31"), d("2001-06-30")]
    loads = [load(1, "2001-01-02"), load(1, "2001-06-10", ape=m(300)), load(2, "2001-05-02")]
    read = lambda: {r.month_end: (r.policies, r.ape_12m) for r in spark.read.parquet(path).collect()}
    scorecards.backfill_scorecards(spark, table(spark, "policies", loads), path, ends)
    assert read() == {ends[0]: (1, m(100)), ends[1]: (2, m(200)), ends[2]: (2, m(400))}
    late = loads + [load(3, "2001-06-20", ape=None)]
    scorecards.backfill_scorecards(spark, table(spark, "policies", late), path, ends[2:])
    assert read() == {ends[0]: (1, m(100)), ends[1]: (2, m(200)), ends[2]: (3, m(400))}
    totals = {r.month_end: (r.rows, r.total_ape) for r in spark.read.parquet(f"{path}_totals").collect()}
    assert totals == {ends[0]: (1, m(100)), ends[1]: (1, m(200)), ends[2]: (1, m(400))}


def test_a_month_that_differs_from_its_totals_stops_the_run(spark, scratch, monkeypatch):
    whole = snapshots.write_snapshot
    monkeypatch.setattr(snapshots, "write_snapshot", lambda df, path, key: whole(df.where("value < 3"), path, key))
    rows = spark.createDataFrame([(d(AS_OF), value) for value in range(5)], "image_date date, value int")
    with pytest.raises(RuntimeError, match="2001-06-30"):
        snapshots.write_verified(rows, os.path.join(scratch, "lossy"), [AS_OF], {"rows": F.lit(1)})


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(20_000).select((F.rand(3) * 1e6).alias("x"), F.rand(4).alias("order"))
    rows = spark.createDataFrame(rows.collect())
    sums = {rows.repartition(n, "order").agg(exact_sum("x")).first()[0] for n in (1, 2, 7, 31)}
    assert len(sums) == 1
