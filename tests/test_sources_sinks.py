"""Round trips and idempotence of the sources and sinks."""

import os

from pyspark.sql import functions as F
from tables import d, policy, table, ts

from lifemart.plans.snapshots import policy_month_image, write_policy_month
from lifemart.sources.files import write_bucketed_table
from lifemart.sources.ingest import merge_policy_feed, validate_hits
from lifemart.sources.snapshots import scan_by_era, scan_snapshot, snapshot_with_fallback, write_snapshot


def test_month_rewrite_keeps_other_months(spark, scratch):
    pols = table(spark, "policies", [policy(policy_id=i, effective_on=d("2000-01-01")) for i in range(1, 4)])
    path = os.path.join(scratch, "images")
    write_policy_month(pols, "2001-01-31", path)
    write_policy_month(pols, "2001-02-28", path)
    write_policy_month(pols, "2001-02-28", path)
    counts = {r.image_date.isoformat(): r["count"] for r in spark.read.parquet(path).groupBy("image_date").count().collect()}
    assert counts == {"2001-01-31": 3, "2001-02-28": 3}
    one = scan_snapshot(spark, path, "2001-01-31")
    assert one.count() == 3 and "image_date" in one.columns


def test_status_at_shows_later_endings(spark):
    pols = table(spark, "policies", [policy(policy_id=1, status="B", ended_on=d("2001-03-01")),
                                     policy(policy_id=2, status="B", ended_on=d("2001-01-15"))])
    got = {r.policy_id: r.status_at for r in policy_month_image(pols, "2001-01-31").collect()}
    assert got == {1: "ended_later", 2: "B"}


def test_loads_after_the_month_are_ignored(spark):
    pols = table(spark, "policies", [
        policy(policy_id=1, status="1", loaded_at=ts("2001-01-10 00:00:00")),
        policy(policy_id=1, status="B", loaded_at=ts("2001-02-01 00:00:00")),
    ])
    assert [r.status for r in policy_month_image(pols, "2001-01-31").collect()] == ["1"]


def test_policy_merge_is_idempotent_and_order_free(spark):
    older = table(spark, "policies", [policy(policy_id=1, status="1", loaded_at=ts("2000-01-01 00:00:00"))])
    newer = table(spark, "policies", [policy(policy_id=1, status="B", loaded_at=ts("2000-06-01 00:00:00")),
                                      policy(policy_id=2, loaded_at=ts("2000-06-01 00:00:00"))])
    a = merge_policy_feed(merge_policy_feed(None, older), newer)
    b = merge_policy_feed(merge_policy_feed(None, newer), older)
    c = merge_policy_feed(a, newer)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(a) == rows(b) == rows(c)
    assert {r.policy_id: r.status for r in a.collect()} == {1: "B", 2: "1"}


def test_hit_split_covers_every_hit(spark, sf001):
    hits = spark.read.parquet(os.path.join(sf001, "web_hits.parquet"))
    checked = validate_hits(hits)
    valid = checked.where(F.col("reason").isNull()).count()
    quarantined = checked.where(F.col("reason").isNotNull()).count()
    assert valid + quarantined == hits.select("hit_id").distinct().count()


def test_fallback_never_uses_a_future_month(spark):
    scores = spark.createDataFrame(
        [(1, "m", d("2001-02-28")), (1, "m", d("2001-03-31")), (1, "m", d("2001-05-31"))],
        "entity_id long, model string, period date",
    )
    used = {r.used_period for r in snapshot_with_fallback(scores, "2001-04-30").collect()}
    assert used == {d("2001-03-31")}


def test_era_union_aligns_columns(spark):
    live = spark.createDataFrame([(1, d("2001-03-31"), 0.5, 3)], "id long, period date, score double, decile int")
    old = spark.createDataFrame([(2, d("2001-01-31"), 0.7), (3, d("2001-03-31"), 0.9)], "id long, period date, value double")
    out = scan_by_era(old, live, "period", "2001-03-01", {"value": "score"})
    assert out.columns == live.columns
    assert sorted(tuple(r) for r in out.collect()) == [(1, d("2001-03-31"), 0.5, 3), (2, d("2001-01-31"), 0.7, None)]


def test_snapshot_write_round_trip(spark, scratch):
    df = spark.createDataFrame([(d("2001-01-31"), 1, "x")], "image_date date, k long, v string")
    path = os.path.join(scratch, "t")
    write_snapshot(df, path)
    back = spark.read.parquet(path).select("image_date", "k", "v")
    assert [tuple(r) for r in back.collect()] == [(d("2001-01-31"), 1, "x")]


def test_upsert_current_policies_versions(spark, scratch):
    from lifemart.sources.ingest import read_current_table, upsert_current_policies

    root = os.path.join(scratch, "current")
    first = table(spark, "policies", [policy(policy_id=1, status="1", loaded_at=ts("2000-01-01 00:00:00"))])
    second = table(spark, "policies", [policy(policy_id=1, status="B", loaded_at=ts("2000-06-01 00:00:00")),
                                       policy(policy_id=2, loaded_at=ts("2000-06-01 00:00:00"))])
    assert read_current_table(spark, root) is None
    assert upsert_current_policies(spark, first, root) == 1
    assert upsert_current_policies(spark, second, root) == 2
    v2 = sorted(tuple(r) for r in read_current_table(spark, root).collect())
    assert upsert_current_policies(spark, second, root) == 3
    assert sorted(tuple(r) for r in read_current_table(spark, root).collect()) == v2
    assert {r.policy_id: r.status for r in read_current_table(spark, root).collect()} == {1: "B", 2: "1"}


def test_hit_and_payment_writers(spark, sf001, scratch):
    from lifemart.sources.ingest import clean_payments, write_hit_split, write_payments

    hits = spark.read.parquet(os.path.join(sf001, "web_hits.parquet"))
    valid, quarantined = os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine")
    write_hit_split(validate_hits(hits), valid, quarantined)
    total = spark.read.parquet(valid).count() + spark.read.parquet(quarantined).count()
    assert total == hits.select("hit_id").distinct().count()
    pays = clean_payments(spark.read.parquet(os.path.join(sf001, "premium_payments.parquet")))
    path = os.path.join(scratch, "payments")
    write_payments(pays, path)
    write_payments(pays, path)
    assert spark.read.parquet(path).count() == pays.count()


def test_months_of_a_bucketed_table_join_without_a_shuffle(spark, scratch):
    name, path = f"bucketed_{os.path.basename(scratch).replace('-', '_')}", os.path.join(scratch, "bucketed")
    month = lambda day, value: spark.range(100).selectExpr("id", f"{value} AS value", f"DATE '{day}' AS image_date")
    write_bucketed_table(month("2001-01-31", 1).unionByName(month("2001-02-28", 2)), name, path, "id", buckets=4)
    write_bucketed_table(month("2001-02-28", 5), name, path, "id", buckets=4)
    one, two = (
        spark.table(name).where(f"image_date = DATE '{day}'").select("id", F.col("value").alias(value))
        for day, value in (("2001-01-31", "a"), ("2001-02-28", "b"))
    )
    both = one.join(two.hint("merge"), "id")
    assert {tuple(row)[1:] for row in both.collect()} == {(1, 5)} and both.count() == 100
    assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()
