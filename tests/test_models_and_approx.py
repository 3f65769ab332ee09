"""Approximate summaries against exact answers, and the two learned models."""

import math

from pyspark.sql import functions as F

from lifemart import jobs


def test_daily_logins_within_error(spark, sf001):
    approx = {(r.day, r.product): r.logins for r in jobs.approx_daily_active_logins(spark, sf001).collect()}
    hits = spark.read.parquet(f"{sf001}/web_hits.parquet")
    login = F.regexp_replace("login_id", r"^\s+|\s+$", "")
    exact = (
        hits.where((F.col("excluded") == 0) & login.isNotNull() & (login != ""))
        .groupBy(F.to_date("hit_at").alias("day"), "product")
        .agg(F.countDistinct(login).alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.day, r.product)] - r.n) <= 0.05 * r.n


def test_value_quantiles_rank_error(spark, sf001):
    bounds = {r.q: r.boundary for r in jobs.approx_value_quantiles(spark, sf001).collect()}
    pol = jobs.policy_current_state(spark, sf001).where(F.col("status").isin("1", "2", "3", "5", "7"))
    xs = sorted(float(r.x) for r in pol.groupBy("owner_id").agg(F.sum("ape").alias("x")).where("x is not null").collect())
    n = len(xs)
    assert [bounds[q] for q in range(1, 10)] == sorted(bounds[q] for q in range(1, 10))
    for q in range(1, 10):
        target = math.ceil(q * n / 10)
        ranks = [i + 1 for i, v in enumerate(xs) if v == bounds[q]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_lapse_model_beats_chance(spark, sf001):
    scores = jobs.lapse_risk_model(spark, sf001)
    row = scores.agg(F.min("lapse_probability"), F.max("lapse_probability"), F.first("holdout_auc")).collect()[0]
    assert 0.0 <= row[0] <= row[1] <= 1.0
    assert row[2] > 0.5


def test_segments_are_stable_and_nearest(spark, sf001):
    from lifemart.models.segments import FEATURES, value_segments

    first = jobs.customer_value_clusters(spark, sf001)
    rows = first.collect()
    assert len({r.owner_id for r in rows}) == len(rows)
    assert len({r.segment for r in rows}) > 1 and all(r.distance >= 0 for r in rows)
    # Refitting on the same features with the same seed gives the same segments.
    again = value_segments(first.select("owner_id", *FEATURES))
    assert sorted((r.owner_id, r.segment) for r in again.collect()) == sorted((r.owner_id, r.segment) for r in rows)
