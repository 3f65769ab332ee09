"""The streaming jobs equal their batch definitions, survive restarts and ignore repeated events."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lifemart.plans.customer_profile import portal_activity, web_activity
from lifemart.sources.ingest import distinct_payments
from lifemart.streaming import incremental as inc


def _split(src: str, dest: str, parts: int) -> None:
    """Copy a table into several files so that it can arrive in pieces."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(src)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"part-{i}.parquet"))


def test_portal_stream_restart_and_repeats(spark, sf001, scratch):
    feed = os.path.join(scratch, "hits")
    _split(os.path.join(sf001, "web_hits.parquet"), os.path.join(scratch, "all"), 3)
    os.makedirs(feed)
    state = os.path.join(scratch, "state")
    # First run sees one file; the restart sees the rest plus a repeated copy of the first.
    shutil.copy(os.path.join(scratch, "all", "part-0.parquet"), feed)
    inc.run_portal_activity_stream(spark, feed, state)
    for name in ("part-1.parquet", "part-2.parquet"):
        shutil.copy(os.path.join(scratch, "all", name), feed)
    shutil.copy(os.path.join(scratch, "all", "part-0.parquet"), os.path.join(feed, "part-0-again.parquet"))
    inc.run_portal_activity_stream(spark, feed, state)
    holders = spark.read.parquet(os.path.join(sf001, "policy_holders.parquet"))
    hits = spark.read.parquet(os.path.join(sf001, "web_hits.parquet"))
    streamed = sorted(tuple(r) for r in inc.portal_activity_table(spark, holders, state).collect())
    batch = sorted(tuple(r) for r in portal_activity(holders, web_activity(hits, "2100-12-31")).collect())
    assert streamed == batch


def test_payment_stream_matches_batch(spark, sf001, scratch):
    feed = os.path.join(scratch, "payments")
    _split(os.path.join(sf001, "premium_payments.parquet"), feed, 2)
    shutil.copy(os.path.join(feed, "part-1.parquet"), os.path.join(feed, "part-1-again.parquet"))
    state = os.path.join(scratch, "state")
    inc.run_payment_stream(spark, feed, state)
    got = {r.paid_on: (r.payments, r.amount, r.late) for r in inc.payment_daily_totals_table(spark, state).collect()}
    pays = distinct_payments(spark.read.parquet(os.path.join(sf001, "premium_payments.parquet")))
    want = {
        r.paid_on: (r.n, r.amount, r.late)
        for r in pays.groupBy("paid_on")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.count(F.when(F.datediff("loaded_on", "paid_on") > 7, 1)).alias("late"),
        )
        .collect()
    }
    assert got == want


def test_stream_folds_its_batches(spark, sf001, scratch, monkeypatch):
    """A restart between folding and reading changes nothing, and few folders are left to read."""
    monkeypatch.setattr(inc, "FOLD_EVERY", 3)
    monkeypatch.setattr(inc, "FILES_PER_BATCH", 1)
    feed, state = os.path.join(scratch, "payments"), os.path.join(scratch, "state")
    _split(os.path.join(sf001, "premium_payments.parquet"), os.path.join(scratch, "all"), 8)
    os.makedirs(feed)
    for i in range(8):
        shutil.copy(os.path.join(scratch, "all", f"part-{i}.parquet"), feed)
        if i in (4, 7):
            inc.run_payment_stream(spark, feed, state)
    got = {(r.paid_on, r.payments, r.amount) for r in inc.payment_daily_totals_table(spark, state).collect()}
    pays = distinct_payments(spark.read.parquet(os.path.join(sf001, "premium_payments.parquet")))
    days = pays.groupBy("paid_on").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    assert got == {tuple(row) for row in days.collect()}
    newest = max(int(name.split("=")[1]) for name in os.listdir(os.path.join(state, "versions")))
    behind = [name for name in os.listdir(os.path.join(state, "batches")) if int(name.split("=")[1]) > newest]
    assert newest >= 5 and len(behind) < 3
