"""The month-end run writes four tables, resumes after a stop and reruns without duplicates."""

import os
import time

from pyspark.sql import functions as F

from lifemart.plans import batch
from lifemart.plans.batch import OUTPUTS, run_month_end


def test_month_end_rerun_and_resume(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = os.path.join(scratch, "marts")
    first = {r.table_name: (r.rows, r.keys) for r in run_month_end(spark, root, out, "2026-12-31").collect()}
    assert set(first) == set(OUTPUTS)
    assert all(rows == keys for rows, keys in first.values())
    # A second month next to the first, then a forced rerun of the first: counts stay the same.
    run_month_end(spark, root, out, "2026-11-30")
    again = {r.table_name: (r.rows, r.keys) for r in run_month_end(spark, root, out, "2026-12-31", force=True).collect()}
    assert again == first
    months = spark.read.parquet(os.path.join(out, "agent_rfm")).select("image_date").distinct().count()
    assert months == 2
    # A rerun without force finds every table written and leaves them as they are.
    run_month_end(spark, root, out, "2026-12-31")
    profile = spark.read.parquet(os.path.join(out, "customer_profile")).where(F.col("image_date") == "2026-12-31")
    assert profile.count() == first["customer_profile"][0]


def test_tables_are_built_one_after_the_other(spark, data_dir, scratch, monkeypatch):
    running, at_once = [], []

    def write(out, path, *_):
        running.append(path)
        time.sleep(0.1)
        at_once.append(len(running))
        running.remove(path)

    monkeypatch.setattr(batch, "_stage_shared", lambda *_: (None, None))
    monkeypatch.setattr(batch, "build_output", lambda *_: spark.range(1))
    monkeypatch.setattr(batch, "write_verified", write)
    monkeypatch.setattr(batch, "month_summary", lambda *_: None)
    run_month_end(spark, str(data_dir / "sf0.001"), os.path.join(scratch, "in_turn"), "2026-12-31")
    assert at_once == [1] * len(OUTPUTS)
