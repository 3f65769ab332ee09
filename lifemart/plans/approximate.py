"""Cheap approximate summaries for dashboards over the largest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.rules import in_codes
from lifemart.functions.text import trim_space
from lifemart.sources.ingest import current_policies


def approx_daily_active_logins(hits: DataFrame, size: int = 14) -> DataFrame:
    """Distinct logged-in users per day and product, estimated with a sketch of 2 ** ``size`` cells.

    Sketches merge before the shuffle, so one small value per task and day moves,
    however many users there are. Counts of some thousand users are nearly
    exact; the relative error stays within about two per cent beyond.
    """
    login = trim_space(F.col("login_id"))
    rows = hits.where((F.col("excluded") == 0) & login.isNotNull() & (login != "")).select(
        F.to_date("hit_at").alias("day"), "product", login.alias("login")
    )
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("login", size))
    return rows.groupBy("day", "product").agg(sketch.cast("double").alias("logins"))


def approx_value_quantiles(policies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate decile boundaries (q = 1..9) of total APE per owner over in-force current policies.

    Uses a mergeable quantile sketch, so no global sort of owners is needed;
    the rank error is at most about 1/``accuracy`` of the owner count.
    """
    live = current_policies(policies).where(in_codes(F.col("status"), config.IN_FORCE))
    per_owner = live.groupBy("owner_id").agg(F.sum("ape").alias("x")).where(F.col("x").isNotNull())
    probs = [q / 10 for q in range(1, 10)]
    bounds = per_owner.agg(F.percentile_approx(F.col("x").cast("double"), probs, accuracy).alias("b"))
    return bounds.select(F.posexplode("b").alias("pos", "boundary")).select(
        (F.col("pos") + 1).cast("int").alias("q"), F.col("boundary").cast("double")
    )
