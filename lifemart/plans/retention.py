"""How portal and app users stay, leave and come back, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date
from lifemart.functions.text import trim_space
from lifemart.sources.ingest import hit_reason


def local_date(at, hours: int = config.UTC_OFFSET_HOURS):
    """The insurer's calendar day of a UTC time, whatever the session's time zone."""
    return F.to_date(at + F.make_dt_interval(hours=F.lit(hours)))


def digital_retention(hits: DataFrame, as_of) -> DataFrame:
    """Per product and month: active, new, returning, reactivated and lost users, also of months without any.

    Users are known by their login. Each is reduced to the months it was active in
    before anything is shuffled, so a login that very many hits share costs no more
    than others.
    """
    day = local_date(F.col("hit_at"))
    valid = hits.where(hit_reason().isNull() & (day <= as_date(as_of)))
    months = valid.select("product", trim_space(F.col("login_id")).alias("login"), F.trunc(day, "month").alias("month")).distinct()
    own = Window.partitionBy("product", "login").orderBy("month")
    months = months.withColumns({"before": F.lag("month").over(own), "after": F.lead("month").over(own)})
    next_month = F.add_months("month", 1)
    seen = F.struct("month", F.lit(1).alias("active"), F.lit(0).alias("lost"))
    gone = F.struct(next_month.alias("month"), F.lit(0).alias("active"), F.lit(1).alias("lost"))
    left = F.col("after").isNull() | (F.col("after") > next_month)
    steps = months.select("product", "before", F.inline(F.when(left, F.array(seen, gone)).otherwise(F.array(seen))))
    active = F.col("active") == 1
    counts = steps.groupBy("product", "month").agg(
        F.count_if(active).alias("active"),
        F.count_if(active & F.col("before").isNull()).alias("new_users"),
        F.count_if(active & (F.col("before") == F.add_months("month", -1))).alias("returning"),
        F.count_if(active & (F.col("before") < F.add_months("month", -1))).alias("reactivated"),
        F.sum("lost").alias("lost"),
    )
    calendar = F.sequence(F.min("month"), F.trunc(as_date(as_of), "month"), F.expr("INTERVAL 1 MONTH"))
    calendar = months.groupBy("product").agg(calendar.alias("months")).select("product", F.explode("months").alias("month"))
    return calendar.join(counts, ["product", "month"], "left").fillna(0).select(
        F.last_day("month").alias("month_end"), "product", "active", "new_users", "returning", "reactivated", "lost"
    )
