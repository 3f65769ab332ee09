"""Month-end images of the current policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date
from lifemart.sources.ingest import current_policies
from lifemart.sources.snapshots import write_snapshot


def policy_month_image(policies: DataFrame, as_of) -> DataFrame:
    """Current policies as known at the end of ``as_of``, effective by then, stamped with ``image_date``.

    ``status_at`` shows 'ended_later' for an ended status whose end date lies
    after the month.
    """
    a = as_date(as_of)
    cur = current_policies(policies, as_of).where(F.col("effective_on") <= a)
    status_at = F.when(
        F.col("status").isin(list(config.SNAPSHOT_ENDED)) & (F.col("ended_on") > a), F.lit("ended_later")
    ).otherwise(F.col("status"))
    return cur.select(
        a.alias("image_date"),
        "policy_id",
        "owner_id",
        "writer_id",
        "servicer_id",
        "plan_id",
        "status",
        status_at.alias("status_at"),
        "effective_on",
        "ended_on",
        "ape",
    )


def write_policy_month(policies: DataFrame, as_of, path: str) -> None:
    """Replace the ``as_of`` partition of the policy image table at ``path``; other months stay untouched."""
    write_snapshot(policy_month_image(policies, as_of), path, "image_date")
