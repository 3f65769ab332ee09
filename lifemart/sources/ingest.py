"""Cleaning of raw feeds: latest-load merge, de-duplication and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date, day_after
from lifemart.functions.text import trim_space
from lifemart.operators.ranking import best_row_per_key


def latest_load(feed: DataFrame, key="policy_id", loaded="loaded_at", loaded_before=None) -> DataFrame:
    """One row per key: the row with the greatest load time.

    Rows equal in key and load time are copies, so any tie is harmless.
    ``loaded_before`` (a date) ignores loads on or after it, which gives the
    state of the feed as it stood at a past reporting date.
    """
    if loaded_before is not None:
        feed = feed.where(F.col(loaded) < as_date(loaded_before))
    return best_row_per_key(feed, key, [F.col(loaded).desc()])


def current_policies(policies: DataFrame, as_of=None) -> DataFrame:
    """Current policy table: the latest load of each policy.

    With ``as_of``, only loads made by the end of the reporting day count.
    """
    if as_of is None:
        return latest_load(policies)
    return latest_load(policies.where(F.col("loaded_at") < day_after(as_of)))


def merge_policy_feed(current: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Upsert a policy feed into the current policy table; the later load wins.

    The merge is a union followed by latest-per-key, so it is idempotent and
    order-independent: merging the same feed twice, or feeds in any order,
    gives the same table.
    """
    rows = feed if current is None else current.unionByName(feed)
    return latest_load(rows)


def distinct_coverages(coverages: DataFrame) -> DataFrame:
    """Coverages once each: rows equal in (policy_id, coverage_no) are copies."""
    return coverages.dropDuplicates(["policy_id", "coverage_no"])


def distinct_payments(payments: DataFrame) -> DataFrame:
    return payments.dropDuplicates(["payment_id"])


def distinct_hits(hits: DataFrame) -> DataFrame:
    return hits.dropDuplicates(["hit_id"])


def clean_payments(payments: DataFrame) -> DataFrame:
    """Premium receipts once each, with a normalised method and reversal and lag columns."""
    return distinct_payments(payments).select(
        "payment_id",
        "policy_id",
        "client_id",
        "amount",
        "paid_on",
        "loaded_on",
        F.lower(trim_space(F.col("method"))).alias("method"),
        F.when(F.col("amount") < 0, 1).otherwise(0).alias("is_reversal"),
        F.datediff("loaded_on", "paid_on").alias("load_lag_days"),
    )


def hit_reason(pages=config.PORTAL_PAGES, host=config.PORTAL_HOST):
    """First failing validation rule of a hit, or NULL for a valid hit."""
    login = trim_space(F.col("login_id"))
    portal = F.col("product") == "portal"
    return (
        F.when(F.col("excluded") == 1, "excluded")
        .when(F.col("source").isin(list(config.EXCLUDED_SOURCES)), "source")
        .when(F.col("visitor_high").isNull() | F.col("visitor_low").isNull(), "visitor")
        .when(login.isNull() | (login == ""), "login")
        .when(portal & ~F.lower(F.col("page")).isin(list(pages)), "page")
        .when(portal & (F.lower(F.col("host")) != host.lower()), "host")
    )


def validate_hits(hits: DataFrame, pages=config.PORTAL_PAGES, host=config.PORTAL_HOST) -> DataFrame:
    """Distinct hits with visitor id, OS and the reason a hit is quarantined (NULL if valid)."""
    return distinct_hits(hits).select(
        "hit_id",
        "product",
        trim_space(F.col("login_id")).alias("login_id"),
        "hit_at",
        F.concat(F.col("visitor_high"), F.lit("_"), F.col("visitor_low")).alias("visitor_id"),
        F.when(F.lower(F.col("os_version")).startswith("android"), "Android").otherwise("iOS").alias("os"),
        hit_reason(pages, host).alias("reason"),
    )


def valid_user_hits(hits: DataFrame, as_of=None) -> DataFrame:
    """Valid hits of users (hit_id, product, login, hit_at), each once, cut at the end of the ``as_of`` day.

    Portal hits must also come from an allowed page and host.
    """
    allowed = F.lower(F.col("page")).isin(list(config.PORTAL_PAGES)) & (F.lower(F.col("host")) == config.PORTAL_HOST)
    h = hits.where(
        (F.col("excluded") == 0)
        & ~F.col("source").isin(list(config.EXCLUDED_SOURCES))
        & F.col("visitor_high").isNotNull()
        & F.col("visitor_low").isNotNull()
        & ((F.col("product") != "portal") | allowed)
    )
    if as_of is not None:
        h = h.where(F.col("hit_at") < day_after(as_of).cast("timestamp_ntz"))
    # Repeated rows are exact copies. Comparing whole rows lets later filters reach the scan.
    return h.select("hit_id", "product", trim_space(F.col("login_id")).alias("login"), "hit_at").distinct()


def user_hits(hits: DataFrame, product: str, as_of=None) -> DataFrame:
    """Valid hits of one product (hit_id, login, hit_at)."""
    return valid_user_hits(hits, as_of).where(F.col("product") == product).drop("product")


def write_hit_split(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid hits and quarantined hits (with their reason) as two tables; together they hold every hit once."""
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("reason").parquet(quarantine_path)


def write_payments(payments: DataFrame, path: str) -> None:
    """Write the de-duplicated receipts as one table, replacing the previous copy.

    De-duplication spans every load, so each run rewrites the whole table;
    Spark commits the new files only when the job succeeds.
    """
    payments.write.mode("overwrite").parquet(path)


def _complete_versions(spark, table_root: str) -> list[int]:
    """Numbers of the complete ``version=<n>`` folders of a versioned table, in order.

    A version is complete once its writer has left its ``_SUCCESS`` file. Any
    error other than a missing table is raised, so that trouble with storage
    never passes for an empty table.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    versions = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    done = lambda n: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table_root}/version={n}/_SUCCESS"))
    return sorted(filter(done, versions))


def read_current_table(spark, table_root: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None before the first write."""
    versions = _complete_versions(spark, table_root)
    return spark.read.parquet(f"{table_root}/version={versions[-1]}") if versions else None


def merge_policy_loads(spark, feed: DataFrame, table_root: str) -> int:
    """Add a feed to the table of all policy loads at ``table_root``; returns the committed version.

    Each load (policy_id, loaded_at) is held once, so the same feed again
    changes nothing and feeds may arrive in any order. A version holds only the
    loads that were new in its feed; ``read_policy_loads`` puts them together.
    """
    loads, versions = feed.dropDuplicates(["policy_id", "loaded_at"]), _complete_versions(spark, table_root)
    if versions:
        known = read_policy_loads(spark, table_root).select("policy_id", "loaded_at")
        loads = loads.join(known, ["policy_id", "loaded_at"], "left_anti").select(feed.columns)
    version = max(versions, default=0) + 1
    loads.write.mode("overwrite").parquet(f"{table_root}/version={version}")
    return version


def read_policy_loads(spark, table_root: str) -> DataFrame | None:
    """Every policy load merged so far, or None before the first feed."""
    versions = _complete_versions(spark, table_root)
    return spark.read.parquet(*(f"{table_root}/version={n}" for n in versions)) if versions else None


def upsert_current_policies(spark, feed: DataFrame, table_root: str) -> int:
    """Merge a policy feed into the current policy table at ``table_root``; returns the committed version.

    Each upsert writes a complete new version next to the old ones; readers
    take the highest committed version, so a failed upsert leaves the
    previous version in force, and a rerun with the same feed writes an
    identical table.
    """
    current = read_current_table(spark, table_root)
    merged = merge_policy_feed(current, feed)
    version = max(_complete_versions(spark, table_root), default=0) + 1
    merged.write.mode("overwrite").parquet(f"{table_root}/version={version}")
    return version
