"""Incremental jobs over event feeds read as streams.

Both jobs follow one pattern:

* the feed is read with Structured Streaming and its declared schema;
* repeated event ids are dropped by ``dropDuplicates`` on the id, whose
  state lives in the query checkpoint, so an event that arrives twice, even
  across restarts, counts once; there is no watermark, so late events are
  never dropped;
* each micro-batch is reduced to partial aggregates per key and written as
  its own ``batch=<id>`` partition with partition overwrite, which makes a
  replayed batch (after a failure between write and commit) idempotent;
* every ``FOLD_EVERY`` batches, all partials so far are merged per key (min of
  minima, max of maxima, sum of counts) into a new version of the target table,
  named after the last batch that it holds. Readers merge the newest version
  with the few batches behind it, however long the stream has run.

Restarting with the same checkpoint folder continues from the last committed
batch without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.text import trim_space
from lifemart.sources.schemas import PREMIUM_PAYMENTS, WEB_HITS


#: Batches that readers merge with the target table, at most.
FOLD_EVERY = 20
#: Input files per micro-batch, so that a first run over a long log works in steps.
FILES_PER_BATCH = 1000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of all folders ``<name>=<number>`` in ``path``."""
    folder, files = _files(spark, path)
    found = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(entry.split("=")[1]) for entry in found if entry.startswith(f"{name}="))


class TargetTable:
    """The merged result of a stream: versions with everything up to a batch, and the batches behind them.

    ``merge`` combines partial rows per key into rows with the same columns.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge):
        self.spark, self.schema, self.merge = spark, schema, merge
        self.batches, self.versions = os.path.join(root, "batches"), os.path.join(root, "versions")
        self._own: list[int] = []

    def _newest(self) -> int:
        complete = [
            version
            for version in _numbers(self.spark, self.versions, "last_batch")
            if (done := _files(self.spark, f"{self.versions}/last_batch={version}/_SUCCESS"))[1].exists(done[0])
        ]
        return max(complete, default=-1)

    def read(self) -> DataFrame:
        """One row per key over all committed batches; empty before the first."""
        newest = self._newest()
        paths = [f"{self.versions}/last_batch={newest}"] if newest >= 0 else []
        paths += [f"{self.batches}/batch={n}" for n in _numbers(self.spark, self.batches, "batch") if n > newest]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def add(self, partial: DataFrame, batch_id: int) -> None:
        """Write one batch (again, after a failure) and fold the batches if there are enough."""
        partial.write.mode("overwrite").parquet(f"{self.batches}/batch={batch_id}")
        self._own.append(batch_id)
        if batch_id - self._newest() >= FOLD_EVERY:
            self.read().write.mode("overwrite").parquet(f"{self.versions}/last_batch={batch_id}")
            for folded in set(self._own):  # only what this run wrote itself; earlier runs' folders are never read again
                folder, files = _files(self.spark, f"{self.batches}/batch={folded}")
                files.delete(folder, True)
            self._own = []


def _run(stream: DataFrame, reduce_batch, target: TargetTable, checkpoint: str, available_now: bool = True):
    """Start the query with its seen event ids on disk (RocksDB) rather than in memory."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, batch_id: target.add(reduce_batch(batch), batch_id)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        query.awaitTermination()
    return query


def _read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def valid_portal_hits(hits: DataFrame) -> DataFrame:
    """Valid portal hits (same rules as the batch job, without a reporting-date cut), once per hit id."""
    valid = hits.where(
        (F.col("product") == "portal")
        & (F.col("excluded") == 0)
        & ~F.col("source").isin(list(config.EXCLUDED_SOURCES))
        & F.col("visitor_high").isNotNull()
        & F.col("visitor_low").isNotNull()
        & F.lower(F.col("page")).isin(list(config.PORTAL_PAGES))
        & (F.lower(F.col("host")) == config.PORTAL_HOST)
    )
    return valid.select("hit_id", trim_space(F.col("login_id")).alias("login"), "hit_at").dropDuplicates(["hit_id"])


def _hits_per_login(batch: DataFrame) -> DataFrame:
    return batch.groupBy("login").agg(
        F.min("hit_at").alias("first_hit"), F.max("hit_at").alias("last_hit"), F.count(F.lit(1)).alias("hits")
    )


def _merge_logins(parts: DataFrame) -> DataFrame:
    return parts.groupBy("login").agg(
        F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit"), F.sum("hits").alias("hits")
    )


def _login_table(spark: SparkSession, state_root: str) -> TargetTable:
    schema = "login string, first_hit timestamp_ntz, last_hit timestamp_ntz, hits long"
    return TargetTable(spark, state_root, schema, _merge_logins)


def run_portal_activity_stream(spark: SparkSession, hits_path: str, state_root: str, available_now: bool = True):
    """Start (or resume) the portal activity stream over the hit files at ``hits_path``.

    ``state_root`` holds the checkpoint and the target table; it must be a
    shared folder on a cluster.
    """
    stream = valid_portal_hits(_read_stream(spark, hits_path, WEB_HITS))
    return _run(
        stream,
        _hits_per_login,
        _login_table(spark, state_root),
        os.path.join(state_root, "checkpoint"),
        available_now,
    )


def portal_activity_table(spark: SparkSession, holders: DataFrame, state_root: str) -> DataFrame:
    """Current portal registration and last login per account, merged from all committed batches."""
    per_login = _login_table(spark, state_root).read()
    accounts = holders.where(F.col("portal_login").isNotNull()).select("client_id", "portal_login")
    return accounts.join(per_login, accounts["portal_login"] == per_login["login"]).select(
        "client_id",
        "portal_login",
        F.col("first_hit").alias("registered_at"),
        F.when(F.col("hits") > 1, F.col("last_hit")).alias("last_login_at"),
        F.col("hits").cast("long"),
    )


def _payments_per_day(batch: DataFrame) -> DataFrame:
    late = F.datediff(F.col("loaded_on"), F.col("paid_on")) > 7
    return batch.groupBy("paid_on").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.count(F.when(late, 1)).alias("late"),
    )


def _merge_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("paid_on").agg(
        F.sum("payments").cast("long").alias("payments"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("late").cast("long").alias("late"),
    )


def _day_table(spark: SparkSession, state_root: str) -> TargetTable:
    return TargetTable(spark, state_root, "paid_on date, payments long, amount decimal(28,2), late long", _merge_days)


def run_payment_stream(spark: SparkSession, payments_path: str, state_root: str, available_now: bool = True):
    """Start (or resume) the daily premium receipts stream over the payment files at ``payments_path``."""
    stream = (
        _read_stream(spark, payments_path, PREMIUM_PAYMENTS)
        .select("payment_id", "paid_on", "loaded_on", "amount")
        .dropDuplicates(["payment_id"])
    )
    return _run(
        stream,
        _payments_per_day,
        _day_table(spark, state_root),
        os.path.join(state_root, "checkpoint"),
        available_now,
    )


def payment_daily_totals_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Daily receipts per payment date, merged from all committed batches (late loads update their own day)."""
    return _day_table(spark, state_root).read()
