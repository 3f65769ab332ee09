"""Ranking operators: one best row per key, top-k lists, and exact global ranks.

Global ranks (deciles, quantiles, tie-averaged ranks) never use an
unpartitioned window, which would pull the whole table into one task.
Instead the rows are range-partitioned on the full sort order and sorted
within each partition; each row's global position is its position inside its
partition plus the row counts of all earlier partitions (a table with one row
per partition). Counts and rows must see the same partition boundaries; see
``global_index`` for how that is guaranteed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifemart.operators.staging import stage

_LOW_BITS = (1 << 33) - 1
_COPIES = 16


def best_row_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep one row per key: the first under ``order`` (a list of sort Columns).

    ``row_number() == 1`` is planned with a partial group limit ahead of the
    shuffle, so a hot key ships at most one row per map task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_key(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key under ``order``, numbered from 1 in ``rank_col``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ordered_list(rank: Column, value: Column) -> Column:
    """Aggregate expression: the values of a group as an array ordered by ``rank``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(rank.alias("r"), value.alias("v")))), lambda x: x["v"])


def _range_sorted(df: DataFrame, order, n: int) -> DataFrame:
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
    )


def global_index(df: DataFrame, order, partitions: int | None = None) -> DataFrame:
    """Add ``_gidx`` (0-based position under the total order ``order``) and ``_gtotal`` (row count).

    ``order`` should be a total order (include a unique key) for positions
    to be deterministic. Work is spread over ``partitions`` range partitions
    (default: the session's shuffle partitions); an explicit partition count
    keeps adaptive execution from merging them. The range-partitioned rows are
    written out, so that their counts and their places come from the same
    boundaries, lost executors or not.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(_range_sorted(df, order, n))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition, so these windows are tiny by construction.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_gtotal"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn("_gidx", F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )


def ntile_from_index(idx: Column, total: Column, n: int) -> Column:
    """Equal-count bucket (1..n) of the 0-based position ``idx`` among ``total`` rows.

    Bucket sizes differ by at most one and the larger buckets come first,
    matching SQL ``ntile``.
    """
    r = idx + F.lit(1)
    q = F.floor(total / F.lit(n))
    m = total - q * F.lit(n)
    big = m * (q + F.lit(1))
    return (
        F.when(r <= big, F.floor((r - F.lit(1)) / (q + F.lit(1))) + F.lit(1))
        .otherwise(m + F.floor((r - F.lit(1) - big) / F.greatest(q, F.lit(1))) + F.lit(1))
        .cast("int")
    )


def exact_ntile(df: DataFrame, order, n: int, out: str) -> DataFrame:
    """Add ``out``: SQL ``ntile(n)`` over the whole table under ``order``, computed without a single-task window."""
    indexed = global_index(df, order)
    return indexed.withColumn(out, ntile_from_index(F.col("_gidx"), F.col("_gtotal"), n)).drop("_gidx", "_gtotal")


def average_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: descending rank where tied values share floor(first position + (ties - 1) / 2).

    Ranks are computed over the distinct values and their counts, so the
    global ordering step only sees one row per distinct value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    indexed = global_index(counts, [F.col(value).desc_nulls_last()]).drop("_gtotal")
    # Rows before a value = sum of the tie counts of all larger values.
    before = _running_sum_before(indexed, "_gidx", "_ties")
    ranks = before.select(
        value, (F.col("_before") + F.lit(1) + F.floor((F.col("_ties") - F.lit(1)) / F.lit(2))).cast("int").alias(out)
    )
    # A value that very many rows share (0, say) is spread over several copies of its rank.
    spread = df.withColumn("_copy", F.pmod(F.monotonically_increasing_id(), F.lit(_COPIES)))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_COPIES - 1).cast("long")))
    ranks = ranks.select(F.col(value).alias("_value"), out, copies.alias("_of"))
    same = spread[value].eqNullSafe(ranks["_value"]) & (spread["_copy"] == ranks["_of"])
    return spread.join(ranks, same, "left").drop("_value", "_of", "_copy")


def _running_sum_before(df: DataFrame, idx: str, weight: str) -> DataFrame:
    """Add ``_before``: sum of ``weight`` over rows with a smaller ``idx``, computed block-wise."""
    block_size = F.lit(1 << 20)
    blocked = df.withColumn("_blk", F.floor(F.col(idx) / block_size))
    block_sums = blocked.groupBy("_blk").agg(F.sum(weight).alias("_bsum"))
    # One row per block of a million distinct values: small.
    block_off = block_sums.select(
        "_blk",
        F.coalesce(
            F.sum("_bsum").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_boff"),
    )
    w = Window.partitionBy("_blk").orderBy(idx).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(F.broadcast(block_off), "_blk")
        .withColumn("_before", F.col("_boff") + F.coalesce(F.sum(weight).over(w), F.lit(0)))
        .drop("_blk", "_boff")
    )


def sorted_lookup(df: DataFrame, where: Column | None, order, limit: int | None = None) -> DataFrame:
    """Rows matching ``where`` sorted by ``order`` (a drill-down report), optionally the first ``limit`` only.

    With a limit Spark plans a distributed top-k (each task keeps its best
    ``limit`` rows) rather than a full sort.
    """
    out = df.where(where) if where is not None else df
    out = out.orderBy(*order)
    return out.limit(limit) if limit else out
