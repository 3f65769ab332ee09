"""Join operators shared by the feature tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifemart.operators.staging import stage


def attach_features(spine: DataFrame, blocks, key) -> DataFrame:
    """Left-join one-row-per-key feature blocks onto a spine.

    Every block must already be unique on ``key`` (an aggregate or a best-row
    pick), so the spine keeps its row count; a missing block leaves NULLs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return reduce(lambda acc, block: acc.join(block, keys, "left"), blocks, spine)


def attach_in_steps(spine: DataFrame, blocks: list[DataFrame], key, at_once: int = 4) -> DataFrame:
    """``attach_features`` for many blocks over large tables: ``at_once`` blocks are joined, then the result is written.

    Spark joins all blocks of a key in one stage, in which every task holds a
    sort buffer and an aggregation table for each of them. In steps, the memory
    needed does not grow with the number of blocks.
    """
    for first in range(0, len(blocks), at_once):
        spine = attach_features(stage(spine) if first else spine, blocks[first : first + at_once], key)
    return spine


def flag_exists(df: DataFrame, other: DataFrame, left_key: str, right_key: str, name: str) -> DataFrame:
    """Keep every row of ``df`` and add a 0/1 column: does ``other`` hold the key?"""
    keys = other.select(F.col(right_key).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    return (
        df.join(keys, df[left_key] == keys["_fk"], "left")
        .withColumn(name, F.when(F.col("_fk").isNotNull(), 1).otherwise(0))
        .drop("_fk")
    )


def join_roles(df: DataFrame, dim: DataFrame, key: str, roles: dict, columns) -> DataFrame:
    """Left-join one dimension under several roles, e.g. an agent table as writer and as servicer.

    ``roles`` maps a foreign-key column of ``df`` to the prefix its
    dimension columns get (``{"writer_id": "writer", "servicer_id": "servicer"}``).
    """
    out = df
    for fk, prefix in roles.items():
        side = dim.select(F.col(key).alias(fk), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
        out = out.join(side, fk, "left")
    return out


def decode_lookup(df: DataFrame, codes: DataFrame, domain: str, key: Column, out: str) -> DataFrame:
    """Left-join a description from one domain of a generic (domain, code, description) code table.

    The code table is filtered to the domain first; it is a small reference
    table, so it is broadcast. ``key`` may be any expression over ``df``.
    """
    dim = codes.where(F.col("domain") == domain).select(F.col("code").alias("_code"), F.col("description").alias(out))
    return df.join(F.broadcast(dim), key == F.col("_code"), "left").drop("_code")


def join_interval(points: DataFrame, spans: DataFrame, key: str, at: str, lo: str, hi: str) -> DataFrame:
    """Each point joined to the spans of its key that contain it (``lo <= at <= hi``; a NULL ``hi`` is open).

    The equality on ``key`` lets Spark hash- or sort-merge-join; the range is a
    residual condition on the matched pairs.
    """
    s = spans.withColumnRenamed(key, "_span_key")
    cond = (
        (F.col(key) == F.col("_span_key"))
        & (F.col(at) >= F.col(lo))
        & (F.col(hi).isNull() | (F.col(at) <= F.col(hi)))
    )
    return points.join(s, cond).drop("_span_key")


def join_extreme_rows(df: DataFrame, key: str, value: str, largest: bool = True) -> DataFrame:
    """The rows holding each key's largest (or smallest) non-NULL ``value``; tied rows are all kept.

    The extreme is aggregated per key and joined back, so a hot key is
    combined map-side before the shuffle.
    """
    ext = (F.max if largest else F.min)(value).alias("_ext")
    best = df.where(F.col(value).isNotNull()).groupBy(key).agg(ext)
    return df.join(best, key).where(F.col(value) == F.col("_ext")).drop("_ext")


def union_all(frames) -> DataFrame:
    """Bag union by column name; a column missing from some input is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames) -> DataFrame:
    """Set union by column name."""
    return union_all(frames).distinct()
