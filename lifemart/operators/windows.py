"""Window operators over ordered events of one key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_events(df: DataFrame, keys, order, out: str = "seq") -> DataFrame:
    """Number each key's events from 1 under ``order`` and flag the first one (``is_first``)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    n = F.row_number().over(w)
    return df.withColumn(out, n).withColumn("is_first", F.when(F.col(out) == 1, 1).otherwise(0))


def running_min(df: DataFrame, keys, order, value: str, out: str) -> DataFrame:
    """Running minimum of ``value`` per key up to and including the current row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.min(value).over(w))


def state_transitions(df: DataFrame, keys, order, state: str, at: str) -> DataFrame:
    """Pair each row with the previous row of its key: adds ``prev_<state>`` and ``prev_<at>``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(f"prev_{state}", F.lag(state).over(w)).withColumn(f"prev_{at}", F.lag(at).over(w))
