"""Sums that are the same in whatever order the rows arrive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: Column | str) -> Column:
    """Sum of doubles to ten decimal places, as a double.

    Adding doubles rounds after each row, so another order of the rows changes the
    last digits; decimals add up exactly.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(38,10)")).cast("double")
