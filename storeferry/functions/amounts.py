"""Exact decimal aggregations for monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeferry.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Return the sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0.

    Dividing two high-precision decimals would leave too few decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
