"""Rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(c, digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is zero or null."""
    return F.try_divide(num, den)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.nanvl(c, F.lit(None).cast("double"))
