"""Lenient parsing of landed text into typed columns. Bad input becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T' or one space, clock with optional fraction, optional zone.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def day_from_text(c: Column) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; null when they are not such a date."""
    return F.call_function("try_to_date", F.substring(c, 1, 10), F.lit("yyyy-MM-dd"))


def day_from_text_or_dmy(c: Column) -> Column:
    """``yyyy-MM-dd`` first, then ``dd/MM/yyyy``; null when neither fits."""
    return F.coalesce(
        F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")),
        F.call_function("try_to_date", c, F.lit("dd/MM/yyyy")),
    )


def instant_from_text(c: Column) -> Column:
    """An ISO instant ('T' or one space before the clock; no zone or 'Z' means UTC), else null.

    The text is checked against the ISO shape first, so that a bare year or date is not
    accepted as midnight, and a zone is added when absent so the result does not depend on
    the session time zone.
    """
    s = F.trim(c)
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def number_from_text(c: Column) -> Column:
    """Text such as ``1000.0`` read as a double; ``n/a``, empty or junk give null."""
    return F.trim(c).try_cast("double")
