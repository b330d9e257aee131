"""Local market time from UTC instants, independent of the session time zone."""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.settings import LOCAL_OFFSET_SECONDS


def local_epoch_seconds(ts: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Seconds since the epoch on the local wall clock."""
    return F.unix_seconds(ts) + F.lit(offset_seconds)


def local_date(ts: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date of an instant."""
    days = F.floor(local_epoch_seconds(ts, offset_seconds) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def local_second_of_day(ts: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Seconds since local midnight, 0..86399."""
    return F.pmod(local_epoch_seconds(ts, offset_seconds), F.lit(86400))


def local_date_of_instant(instant, offset_seconds: int = LOCAL_OFFSET_SECONDS):
    """The local date of a Python ``datetime`` (aware, or naive meaning UTC)."""
    import datetime as dt

    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return (instant.astimezone(dt.timezone.utc) + dt.timedelta(seconds=offset_seconds)).date()


def on_local_day(epoch: Column, day, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Whether an epoch-second column lies on local ``day``: a plain range, so a Parquet scan can skip other days."""
    start = calendar.timegm(day.timetuple()) - offset_seconds
    return (epoch >= F.lit(start)) & (epoch < F.lit(start + 86400))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, as a double, for two timestamps."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def timestamp_literal(instant) -> Column:
    """A timestamp literal for a Python ``datetime`` (naive means UTC), zone-independent."""
    import datetime as dt

    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
