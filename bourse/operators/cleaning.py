"""Bronze and silver layers: type landed rows, then keep the current version of each key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.labels import event_label
from bourse.functions.parsing import day_from_text, day_from_text_or_dmy, instant_from_text, number_from_text
from bourse.functions.timeutil import timestamp_literal
from bourse.operators.latest import latest_per_key

SILVER_BAR_COLUMNS = [
    "symbol", "trading_date", "open_price", "high_price", "low_price", "close_price", "volume",
    "source", "batch_id", "ingested_at", "updated_at",
]


def bronze_bars(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staged bars typed into the bronze layout; every row kept, unreadable values null.

    The symbol is upper-cased only; an unreadable ingest stamp becomes ``as_of``.
    """
    return raw.select(
        F.upper("symbol").alias("symbol"),
        day_from_text(F.col("time")).alias("time"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("long").alias("volume"),
        "source",
        "batch_id",
        F.coalesce(instant_from_text(F.col("ingested_at")), timestamp_literal(as_of)).alias("ingested_at"),
        F.call_function("try_to_date", F.col("processing_date"), F.lit("yyyy-MM-dd")).alias("processing_date"),
    )


def silver_bars(
    raw: DataFrame,
    as_of: dt.datetime,
    day: dt.date | None = None,
    symbol_name: str = "symbol",
) -> DataFrame:
    """Current version of each (symbol, trading_date) from staged bars.

    Works on stock and index bars alike. Rows whose day cannot be read are dropped. The latest
    ingest stamp wins; ties go to the greatest batch id, close and volume (nulls lowest).
    """
    typed = raw.select(
        F.upper(F.trim("symbol")).alias("symbol"),
        day_from_text(F.col("time")).alias("trading_date"),
        F.col("open").cast("double").alias("open_price"),
        F.col("high").cast("double").alias("high_price"),
        F.col("low").cast("double").alias("low_price"),
        F.col("close").cast("double").alias("close_price"),
        F.col("volume").cast("long").alias("volume"),
        "source",
        "batch_id",
        F.coalesce(instant_from_text(F.col("ingested_at")), timestamp_literal(as_of)).alias("ingested_at"),
    ).where(F.col("trading_date").isNotNull())
    if day is not None:
        typed = typed.where(F.col("trading_date") == F.lit(day))
    latest = latest_per_key(
        typed,
        ["symbol", "trading_date"],
        ["ingested_at", "batch_id", "close_price", "volume"],
    )
    out = latest.withColumn("updated_at", timestamp_literal(as_of)).select(*SILVER_BAR_COLUMNS)
    if symbol_name != "symbol":
        out = out.withColumnRenamed("symbol", symbol_name)
    return out


def bars_known_at(raw: DataFrame, instant: dt.datetime) -> DataFrame:
    """Silver bars as known at ``instant``: only rows ingested at or before it are used."""
    stamp = instant_from_text(F.col("ingested_at"))
    known = raw.where(stamp.isNotNull() & (stamp <= timestamp_literal(instant)))
    return silver_bars(known, as_of=instant)


LISTING_COLUMNS = [
    "symbol", "company_name", "sector_name", "company_profile", "listing_date", "exchange_code",
    "listed_status", "source", "batch_id", "updated_at",
]


def _typed_listing(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.upper(F.trim("ticker")).alias("symbol"),
        "company_name",
        "sector_name",
        "company_profile",
        day_from_text_or_dmy(F.col("listing_date")).alias("listing_date"),
        F.coalesce(F.col("exchange_code"), F.lit("HOSE")).alias("exchange_code"),
        F.coalesce(F.col("listed_status"), F.lit("LISTED")).alias("listed_status"),
        "source",
        "batch_id",
        instant_from_text(F.col("ingested_at")).alias("ingested_at"),
    )


def bronze_listing(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Listing rows typed, with exchange HOSE and status LISTED as defaults; every row kept."""
    typed = _typed_listing(raw)
    return typed.withColumn("ingested_at", F.coalesce("ingested_at", timestamp_literal(as_of)))


def silver_listing(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One current row per symbol from listing snapshots.

    The latest ingest stamp wins (a missing stamp counts as earliest); ties go to the greatest
    batch id, then company name. Symbols missing from the newest snapshot keep their last row.
    """
    latest = latest_per_key(_typed_listing(raw), ["symbol"], ["ingested_at", "batch_id", "company_name"])
    return latest.withColumn("updated_at", timestamp_literal(as_of)).select(*LISTING_COLUMNS)


def bronze_events(raw: DataFrame, as_of: dt.datetime, processing_date: dt.date | None = None) -> DataFrame:
    """Corporate events typed into the bronze layout; repeats kept, codes upper-cased."""
    pdate = processing_date or as_of.date()
    return raw.select(
        F.col("id").alias("event_id"),
        F.upper(F.trim("ticker")).alias("symbol"),
        F.upper(F.trim("event_code")).alias("event_code"),
        F.col("event_title").alias("event_title_vi"),
        number_from_text(F.col("value_per_share")).alias("value_per_share"),
        day_from_text(F.col("display_date")).alias("event_date"),
        "source",
        "batch_id",
        F.coalesce(instant_from_text(F.col("ingested_at")), timestamp_literal(as_of)).alias("ingested_at"),
        F.lit(pdate).alias("processing_date"),
    )


EVENT_COLUMNS = [
    "event_id", "symbol", "event_date", "event_code", "event_label", "title_vi", "value", "source",
    "ingested_at",
]


def silver_events(raw: DataFrame) -> DataFrame:
    """One row per event id: the latest fetch, its code labelled.

    A missing ingest stamp counts as earliest; ties go to the greatest batch id, then title.
    """
    typed = raw.select(
        F.col("id").alias("event_id"),
        F.upper(F.trim("ticker")).alias("symbol"),
        day_from_text(F.col("display_date")).alias("event_date"),
        F.upper(F.trim("event_code")).alias("event_code"),
        F.col("event_title").alias("title_vi"),
        number_from_text(F.col("value_per_share")).alias("value"),
        "source",
        "batch_id",
        instant_from_text(F.col("ingested_at")).alias("ingested_at"),
    )
    latest = latest_per_key(typed, ["event_id"], ["ingested_at", "batch_id", "title_vi"])
    return latest.withColumn("event_label", event_label(F.col("event_code"))).select(*EVENT_COLUMNS)
