"""Landed feeds as they arrive from vendors, each read with a declared schema.

A feed folder holds one Parquet dataset per feed, ``<root>/<name>.parquet``. Declaring the schema
keeps reads from inferring types and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Staged daily bars (stocks and indices share the layout); every field as landed.
BAR_FEED = _schema(
    ("symbol", StringType()),
    ("time", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("source", StringType()),
    ("batch_id", StringType()),
    ("ingested_at", StringType()),
    ("processing_date", StringType()),
)

LISTING_FEED = _schema(
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector_name", StringType()),
    ("company_profile", StringType()),
    ("listing_date", StringType()),
    ("exchange_code", StringType()),
    ("listed_status", StringType()),
    ("source", StringType()),
    ("batch_id", StringType()),
    ("ingested_at", StringType()),
)

EVENT_FEED = _schema(
    ("id", StringType()),
    ("ticker", StringType()),
    ("event_code", StringType()),
    ("event_title", StringType()),
    ("value_per_share", StringType()),
    ("display_date", StringType()),
    ("source", StringType()),
    ("batch_id", StringType()),
    ("ingested_at", StringType()),
)

HOLIDAY_LIST = _schema(("holiday_date", DateType()), ("holiday_name", StringType()))

# One-minute candle messages in arrival order.
CANDLE_FEED = _schema(
    ("received_at", TimestampType()),
    ("symbol", StringType()),
    ("resolution", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("bar_type", StringType()),
    ("time", LongType()),
    ("last_updated", LongType()),
)

# Raw market-data socket messages, one JSON object per row.
FEED_LOG = _schema(("seq", LongType()), ("received_at", TimestampType()), ("payload", StringType()))

SCHEMAS = {
    "bar_feed": BAR_FEED,
    "index_feed": BAR_FEED,
    "listing_feed": LISTING_FEED,
    "event_feed": EVENT_FEED,
    "holiday_list": HOLIDAY_LIST,
    "candle_feed": CANDLE_FEED,
    "long_session_feed": CANDLE_FEED,
    "feed_log": FEED_LOG,
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed feed ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(root, name))
