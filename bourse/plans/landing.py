"""Landing jobs: vendor responses into the staged layout, read back from there."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.parsing import day_from_text
from bourse.sources import tables as tb
from bourse.sources import vendor


def land_bars(spark: SparkSession, responses: Sequence[tuple[DataFrame, Column | None]], lake_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land daily bar responses by processing date and batch, and return them as staged.

    Each response comes with the symbol that was asked for, or None if the response names it, and has the columns ``source``, ``batch_id`` and
    ``processing_date`` of its request. Responses of one layout belong in one table, however many symbols they are for.
    """
    schema = vendor.landing_schema(vendor.BARS, f"{vendor.LINEAGE}, processing_date date")
    batches = [
        vendor.normalized(
            response, vendor.BARS, symbol, source=F.col("source"), batch_id=F.col("batch_id"),
            ingested_at=vendor.stamp(loaded_at), processing_date=day_from_text(F.col("processing_date").cast("string")),
        )
        for response, symbol in responses
    ]
    bars = vendor.union_batches(spark, batches, schema).withColumn("symbol", F.upper("symbol"))
    tb.write_staging(bars, lake_root, "ohlcv")
    return tb.read_staging(spark, lake_root, "ohlcv", schema)


def land_events(spark: SparkSession, responses: Sequence[DataFrame], lake_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land the full history of corporate events in place of what was staged, and return it as staged; every fetch is kept."""
    schema = vendor.landing_schema(vendor.EVENTS)
    batches = [
        vendor.normalized(r, vendor.EVENTS, source=F.col("source"), batch_id=F.col("batch_id"), ingested_at=vendor.stamp(loaded_at)) for r in responses
    ]
    events = vendor.union_batches(spark, batches, schema).withColumns({c: F.upper(c) for c in ("symbol", "event_code")})
    path = tb.staging_path(lake_root, "events")
    tb.write_table(events, path, None, "overwrite")
    return spark.read.schema(schema).parquet(path)


def land_listing(listing: DataFrame, metadata: DataFrame, lake_root: str, loaded_at: dt.datetime | None = None,
                 watch: Sequence[str] | None = None) -> DataFrame:
    """Land an exchange listing, enriched from the metadata, and return it as staged."""
    rows = vendor.normalized(listing, vendor.LISTING, source=F.col("source"), batch_id=F.col("batch_id"))
    found = vendor.enriched_listing(rows, metadata, watch).withColumn("ingested_at", vendor.stamp(loaded_at))
    path = tb.staging_path(lake_root, "symbols")
    tb.write_table(found, path, None, "overwrite")
    return found.sparkSession.read.schema(found.schema).parquet(path)
