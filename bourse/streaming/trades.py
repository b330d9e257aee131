"""One-minute candles from the single trades of the socket log, as a stream.

Trades may arrive in any order and hours late, so no minute is ever closed. Each micro-batch is reduced to one partial candle per symbol
and minute, and partial candles of a minute merge into the whole one. The stream keeps no state, and a very liquid symbol is reduced
before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.feed import json_field, parsed
from bourse.sources.feeds import FEED_LOG
from bourse.streaming.sources import parquet_stream

_KEY = ["symbol", "candle_time"]


def trades(log: DataFrame) -> DataFrame:
    """Single trades of ``log(seq, received_at, payload)`` with a symbol and a price and quantity above 0."""
    rows = parsed(log).where(F.col("tag") == "t").select(
        "seq", "received_at", json_field("$.symbol", "string").alias("symbol"), json_field("$.matchPrice", "double").alias("price"),
        json_field("$.matchQtty", "bigint").alias("quantity"),
    )
    return rows.where("symbol != '' and price > 0 and quantity > 0")


def partial_candles(rows: DataFrame) -> DataFrame:
    """One mergeable candle per symbol and minute. The traded value is a decimal, so its sum doesn't depend on the order."""
    place = F.struct("received_at", "seq")
    price = F.struct(place.alias("place"), F.col("price"))
    value = F.col("price").cast("decimal(18,8)") * F.col("quantity").cast("decimal(18,0)")
    return rows.groupBy("symbol", F.date_trunc("minute", "received_at").alias("candle_time")).agg(
        F.min(price).alias("first"), F.max(price).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("quantity").alias("volume"), F.count("*").alias("trades"), F.sum(value).alias("value"),
    )


def merged_candles(partial: DataFrame) -> DataFrame:
    """Whole candles with open, high, low, close, volume, number of trades and volume-weighted price."""

    def total(name: str) -> Column:
        return F.sum(name).alias(name)

    whole = partial.groupBy(*_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        total("volume"), total("trades"), total("value"),
    )
    return whole.select(
        *_KEY, F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "volume", "trades",
        (F.col("value").cast("double") / F.col("volume")).alias("vwap"),
    )


def start_trade_candles(spark: SparkSession, source: str, path: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the socket log at ``source`` into partial candles, a folder per micro-batch.

    A micro-batch that is repeated after a failure writes its own folder anew, so nothing is lost or counted twice.
    """

    def write(batch: DataFrame, number: int) -> None:
        partial_candles(batch).write.mode("overwrite").parquet(f"{path}/batch={number}")

    rows = trades(parquet_stream(spark, source, FEED_LOG, max_files_per_trigger))
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
