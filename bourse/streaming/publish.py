"""Closed candles of the raw socket log as a stream of JSON text messages, and those messages read back.

Two checkpointed queries: one publishes the messages as text files, the other turns them into a table. The file sink commits
each micro-batch once, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.functions.numeric import round_half_away
from bourse.operators.feed import json_field, parsed
from bourse.settings import LOCAL_OFFSET_SECONDS
from bourse.sources.feeds import FEED_LOG
from bourse.streaming.sources import parquet_stream

#: Name of the counts that each micro-batch reports.
COUNTS = "candle_publish"
PRICES = ("open", "high", "low", "close")
_MESSAGE = (
    "received_at string, symbol string, resolution string, open double, high double, low double, close double, volume bigint, "
    "type string, time bigint, lastUpdated bigint"
)
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_OFFSET = f"{LOCAL_OFFSET_SECONDS * 1_000_000}L"


def closed_candles(log: DataFrame) -> DataFrame:
    """Closed candles of ``log(seq, received_at, payload)`` with rounded prices; a missing price is 0. Other messages are left out."""
    prices = [F.coalesce(round_half_away(json_field(f"$.{p}", "double"), 2), F.lit(0.0)).alias(p) for p in PRICES]
    return parsed(log).where(F.col("tag") == "bc").select(
        "received_at", *[json_field(f"$.{c}", "string").alias(c) for c in ("symbol", "resolution", "type")], *prices,
        *[json_field(f"$.{c}", "bigint").alias(c) for c in ("volume", "time", "lastUpdated")],
    )


def valid_closed_candle() -> Column:
    """A symbol, four prices above 0, a volume of 0 or more and a time."""
    checks = [F.col("symbol") != "", F.col("volume") >= 0, F.col("time").isNotNull(), *[F.col(p) > 0 for p in PRICES]]
    out = F.lit(True)
    for check in checks:
        out = out & F.coalesce(check, F.lit(False))
    return out


def candle_messages(candles: DataFrame) -> DataFrame:
    """``value``: each candle as a JSON message. ``received_at`` is local time without offset, whatever the session's time zone."""
    local = F.expr(f"timestampadd(MICROSECOND, unix_micros(received_at) + {_OFFSET}, {_EPOCH})")
    stamp = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("received_at")
    return candles.select(F.to_json(F.struct(stamp, "symbol", "resolution", *PRICES, "volume", "type", "time", "lastUpdated")).alias("value"))


def read_messages(messages: DataFrame) -> DataFrame:
    """The candles in ``messages(value)``. Text that isn't such a message gives no row."""
    m = messages.select(F.from_json("value", _MESSAGE).alias("m")).where("m.symbol is not null").select("m.*")
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, try_cast(received_at as timestamp_ntz)) - {_OFFSET}")
    return m.select(
        F.timestamp_micros(micros).alias("received_at"), F.timestamp_seconds("time").alias("candle_time"), "symbol", "resolution", *PRICES,
        "volume", "type", F.col("lastUpdated").alias("last_updated"),
    )


def _started(rows: DataFrame, kind: str, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format(kind).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_publish(spark: SparkSession, source: str, messages: str, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish the valid closed candles of the socket log at ``source``; every micro-batch reports its counts as ``COUNTS``."""
    valid = valid_closed_candle()
    candles = closed_candles(parquet_stream(spark, source, FEED_LOG, max_files_per_trigger)).observe(
        COUNTS, F.count(F.lit(1)).alias("received"), F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("dropped")
    )
    return _started(candle_messages(candles.where(valid)), "text", messages, checkpoint, available_now)


def start_reading(spark: SparkSession, messages: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the published messages into a table of candles."""
    return _started(read_messages(spark.readStream.text(messages)), "parquet", path, checkpoint, available_now)
