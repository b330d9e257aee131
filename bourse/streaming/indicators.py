"""Per-session indicators on the candle stream, with corrections and late candles.

State is kept per session (symbol and local day): the current version of each of its candles
(at most one per minute). When messages arrive, newer versions replace older ones, and every
candle from the earliest changed one onward is recomputed and emitted again with a higher
``version``; re-emitted neighbours carry ``is_recomputed``. Readers take the highest version of each candle, which equals one batch run
over all messages. Sessions expire one day after they end, by event time.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from bourse.functions.numeric import round_half_away
from bourse.functions.timeutil import local_date
from bourse.operators.intraday import INDICATOR_COLUMNS, candle_log
from bourse.operators.latest import latest_per_key
from bourse.settings import LOCAL_OFFSET_SECONDS
from bourse.sources.feeds import CANDLE_FEED
from bourse.streaming.session_series import SessionSeries
from bourse.streaming.sources import parquet_stream

_DAY_MS = 86_400_000

STATE_SCHEMA = StructType([
    StructField("t", ArrayType(LongType())),  # candle_time, epoch microseconds
    StructField("o", ArrayType(DoubleType())),
    StructField("h", ArrayType(DoubleType())),
    StructField("l", ArrayType(DoubleType())),
    StructField("c", ArrayType(DoubleType())),
    StructField("v", ArrayType(LongType())),
    StructField("r", ArrayType(LongType())),  # received_at, epoch microseconds
    StructField("u", ArrayType(LongType())),  # vendor update stamp
    StructField("version", LongType()),
])

EMIT_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("session_date", DateType()),
    StructField("t", LongType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
    StructField("vwap", DoubleType()),
    StructField("sigma", DoubleType()),
    StructField("rsi_raw", DoubleType()),
    StructField("ratio_raw", DoubleType()),
    StructField("version", LongType()),
    StructField("is_recomputed", BooleanType()),
])


_MESSAGE = ["t", "open", "high", "low", "close", "volume", "r", "last_updated"]


def _session_end_ms(session_date: dt.date) -> int:
    midnight = dt.datetime.combine(session_date + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return int(midnight.timestamp() * 1000) - LOCAL_OFFSET_SECONDS * 1000


def _rank(candle: tuple) -> tuple:
    """What decides between two versions of a candle."""
    o, h, lo, c, v, received, updated = candle
    return received, updated, c, v, o, h, lo


def update_session(key, batches, state):
    """Merge arriving versions into the session's state and emit the changed candles onward."""
    symbol, session_date = key
    if state.hasTimedOut:
        state.remove()
        return
    series, version = SessionSeries(), 0
    if state.exists:
        t, o, h, lo, c, v, r, u, version = state.get
        series.times = [int(x) for x in t]
        series.candles = [(*x[:4], int(x[4]), int(x[5]), int(x[6])) for x in zip(o, h, lo, c, v, r, u)]
        series.refresh()
    arrived = set()
    start = None
    for pdf in batches:
        for ti, *new in zip(*(pdf[c].tolist() for c in _MESSAGE)):
            new, old = tuple(new), series.find(ti)
            # Latest arrival wins; ties go to the vendor stamp, then close, then volume.
            if old is None or _rank(new) > _rank(old):
                arrived.add(ti)
                start = min(series.put(ti, new), len(series.times) if start is None else start)
    if start is None:
        return
    series.refresh(start)
    times = series.times
    o, h, lo, c, v, r, u = (list(x) for x in zip(*series.candles))
    vwap, sigma, rsi, ratio = (list(x) for x in zip(*series.values[start:]))
    version += 1
    out = pd.DataFrame({
        "symbol": symbol,
        "session_date": session_date,
        "t": times[start:],
        "open": o[start:], "high": h[start:], "low": lo[start:], "close": c[start:],
        "volume": v[start:],
        "vwap": pd.Series(vwap, dtype="object"),
        "sigma": pd.Series(sigma, dtype="object"),
        "rsi_raw": pd.Series(rsi, dtype="object"),
        "ratio_raw": pd.Series(ratio, dtype="object"),
        "version": version,
        "is_recomputed": [ti not in arrived for ti in times[start:]],
    })
    state.update((times, o, h, lo, c, v, r, u, version))
    deadline = _session_end_ms(session_date) + _DAY_MS
    state.setTimeoutTimestamp(max(deadline, state.getCurrentWatermarkMs() + 1))
    yield out


def indicator_stream(accepted: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Versioned indicator rows from a stream of accepted candle messages (candle-log layout)."""
    prepared = (
        accepted.withWatermark("candle_time", lateness)
        .withColumn("session_date", local_date(F.col("candle_time")))
        .select(
            "symbol", "session_date", "candle_time",
            F.unix_micros("candle_time").alias("t"),
            "open", "high", "low", "close", "volume",
            F.unix_micros("received_at").alias("r"),
            "last_updated",
        )
    )
    emitted = prepared.groupBy("symbol", "session_date").applyInPandasWithState(
        update_session, EMIT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return emitted.select(
        F.timestamp_micros("t").alias("candle_time"),
        "symbol", "open", "high", "low", "close", "volume", "vwap", "sigma",
        round_half_away(F.col("rsi_raw"), 2).alias("rsi14"),
        F.col("ratio_raw").alias("volume_ratio"),
        "version", "is_recomputed",
        F.current_timestamp().alias("created_at"),
        "session_date",
    )


def start_indicator_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           from_log: bool = False) -> StreamingQuery:
    """Run the indicator stream from raw candle files (or from a candle log) into ``out_path``."""
    if from_log:
        from bourse.sources.schemas import RT_CANDLES

        schema = StructType(list(RT_CANDLES.fields) + [StructField("session_date", DateType())])
        accepted = parquet_stream(spark, source, schema, max_files_per_trigger).drop("session_date")
    else:
        accepted = candle_log(parquet_stream(spark, source, CANDLE_FEED, max_files_per_trigger))
    rows = indicator_stream(accepted)
    writer = (
        rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
        .partitionBy("session_date").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_indicators(rows: DataFrame) -> DataFrame:
    """Highest version of each (symbol, candle_time) from the versioned indicator table."""
    latest = latest_per_key(rows.select(*INDICATOR_COLUMNS, "version"), ["symbol", "candle_time"], ["version"])
    return latest.select(*INDICATOR_COLUMNS)
