"""Intraday candles: accepted messages, current versions and per-session indicators.

A session is one symbol on one local (UTC+7) calendar day; candles are ordered by candle time.
VWAP, sigma, volume ratio and overlays are native running or sliding windows over the session.
The intraday RSI depends on its own previous value, so it is one ordered ``mapInPandas`` pass
over rows clustered by session; a session has at most one candle per minute (1,440), and a
symbol's versions are collapsed first by a partial aggregation before any shuffle, so a symbol
with a large share of all messages does not make a large session.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bourse.functions.numeric import round_half_away
from bourse.functions.timeutil import local_date, local_second_of_day
from bourse.operators.latest import latest_per_key
from bourse.operators.scan import clustered, ordered_scan
from bourse.settings import (
    BAND_K,
    LOCAL_OFFSET_SECONDS,
    RSI_BUFFER,
    RSI_PERIOD,
    SESSION_END_SECONDS,
    SESSION_START_SECONDS,
    VOLUME_LOOKBACK,
)

CANDLE_LOG_COLUMNS = [
    "received_at", "candle_time", "symbol", "resolution", "open", "high", "low", "close", "volume",
    "last_updated",
]
INDICATOR_COLUMNS = [
    "candle_time", "symbol", "open", "high", "low", "close", "volume", "vwap", "sigma", "rsi14",
    "volume_ratio",
]


def valid_candle() -> F.Column:
    """A message worth keeping: a symbol, four positive prices and a non-negative volume."""
    cond = F.col("symbol").isNotNull() & (F.col("symbol") != "")
    for p in ("open", "high", "low", "close"):
        cond = cond & F.coalesce(F.col(p) > 0, F.lit(False))
    return cond & F.coalesce(F.col("volume") >= 0, F.lit(False))


def candle_log(feed: DataFrame) -> DataFrame:
    """Accepted candle messages in the candle-log layout; repeats and versions kept."""
    return feed.where(valid_candle()).select(
        "received_at",
        F.timestamp_seconds("time").alias("candle_time"),
        "symbol",
        "resolution",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "last_updated",
    )


def latest_candles(log: DataFrame) -> DataFrame:
    """Current version of each (symbol, candle_time): the message received last.

    Ties go to the greatest vendor update stamp, then close, then volume; the whole message wins.
    """
    cols = ["symbol", "candle_time", "open", "high", "low", "close", "volume", "received_at", "last_updated"]
    latest = latest_per_key(
        log.select(*cols), ["symbol", "candle_time"], ["received_at", "last_updated", "close", "volume"]
    )
    return latest


def with_session(df: DataFrame) -> DataFrame:
    """Add the session day and the local clock (seconds since local midnight)."""
    return df.withColumn("session_date", local_date(F.col("candle_time"))).withColumn(
        "_sod", local_second_of_day(F.col("candle_time"))
    )


def _session_window():
    return Window.partitionBy("symbol", "session_date").orderBy("candle_time")


def vwap_columns(k: float = BAND_K) -> list[F.Column]:
    """Running session VWAP and volume-weighted sigma over candles inside trading hours."""
    w = _session_window().rowsBetween(Window.unboundedPreceding, 0)
    inside = F.col("_sod").between(SESSION_START_SECONDS, SESSION_END_SECONDS)
    p = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    v = F.col("volume").cast("double")
    sv = F.sum(F.when(inside, v)).over(w)
    spv = F.sum(F.when(inside, p * v)).over(w)
    sppv = F.sum(F.when(inside, p * p * v)).over(w)
    vwap = F.when(sv > 0, spv / sv)
    sigma = F.when(sv > 0, F.sqrt(F.greatest(sppv / sv - vwap * vwap, F.lit(0.0))))
    return [vwap.alias("vwap"), sigma.alias("sigma")]


def volume_ratio_column(lookback: int = VOLUME_LOOKBACK) -> F.Column:
    """Volume over the mean of the ``lookback`` previous candles of the session, 2 decimals.

    Rounded half away from zero on the exact ratio ``lookback * v / S`` (S the sum of the
    previous volumes) with integer arithmetic, so the result never depends on float ties.
    """
    w = _session_window()
    prev = w.rowsBetween(-lookback, -1)
    total = F.sum("volume").over(prev)
    enough = F.count("volume").over(prev) == lookback
    scaled = F.col("volume") * F.lit(200 * lookback) + total
    hundredths = F.call_function("div", scaled, F.lit(2) * total)
    return F.when(enough & (total > 0), hundredths / F.lit(100.0)).alias("volume_ratio")


def exact_ratio_hundredths(volume: int, total: int, lookback: int = VOLUME_LOOKBACK) -> float:
    """The same rounding as ``volume_ratio_column`` for Python integers."""
    return ((volume * 200 * lookback + total) // (2 * total)) / 100.0


def session_vwap(latest: DataFrame, k: float = BAND_K) -> DataFrame:
    """Per candle: session VWAP, sigma and the bands ``vwap ± k·sigma``."""
    s = with_session(latest).select("symbol", "candle_time", "session_date", "_sod", "high", "low", "close", "volume")
    out = s.select("symbol", "candle_time", *vwap_columns(k))
    return out.select(
        "symbol", "candle_time", "vwap", "sigma",
        (F.col("vwap") + F.lit(k) * F.col("sigma")).alias("upper_band"),
        (F.col("vwap") - F.lit(k) * F.col("sigma")).alias("lower_band"),
    )


def volume_ratios(latest: DataFrame, lookback: int = VOLUME_LOOKBACK) -> DataFrame:
    """Per candle: the volume ratio against the session's previous candles."""
    s = with_session(latest).select("symbol", "candle_time", "session_date", "volume")
    return s.select("symbol", "candle_time", volume_ratio_column(lookback))


def intraday_overlays(latest: DataFrame, n: int = 20, spike: float = 3.0) -> DataFrame:
    """20-candle means of close and volume (all candles so far when fewer), spike and up flags."""
    s = with_session(latest)
    w = _session_window().rowsBetween(-(n - 1), 0)
    ma_v = F.avg("volume").over(w)
    return s.select(
        "symbol",
        "candle_time",
        F.avg("close").over(w).alias("ma_close"),
        ma_v.alias("ma_volume"),
        (F.col("volume") >= F.lit(spike) * ma_v).alias("is_spike"),
        (F.col("close") >= F.col("open")).alias("is_up"),
    )


#: Seconds in a bar of each chart resolution longer than a minute.
RESOLUTIONS = {"3": 180, "5": 300, "15": 900, "30": 1800, "1H": 3600, "1D": 86400, "1W": 7 * 86400}


def candle_rollup(latest: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and number of candles per symbol, resolution and bar.

    Bars are cut on the local clock, weeks on Mondays. Candles are first brought together by symbol and day, so
    that nearly all of a bar is added up before the second shuffle.
    """
    local = F.unix_seconds("candle_time") + F.lit(LOCAL_OFFSET_SECONDS)
    # Day 0 of the epoch was a Thursday, so weeks start three days before it.
    starts = [
        F.struct(F.lit(name).alias("resolution"),
                 F.timestamp_seconds(F.col("_t") - F.pmod(F.col("_t") + (3 * 86400 if name == "1W" else 0), F.lit(size))
                                     - LOCAL_OFFSET_SECONDS).alias("bar_time"))
        for name, size in RESOLUTIONS.items()
    ]
    days = latest.withColumn("_t", local).repartition("symbol", F.floor(F.col("_t") / 86400))
    return days.select("*", F.inline(F.array(*starts))).groupBy("symbol", "resolution", "bar_time").agg(
        F.min_by("open", "candle_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "candle_time").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("candles"),
    )


def buffered_wilder_rsi(closes: list[float], period: int = RSI_PERIOD, buffer: int = RSI_BUFFER) -> list[float]:
    """Wilder RSI of each candle over at most the last ``buffer`` closes, re-seeded per window.

    Returns NaN before the ``period + 1``-th candle. Within the first ``buffer`` candles this is
    a running recurrence; beyond, each candle's window starts ``buffer - 1`` candles back.
    """
    n = len(closes)
    out = [math.nan] * n

    def run(lo: int, hi: int, emit_all: bool) -> None:
        if hi - lo <= period:
            return
        sg = sl = 0.0
        for i in range(lo + 1, lo + period + 1):
            ch = closes[i] - closes[i - 1]
            sg += max(ch, 0.0)
            sl += max(-ch, 0.0)
        g, lo_ = sg / period, sl / period
        if emit_all or lo + period == hi - 1:
            out[lo + period] = 100.0 if lo_ == 0 else 100.0 - 100.0 / (1.0 + g / lo_)
        for i in range(lo + period + 1, hi):
            ch = closes[i] - closes[i - 1]
            g = ((period - 1) * g + max(ch, 0.0)) / period
            lo_ = ((period - 1) * lo_ + max(-ch, 0.0)) / period
            if emit_all or i == hi - 1:
                out[i] = 100.0 if lo_ == 0 else 100.0 - 100.0 / (1.0 + g / lo_)

    run(0, min(n, buffer), True)
    for end in range(buffer, n):
        run(end - buffer + 1, end + 1, False)
    return out


class _SessionRsi:
    """Closes of the session so far (at most ``RSI_BUFFER`` kept) and the running Wilder averages."""

    def __init__(self):
        self.closes: list[float] = []
        self.n = 0
        self.g = self.lo = None
        self.sg = self.sl = 0.0


def _rsi_step(st: _SessionRsi, part: pd.DataFrame) -> pd.DataFrame:
    p = RSI_PERIOD
    out = []
    for x in part["close"].astype(float).tolist():
        st.n += 1
        if st.closes:
            ch = x - st.closes[-1]
            gain, loss = max(ch, 0.0), max(-ch, 0.0)
            if st.n <= p + 1:
                st.sg += gain
                st.sl += loss
                if st.n == p + 1:
                    st.g, st.lo = st.sg / p, st.sl / p
            else:
                st.g = ((p - 1) * st.g + gain) / p
                st.lo = ((p - 1) * st.lo + loss) / p
        st.closes.append(x)
        if len(st.closes) > RSI_BUFFER:
            del st.closes[0]
        if st.n <= p:
            out.append(None)
        elif st.n <= RSI_BUFFER:
            out.append(100.0 if st.lo == 0 else 100.0 - 100.0 / (1.0 + st.g / st.lo))
        else:
            r = buffered_wilder_rsi(st.closes, p, RSI_BUFFER)[-1]
            out.append(None if r != r else r)
    res = part.copy()
    res["_rsi_raw"] = pd.Series(out, index=part.index, dtype=object)
    return res


def _rsi_pass(df: DataFrame) -> DataFrame:
    """Wilder RSI per session, over rows clustered by session and sorted by candle time."""
    schema = StructType(list(df.schema.fields) + [StructField("_rsi_raw", DoubleType(), True)])
    return ordered_scan(df, ["symbol", "session_date"], schema, _SessionRsi, _rsi_step)


def session_indicators(latest: DataFrame, k: float = BAND_K) -> DataFrame:
    """Per current candle: VWAP, sigma, intraday RSI(14) and volume ratio of its session."""
    s = with_session(latest).select(
        "symbol", "candle_time", "session_date", "_sod", "open", "high", "low", "close", "volume"
    )
    windowed = clustered(s, ["symbol", "session_date"], ["candle_time"]).select(
        "symbol", "candle_time", "session_date", "open", "high", "low", "close", "volume",
        *vwap_columns(k), volume_ratio_column(),
    )
    scanned = _rsi_pass(windowed)
    return scanned.select(
        *[c for c in INDICATOR_COLUMNS if c != "rsi14" and c != "volume_ratio"],
        round_half_away(F.col("_rsi_raw"), 2).alias("rsi14"),
        "volume_ratio",
    ).select(*INDICATOR_COLUMNS)
