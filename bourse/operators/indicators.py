"""Daily technical indicators per entity (stock or index) in date order.

Moving means, lags and gaps are native window functions. EMA and Wilder RSI depend on their own
previous value, which no window frame can express, so they are computed by one ordered pass per
entity: rows are clustered by entity and date once, the windows run on that clustering, and a
``mapInPandas`` pass walks it in order with a few numbers of state per entity, so the whole
job has one shuffle and no entity's history is ever held in memory at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bourse.functions.numeric import round_half_away
from bourse.operators.scan import clustered, ordered_scan
from bourse.settings import (
    AVG_VOLUME_PERIOD,
    EMA_PERIOD,
    MACD_FAST,
    MACD_SLOW,
    RSI_PERIOD,
    SMA_PERIOD,
)


def ema_series(closes, span: int) -> list[float]:
    """EMA with ``a = 2 / (span + 1)``, seeded with the first value: e1 = x1, en = (1-a)e + a*xn."""
    a = 2.0 / (span + 1)
    out = []
    e = None
    for x in closes:
        e = x if e is None else (1.0 - a) * e + a * x
        out.append(e)
    return out


def wilder_rsi_series(closes, period: int = RSI_PERIOD) -> list[float | None]:
    """Wilder RSI: mean-seeded averages of gains and losses, then ((p-1)*avg + x)/p.

    The value at position ``period`` (0-based; the ``period + 1``-th row) is the first one; 100 when
    the average loss is 0, including a flat series.
    """
    n = len(closes)
    out: list[float | None] = [None] * n
    if n <= period:
        return out
    sum_g = 0.0
    sum_l = 0.0
    for i in range(1, period + 1):
        ch = closes[i] - closes[i - 1]
        sum_g += max(ch, 0.0)
        sum_l += max(-ch, 0.0)
    g = sum_g / period
    lo = sum_l / period
    out[period] = _rsi(g, lo)
    for i in range(period + 1, n):
        ch = closes[i] - closes[i - 1]
        g = ((period - 1) * g + max(ch, 0.0)) / period
        lo = ((period - 1) * lo + max(-ch, 0.0)) / period
        out[i] = _rsi(g, lo)
    return out


def _rsi(g: float, lo: float) -> float:
    return 100.0 if lo == 0 else 100.0 - 100.0 / (1.0 + g / lo)


def ewm_rsi_series(closes, period: int = RSI_PERIOD) -> list[float | None]:
    """RSI with averages seeded by the first change, then (13/14)*avg + (1/14)*x; null on zero loss."""
    n = len(closes)
    out: list[float | None] = [None] * n
    keep = (period - 1) / period
    step = 1.0 / period
    g = lo = None
    for i in range(1, n):
        ch = closes[i] - closes[i - 1]
        gain, loss = max(ch, 0.0), max(-ch, 0.0)
        if g is None:
            g, lo = gain, loss
        else:
            g = keep * g + step * gain
            lo = keep * lo + step * loss
        if i >= period and lo != 0:
            out[i] = 100.0 - 100.0 / (1.0 + g / lo)
    return out


def _with_fields(schema: StructType, names: list[str]) -> StructType:
    return StructType(list(schema.fields) + [StructField(n, DoubleType(), True) for n in names])


class _DailyState:
    """Running EMA values, Wilder averages and row count of one entity."""

    __slots__ = ("n", "prev", "e20", "e12", "e26", "sg", "sl", "g", "lo")

    def __init__(self):
        self.n = 0
        self.prev = self.e20 = self.e12 = self.e26 = None
        self.sg = self.sl = 0.0
        self.g = self.lo = None


def _daily_step(close: str):
    a20, a12, a26 = 2.0 / (EMA_PERIOD + 1), 2.0 / (MACD_FAST + 1), 2.0 / (MACD_SLOW + 1)
    p = RSI_PERIOD

    def step(st: _DailyState, part: pd.DataFrame) -> pd.DataFrame:
        ema20, rsi, macd = [], [], []
        for x in part[close].astype(float).tolist():
            st.n += 1
            if st.e20 is None:
                st.e20 = st.e12 = st.e26 = x
            else:
                st.e20 = (1.0 - a20) * st.e20 + a20 * x
                st.e12 = (1.0 - a12) * st.e12 + a12 * x
                st.e26 = (1.0 - a26) * st.e26 + a26 * x
            r = None
            if st.prev is not None:
                ch = x - st.prev
                gain, loss = max(ch, 0.0), max(-ch, 0.0)
                if st.n <= p + 1:
                    st.sg += gain
                    st.sl += loss
                    if st.n == p + 1:
                        st.g, st.lo = st.sg / p, st.sl / p
                        r = _rsi(st.g, st.lo)
                else:
                    st.g = ((p - 1) * st.g + gain) / p
                    st.lo = ((p - 1) * st.lo + loss) / p
                    r = _rsi(st.g, st.lo)
            st.prev = x
            ema20.append(st.e20 if st.n >= EMA_PERIOD else None)
            macd.append(st.e12 - st.e26 if st.n >= MACD_SLOW else None)
            rsi.append(r)
        out = part.copy()
        out["ema20"] = pd.Series(ema20, index=part.index, dtype=object)
        out["rsi14"] = pd.Series(rsi, index=part.index, dtype=object)
        out["macd"] = pd.Series(macd, index=part.index, dtype=object)
        return out

    return step


def _recurrence_pass(df: DataFrame, entity: str, date_col: str, close: str) -> DataFrame:
    """EMA20, MACD (EMA12 - EMA26) and Wilder RSI14 in one ordered pass per entity.

    ``df`` must already be clustered by ``entity`` and sorted by date within partitions.
    """
    out_schema = _with_fields(df.schema, ["ema20", "rsi14", "macd"])
    return ordered_scan(df, [entity], out_schema, _DailyState, _daily_step(close))


def day_changes(entity: str, date_col: str = "trading_date", close: str = "close_price") -> list[Column]:
    """``price_change`` and ``pct_change`` against the entity's previous row."""
    prev = F.lag(close).over(Window.partitionBy(entity).orderBy(date_col))
    change = F.col(close) - prev
    return [change.alias("price_change"), F.try_divide(change, F.when(prev != 0, prev)).alias("pct_change")]


def add_daily_indicators(
    df: DataFrame,
    entity: str,
    date_col: str = "trading_date",
    close: str = "close_price",
    volume: str = "volume",
) -> DataFrame:
    """Price change, SMA20, EMA20, MACD, Wilder RSI14 and 20-day average volume per entity.

    Rows must have a close. Windows count rows, not calendar days; nothing is rounded.
    """
    w = Window.partitionBy(entity).orderBy(date_col)
    n = F.row_number().over(w)
    last20 = w.rowsBetween(-(SMA_PERIOD - 1), 0)
    lastv = w.rowsBetween(-(AVG_VOLUME_PERIOD - 1), 0)
    windowed = clustered(df, [entity], [date_col]).select(
        *df.columns,
        *day_changes(entity, date_col, close),
        F.when(n >= SMA_PERIOD, F.avg(close).over(last20)).alias("sma20"),
        F.when(n >= AVG_VOLUME_PERIOD, F.avg(volume).over(lastv)).alias("avg_volume_20d"),
    )
    return _recurrence_pass(windowed, entity, date_col, close)


def simple_rsi(df: DataFrame, entity: str, date_col: str = "trading_date", close: str = "close_price",
               period: int = RSI_PERIOD) -> DataFrame:
    """RSI from plain means of the last ``period`` changes, from row ``period + 1``, 2 decimals."""
    w = Window.partitionBy(entity).orderBy(date_col)
    ch = F.col(close) - F.lag(close).over(w)
    base = df.select(entity, date_col, ch.alias("_ch"), F.row_number().over(w).alias("_n"))
    frame = w.rowsBetween(-(period - 1), 0)
    g = F.avg(F.greatest(F.col("_ch"), F.lit(0.0))).over(frame)
    lo = F.avg(F.greatest(-F.col("_ch"), F.lit(0.0))).over(frame)
    rsi = F.when(lo == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + g / lo))
    return base.select(
        entity, date_col, F.when(F.col("_n") > period, round_half_away(rsi, 2)).alias("rsi")
    )


def ewm_rsi(df: DataFrame, entity: str, date_col: str = "trading_date", close: str = "close_price") -> DataFrame:
    """RSI with exponential averages (alpha 1/14) seeded by the first change; unrounded."""
    base = clustered(df.select(entity, date_col, close), [entity], [date_col])
    schema = StructType([base.schema[entity], base.schema[date_col], StructField("rsi", DoubleType(), True)])
    keep, step_w = (RSI_PERIOD - 1) / RSI_PERIOD, 1.0 / RSI_PERIOD

    class State:
        def __init__(self):
            self.n, self.prev, self.g, self.lo = 0, None, None, None

    def step(st, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for x in part[close].astype(float).tolist():
            st.n += 1
            r = None
            if st.prev is not None:
                ch = x - st.prev
                gain, loss = max(ch, 0.0), max(-ch, 0.0)
                if st.g is None:
                    st.g, st.lo = gain, loss
                else:
                    st.g = keep * st.g + step_w * gain
                    st.lo = keep * st.lo + step_w * loss
                if st.n > RSI_PERIOD and st.lo != 0:
                    r = 100.0 - 100.0 / (1.0 + st.g / st.lo)
            st.prev = x
            out.append(r)
        return pd.DataFrame({entity: part[entity].values, date_col: part[date_col].values,
                             "rsi": pd.Series(out, dtype=object)})

    return ordered_scan(base, [entity], schema, State, step)


def bar_gaps(df: DataFrame, entity: str = "symbol", date_col: str = "trading_date", min_gap: int = 3) -> DataFrame:
    """Consecutive bars of an entity more than ``min_gap`` calendar days apart."""
    w = Window.partitionBy(entity).orderBy(date_col)
    prev = F.lag(date_col).over(w)
    gaps = df.select(entity, prev.alias("prev_date"), date_col)
    gap = F.datediff(F.col(date_col), F.col("prev_date"))
    return gaps.where(gap > min_gap).select(entity, "prev_date", date_col, gap.cast("int").alias("gap_days"))
