"""Serving reports over the gold tables: market page, stock page, realtime page and notebooks.

Only small results leave the cluster. Top-k reports use ``orderBy().limit()`` (a bounded
top-k per partition) or ``row_number() <= k`` per group; scalars such as the latest date are
one-row aggregates joined back, never collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.labels import BUY, NEUTRAL, SELL
from bourse.functions.numeric import round_half_away
from bourse.functions.timeutil import local_date, timestamp_literal
from bourse.operators.facts import FACT_MEASURES
from bourse.operators.asof import asof_lookup
from bourse.settings import BAND_K


def with_symbol(fact: DataFrame, dim_symbol: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``symbol`` (and ``extra`` dimension columns) to market fact rows."""
    return fact.join(dim_symbol.select("symbol_key", "symbol", *extra), "symbol_key")


def latest_prices(latest: DataFrame) -> DataFrame:
    """Per symbol: last close, volume and time, and the close of its earliest candle."""
    last = F.max_by(F.struct("close", "volume", "candle_time"), "candle_time")
    return latest.groupBy("symbol").agg(last.alias("l"), F.min_by("close", "candle_time").alias("first_close")).select(
        "symbol",
        F.col("l.close").alias("last_close"),
        F.col("l.volume").alias("last_volume"),
        F.col("l.candle_time").alias("last_time"),
        "first_close",
    )


def market_turnover(fact: DataFrame, days: int = 20, lookback_days: int = 40) -> DataFrame:
    """Turnover (sum of close x volume / 1e6) on the latest date and its mean over recent dates."""
    daily = fact.groupBy("trading_date").agg(
        (F.sum(F.col("close_price") * F.col("volume")) / 1e6).alias("total")
    )
    latest = daily.select(F.max("trading_date")).scalar()
    recent = daily.withColumn("latest_date", latest).where(
        F.col("trading_date").between(F.date_sub("latest_date", lookback_days), F.col("latest_date"))
    )
    top = recent.withColumn("_rn", F.row_number().over(Window.orderBy(F.col("trading_date").desc()))).where(
        F.col("_rn") <= days
    )
    return top.groupBy("latest_date").agg(
        F.max_by("total", "trading_date").alias("turnover"), F.avg("total").alias("avg_turnover_20d")
    ).select("latest_date", "turnover", "avg_turnover_20d")


def _tail(df: DataFrame, entity: str, n: int = 20) -> DataFrame:
    w = Window.partitionBy(entity).orderBy(F.col("trading_date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def _tail_return(tail: DataFrame, entity: str, n: int = 20) -> DataFrame:
    return tail.groupBy(entity).agg(
        F.count("*").alias("_n"),
        F.max_by("close_price", "trading_date").alias("_last"),
        F.min_by("close_price", "trading_date").alias("_first"),
    ).where(F.col("_n") == n).select(entity, (F.col("_last") / F.col("_first") - 1).alias("ret"))


def relative_performance(stock_fact: DataFrame, dim_symbol: DataFrame, index_fact: DataFrame,
                         benchmark: str, n: int = 20) -> DataFrame:
    """Stock return minus benchmark return, each over its own last ``n`` rows."""
    stocks = with_symbol(stock_fact, dim_symbol).select("symbol", "trading_date", "close_price")
    bench = index_fact.where(F.col("index_code") == benchmark).select("index_code", "trading_date", "close_price")
    s = _tail_return(_tail(stocks, "symbol", n), "symbol", n)
    # One benchmark row at most: its return is a scalar; without 20 benchmark rows nothing is returned.
    b = _tail_return(_tail(bench, "index_code", n), "index_code", n).select("ret").scalar()
    return s.withColumn("benchmark_return", b).where(F.col("benchmark_return").isNotNull()).select(
        "symbol", F.col("ret").alias("stock_return"), "benchmark_return",
        (F.col("ret") - F.col("benchmark_return")).alias("relative"),
    )


def index_correlation(stock_fact: DataFrame, dim_symbol: DataFrame, index_fact: DataFrame,
                      benchmark: str, n: int = 20, min_pairs: int = 5) -> DataFrame:
    """Pearson correlation of daily returns with the benchmark on the dates both tails share."""
    stocks = with_symbol(stock_fact, dim_symbol).select("symbol", "trading_date", "pct_change")
    bench = index_fact.where(F.col("index_code") == benchmark).select("index_code", "trading_date", "pct_change")
    st = _tail(stocks, "symbol", n)
    bt = _tail(bench, "index_code", n).select("trading_date", F.col("pct_change").alias("_b"))
    pairs = st.join(F.broadcast(bt), "trading_date").where(F.col("pct_change").isNotNull() & F.col("_b").isNotNull())
    x, y = F.col("pct_change"), F.col("_b")
    agg = pairs.groupBy("symbol").agg(
        F.count("*").alias("pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return agg.where((F.col("pairs") >= min_pairs) & (F.col("_sx") > 0) & (F.col("_sy") > 0)).select(
        "symbol", "pairs", round_half_away(corr, 2).alias("correlation")
    ).where(F.col("correlation").isNotNull())


def tradable_closes(stock_fact: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Closes of stock bars on trading days (not days off), with the symbol."""
    days = dim_date.where(~F.col("is_day_off")).select(F.col("full_date").alias("trading_date"))
    return with_symbol(stock_fact, dim_symbol).join(days, "trading_date", "left_semi").select(
        "symbol", "trading_date", "close_price"
    )


def previous_close(probes: DataFrame, stock_fact: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """For (symbol, day) probes: the close on the latest trading day strictly before the day."""
    bars = tradable_closes(stock_fact, dim_symbol, dim_date).select(
        "symbol", F.col("trading_date").alias("prev_date"), F.col("close_price").alias("prev_close")
    )
    return asof_lookup(probes.select("symbol", "day"), bars, "symbol", "day", "prev_date", ["prev_close"], inclusive=False)


def intraday_summary(indicators: DataFrame, prev: DataFrame, lookback: int = 20) -> DataFrame:
    """Per symbol over one day's candles: last close, volume, change, last RSI and VWAP, volume ratio.

    ``prev`` holds ``symbol, prev_close``. The ratio is the last volume over the mean of the up to
    ``lookback`` candles before the last one; 0 when that mean is 0 or there is no earlier candle.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("candle_time").desc())
    ranked = indicators.withColumn("_rn", F.row_number().over(w))
    last = F.max_by(F.struct("close", "rsi14", "vwap", "volume"), "candle_time")
    before = F.avg(F.when((F.col("_rn") > 1) & (F.col("_rn") <= lookback + 1), F.col("volume")))
    agg = ranked.groupBy("symbol").agg(last.alias("l"), F.sum("volume").alias("total_volume"), before.alias("_mean"))
    joined = agg.join(prev.select("symbol", "prev_close"), "symbol", "left")
    ratio = F.when(F.coalesce(F.col("_mean"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("l.volume") / F.col("_mean"))
    return joined.select(
        "symbol",
        F.col("l.close").alias("last_close"),
        F.col("total_volume").cast("long"),
        "prev_close",
        F.when(F.col("prev_close").isNull(), F.lit(0.0)).otherwise(F.col("l.close") - F.col("prev_close")).alias("change"),
        F.col("l.rsi14").alias("last_rsi14"),
        F.col("l.vwap").alias("last_vwap"),
        ratio.alias("vol_ratio"),
    )


def fact_freshness(fact: DataFrame) -> DataFrame:
    return fact.agg(F.max("trading_date").alias("latest_date"), F.count("*").alias("row_count"))


def monthly_coverage(stock_fact: DataFrame, index_fact: DataFrame) -> DataFrame:
    """Rows and distinct entities per ``yyyyMM`` for both daily facts."""
    ym = (F.year("trading_date") * 100 + F.month("trading_date")).cast("int")
    m = stock_fact.groupBy(ym.alias("year_month")).agg(
        F.count("*").alias("row_count"), F.count_distinct("symbol_key").alias("entities")
    ).select(F.lit("market").alias("fact"), "year_month", "row_count", "entities")
    i = index_fact.groupBy(ym.alias("year_month")).agg(
        F.count("*").alias("row_count"), F.count_distinct("index_code").alias("entities")
    ).select(F.lit("index").alias("fact"), "year_month", "row_count", "entities")
    return m.unionByName(i)


def symbol_coverage(silver: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct days, first and last date; whether all symbols have equal counts."""
    per = silver.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trading_date").alias("distinct_days"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
    )
    all_equal = per.select(F.min("row_count") == F.max("row_count")).scalar()
    return per.withColumn("all_equal", all_equal)


def events_by_code(event_fact: DataFrame) -> DataFrame:
    return event_fact.groupBy("event_code").agg(
        F.min("event_label").alias("event_label"),
        F.count("*").alias("events"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def events_by_symbol(event_fact: DataFrame) -> DataFrame:
    return event_fact.groupBy("symbol").agg(
        F.count("*").alias("events"), F.count_distinct("event_code").alias("codes")
    )


_SNAPSHOT = ["close_price", "pct_change", "sma20", "ema20", "rsi14", "macd"]


def latest_snapshot(stock_fact: DataFrame, dim_symbol: DataFrame, index_fact: DataFrame,
                    measures: Sequence[str] = _SNAPSHOT) -> DataFrame:
    """Latest fact row of every stock and every index, with the chosen measures."""
    def newest(df: DataFrame, entity: str, kind: str) -> DataFrame:
        return df.groupBy(entity).agg(F.max_by(F.struct("trading_date", *measures), "trading_date").alias("r")).select(
            F.lit(kind).alias("entity_kind"), F.col(entity).alias("entity"), "r.*"
        )
    stocks = with_symbol(stock_fact, dim_symbol)
    return newest(stocks, "symbol", "stock").unionByName(newest(index_fact, "index_code", "index"))


def recent_candles(indicators: DataFrame, day: dt.date, symbol: str = "", n: int = 180,
                   start: dt.datetime | None = None) -> DataFrame:
    """The last ``n`` indicator rows of ``symbol`` (all symbols when empty) on local ``day``, oldest first."""
    rows = indicators.where(local_date(F.col("candle_time")) == F.lit(day))
    if symbol:
        rows = rows.where(F.col("symbol") == symbol)
    if start is not None:
        rows = rows.where(F.col("candle_time") >= timestamp_literal(start))
    top = rows.orderBy(F.col("candle_time").desc(), F.col("symbol").asc()).limit(n)
    return top.select("candle_time", "symbol", "close", "volume", "vwap", "sigma", "rsi14", "volume_ratio").orderBy(
        "candle_time", "symbol"
    )


def recent_alerts(alerts: DataFrame, symbol: str | None = None, n: int = 50) -> DataFrame:
    rows = alerts if not symbol else alerts.where(F.col("symbol") == symbol)
    return rows.orderBy(F.col("alert_time").desc(), F.col("symbol").asc()).limit(n).select(
        "alert_time", "symbol", "alert_type", "severity", "price"
    )


def recent_events(event_fact: DataFrame, today: dt.date, n: int = 6) -> DataFrame:
    """The ``n`` newest events of each symbol, titled by label when the title is empty."""
    w = Window.partitionBy("symbol").orderBy(F.col("event_date").desc(), F.col("event_id").desc())
    top = event_fact.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    title = F.when(F.col("title_vi").isNull() | (F.col("title_vi") == ""), F.col("event_label")).otherwise(F.col("title_vi"))
    return top.select(
        "symbol", "event_id", "event_date", "event_code", title.alias("title"), "value",
        (F.col("event_date") > F.lit(today)).alias("upcoming"),
    )


def top_volume(stock_fact: DataFrame, dim_symbol: DataFrame, n: int = 10) -> DataFrame:
    """Symbols with the highest mean daily volume, with mean close, mean change and day count."""
    per = with_symbol(stock_fact, dim_symbol).groupBy("symbol").agg(
        F.avg("volume").alias("_v"), F.avg("close_price").alias("_c"), F.avg("pct_change").alias("_p"),
        F.count("*").alias("days"),
    )
    return per.orderBy(F.col("_v").desc(), F.col("symbol").asc()).limit(n).select(
        "symbol",
        round_half_away(F.col("_v"), 0).alias("avg_volume"),
        round_half_away(F.col("_c"), 2).alias("avg_close"),
        round_half_away(F.col("_p"), 4).alias("avg_pct_change"),
        "days",
    )


def sector_distribution(dim_symbol: DataFrame, n: int = 15) -> DataFrame:
    sector = F.coalesce(F.col("sector_name"), F.lit("(unknown)"))
    per = dim_symbol.groupBy(sector.alias("sector")).agg(F.count("*").alias("symbols"))
    return per.orderBy(F.col("symbols").desc(), F.col("sector").asc()).limit(n)


def recent_fact_rows(stock_fact: DataFrame, n: int = 50_000) -> DataFrame:
    return stock_fact.orderBy(F.col("trading_date").desc(), F.col("symbol_key").desc()).limit(n).select(
        "symbol_key", "date_key", "trading_date", "close_price", "volume"
    )


def latest_eod_close(stock_fact: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    latest = stock_fact.select(F.max("trading_date")).scalar()
    on_latest = stock_fact.where(F.col("trading_date") == latest)
    return with_symbol(on_latest, dim_symbol).select("symbol", "trading_date", "close_price")


def event_markers(event_fact: DataFrame, stock_fact: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Each event inside its symbol's bar range, placed on the latest bar on or before it."""
    bars = with_symbol(stock_fact, dim_symbol).select(
        "symbol", F.col("trading_date").alias("bar_date"), "high_price"
    )
    span = bars.groupBy("symbol").agg(F.min("bar_date").alias("_lo"), F.max("bar_date").alias("_hi"))
    events = event_fact.join(span, "symbol").where(F.col("event_date").between(F.col("_lo"), F.col("_hi"))).select(
        "event_id", "symbol", "event_date", "event_label", "title_vi"
    )
    placed = asof_lookup(events, bars, "symbol", "event_date", "bar_date", ["high_price"], inclusive=True)
    label = F.when(F.col("title_vi").isNull(), F.col("event_label")).otherwise(
        F.concat(F.col("event_label"), F.lit(": "), F.col("title_vi"))
    )
    return placed.select(
        "event_id", "symbol", "event_date", "bar_date", (F.col("high_price") * 1.02).alias("marker_y"), label.alias("label")
    )


def latest_week(stock_fact: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame, days: int = 7) -> DataFrame:
    latest = stock_fact.select(F.max("trading_date")).scalar()
    recent = stock_fact.where(F.col("trading_date") >= F.date_sub(latest, days - 1))
    cal = dim_date.select("date_key", "is_day_off", "event_name")
    return with_symbol(recent, dim_symbol, ("sector_name",)).join(cal, "date_key", "left").select(
        "symbol", "sector_name", "trading_date", "close_price", "pct_change", "is_day_off", "event_name"
    )


def price_history(stock_fact: DataFrame, dim_symbol: DataFrame, index_fact: DataFrame,
                  first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Both daily facts by name in one table, between two dates (inclusive), ordered by kind, name and date."""
    def named(df: DataFrame, entity: str, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("entity_kind"), F.col(entity).alias("entity"), "trading_date", *FACT_MEASURES)

    rows = named(with_symbol(stock_fact, dim_symbol), "symbol", "stock").unionByName(named(index_fact, "index_code", "index"))
    if first is not None:
        rows = rows.where(F.col("trading_date") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("trading_date") <= F.lit(last))
    return rows.orderBy("entity_kind", "entity", "trading_date")


def dividend_yield(stock_fact: DataFrame, dim_symbol: DataFrame, events: DataFrame, day: dt.date) -> DataFrame:
    """Per stock: cash dividends of the twelve months up to ``day`` over its latest close by then.

    Dividends are in single currency units a share, prices in thousands. Stocks that paid nothing have a yield of 0.
    """
    last = F.max_by(F.struct("trading_date", "close_price"), "trading_date")
    closes = with_symbol(stock_fact, dim_symbol).where(F.col("trading_date") <= F.lit(day)).groupBy("symbol").agg(last.alias("r"))
    paid = events.where(
        (F.col("event_code") == "DIV") & F.col("value").isNotNull()
        & (F.col("event_date") > F.add_months(F.lit(day), -12)) & (F.col("event_date") <= F.lit(day))
    ).groupBy("symbol").agg(F.count("*").alias("payments"), F.sum("value").alias("dividend"))
    dividend = F.coalesce("dividend", F.lit(0.0))
    return closes.join(paid, "symbol", "left").select(
        "symbol", F.col("r.trading_date").alias("price_date"), F.col("r.close_price").alias("close_price"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), dividend.alias("dividend"),
        F.try_divide(dividend / 1000, F.col("r.close_price")).alias("dividend_yield"),
    )


def alert_outcomes(alerts: DataFrame, indicators: DataFrame, minutes: Sequence[int] = (5, 15, 30)) -> DataFrame:
    """Return from each alert's price to the last close within some minutes after it, and to the session's last close.

    The later closes are looked up once per candle with range frames over the session, so an alert is matched with
    its own candle only. Without a later candle in reach a return is null.
    """
    session = Window.partitionBy("symbol", local_date(F.col("candle_time"))).orderBy(F.unix_seconds("candle_time"))
    reach = {f"return_{m}m": m * 60 for m in minutes} | {"return_session": Window.unboundedFollowing}
    later = indicators.select(
        "symbol", F.col("candle_time").alias("alert_time"),
        *[F.last("close").over(session.rangeBetween(1, end)).alias(name) for name, end in reach.items()],
    )
    return alerts.select("symbol", "alert_time", "alert_type", "severity", "price").join(
        later, ["symbol", "alert_time"], "left"
    ).select(
        "symbol", "alert_time", "alert_type", "severity", "price", *[(F.col(n) / F.col("price") - 1).alias(n) for n in reach]
    )


def trailing_range(stock_fact: DataFrame, days: int) -> DataFrame:
    """Rows within ``days`` calendar days of each symbol's own latest date."""
    if days not in (30, 90, 180, 365):
        raise ValueError("days must be 30, 90, 180 or 365")
    latest = stock_fact.groupBy("symbol_key").agg(F.max("trading_date").alias("_max"))
    return stock_fact.join(latest, "symbol_key").where(F.col("trading_date") >= F.date_sub("_max", days)).select(
        "symbol_key", "trading_date", "close_price"
    )


def signal_columns(close: Column) -> list[Column]:
    """Buy / sell / neutral from ``close`` against SMA20 and EMA20, RSI levels and the MACD sign."""

    def vs(avg: str) -> Column:
        return F.when(F.col(avg).isNull(), NEUTRAL).when(close > F.col(avg), BUY).otherwise(SELL)

    rsi = F.col("rsi14")
    return [
        vs("sma20").alias("sma_signal"),
        vs("ema20").alias("ema_signal"),
        F.when(rsi >= 70, SELL).when(rsi <= 30, BUY).otherwise(NEUTRAL).alias("rsi_signal"),
        F.when(F.col("macd").isNull(), NEUTRAL).when(F.col("macd") > 0, BUY).otherwise(SELL).alias("macd_signal"),
    ]


def daily_signals(stock_fact: DataFrame) -> DataFrame:
    """The four signals of every stock and day, and whether its close is at or above EMA20."""
    c = F.col("close_price")
    return stock_fact.select(
        "symbol_key", "date_key", *signal_columns(c), F.when(F.col("ema20").isNotNull(), c >= F.col("ema20")).alias("above_ema20")
    )


def vwap_signal(indicators: DataFrame, day: dt.date, k: float = BAND_K) -> DataFrame:
    """Where each symbol's last candle of the day sits against its VWAP bands."""
    rows = indicators.where(local_date(F.col("candle_time")) == F.lit(day))
    last = rows.groupBy("symbol").agg(F.max_by(F.struct("candle_time", "close", "vwap", "sigma"), "candle_time").alias("r"))
    c, v, s = F.col("r.close"), F.col("r.vwap"), F.col("r.sigma")
    signal = (
        F.when(v.isNull() | s.isNull() | (s <= 0) | (c == v), "NEUTRAL")
        .when(c > v + k * s, "BULLISH")
        .when(c < v - k * s, "BEARISH")
        .when(c > v, "SLIGHTLY_BULLISH")
        .otherwise("SLIGHTLY_BEARISH")
    )
    return last.select("symbol", F.col("r.candle_time").alias("candle_time"), c.alias("close"), v.alias("vwap"),
                       s.alias("sigma"), signal.alias("signal"))
