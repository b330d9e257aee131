"""Serving reports over the gold model: market page, stock page and notebook summaries.

Each function takes ``(spark, root)`` with ``root`` the landed-feed folder and returns a
DataFrame built from the daily model of those feeds. Only reports that show indicators compute them; the
others rest on the fact's prices and volumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import reports as rp
from bourse.operators import returns as rt
from bourse.operators.calendar import calendar_year_stats as _year_stats
from bourse.operators.calendar import day_range, holiday_calendar as _holidays, trading_day_flags
from bourse.operators.cleaning import silver_bars
from bourse.operators.facts import FACT_MEASURES, daily_index_fact, daily_market_fact, day_batch_errors, passing_bars
from bourse.plans.context import FeedContext
from bourse.settings import BENCHMARK_INDEX

# Probe range of the trading-day lookup: a month past each end of the default calendar.
TRADING_DAY_PROBES = (dt.date(2015, 12, 1), dt.date(2028, 1, 31))
TRAILING_DAYS = 90
# Newest landings whose effect the change report shows by default.
NEW_LANDINGS = 30


def market_turnover(spark: SparkSession, root: str) -> DataFrame:
    return rp.market_turnover(FeedContext(spark, root).market_prices)


def relative_performance(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.relative_performance(ctx.market_prices, ctx.dim_symbol, ctx.index_prices, BENCHMARK_INDEX)


def index_correlation(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.index_correlation(ctx.market_prices, ctx.dim_symbol, ctx.index_prices, BENCHMARK_INDEX)


def fact_freshness(spark: SparkSession, root: str) -> DataFrame:
    return rp.fact_freshness(FeedContext(spark, root).market_prices)


def calendar_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return _year_stats(FeedContext(spark, root).dim_date)


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _holidays(FeedContext(spark, root).feed("holiday_list"))


def monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.monthly_coverage(ctx.market_prices, ctx.index_prices)


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    return rp.symbol_coverage(FeedContext(spark, root).silver_bars)


def events_by_code(spark: SparkSession, root: str) -> DataFrame:
    return rp.events_by_code(FeedContext(spark, root).event_fact)


def events_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return rp.events_by_symbol(FeedContext(spark, root).event_fact)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.latest_snapshot(ctx.market_fact, ctx.dim_symbol, ctx.index_fact)


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """Six newest events per symbol; "today" is the latest trading date of the market fact."""
    ctx = FeedContext(spark, root)
    return rp.recent_events(ctx.event_fact, ctx.latest_trading_date)


def top_volume(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.top_volume(ctx.market_prices, ctx.dim_symbol)


def sector_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rp.sector_distribution(FeedContext(spark, root).dim_symbol)


def recent_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return rp.recent_fact_rows(FeedContext(spark, root).market_prices)


def latest_eod_close(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.latest_eod_close(ctx.market_prices, ctx.dim_symbol)


def event_markers(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.event_markers(ctx.event_fact, ctx.market_prices, ctx.dim_symbol)


def trading_day_flag(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    probes = day_range(spark, *TRADING_DAY_PROBES, name="day")
    return trading_day_flags(probes, ctx.dim_date)


def latest_week(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.latest_week(ctx.market_prices, ctx.dim_symbol, ctx.dim_date)


def trailing_range(spark: SparkSession, root: str) -> DataFrame:
    return rp.trailing_range(FeedContext(spark, root).market_prices, TRAILING_DAYS)


def price_history(spark: SparkSession, root: str, entity: str | None = None, first: dt.date | None = None,
                  last: dt.date | None = None, lake: str | None = None) -> DataFrame:
    """Daily prices and indicators of all stocks and indices, or of one, between two dates (both inclusive).

    With ``lake``, the root of a loaded lake, only the months of its facts that the dates touch are read. Otherwise one entity's
    history is cut out of the feeds before its indicators are computed, a date range only afterwards.
    """
    ctx = FeedContext(spark, root, lake=lake)
    facts = ctx.gold("fact_daily_market", first, last), ctx.gold("fact_index_daily", first, last)
    if all(x is not None for x in facts):
        rows = rp.price_history(facts[0], ctx.dim_symbol, facts[1], first, last)
        return rows if entity is None else rows.where(F.col("entity") == entity)
    stocks, indices = ctx.passing_market, ctx.passing_index
    if entity is not None:
        stocks, indices = stocks.where(F.col("symbol") == entity), indices.where(F.col("index_code") == entity)
    return rp.price_history(
        daily_market_fact(stocks, ctx.dim_symbol, ctx.dim_date, ctx.as_of), ctx.dim_symbol,
        daily_index_fact(indices, ctx.dim_date, ctx.as_of), first, last,
    )


def dividend_yield(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Cash dividend yield of every stock over the year up to ``day``, by default the latest trading date."""
    ctx = FeedContext(spark, root)
    return rp.dividend_yield(ctx.market_prices, ctx.dim_symbol, ctx.silver_events, day or ctx.latest_trading_date)


def daily_signals(spark: SparkSession, root: str) -> DataFrame:
    return rp.daily_signals(FeedContext(spark, root).market_fact)


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Market page in one table: per stock its latest close, 20-day relative return and
    correlation with the benchmark, next to the benchmark's level and the market turnover."""
    ctx = FeedContext(spark, root)
    snap = rp.latest_snapshot(ctx.market_prices, ctx.dim_symbol, ctx.index_prices, ["close_price", "pct_change"])
    stocks = snap.where(F.col("entity_kind") == "stock").select(
        F.col("entity").alias("symbol"), "trading_date", "close_price", "pct_change"
    )
    bench = snap.where((F.col("entity_kind") == "index") & (F.col("entity") == BENCHMARK_INDEX))
    rel = rp.relative_performance(ctx.market_prices, ctx.dim_symbol, ctx.index_prices, BENCHMARK_INDEX)
    corr = rp.index_correlation(ctx.market_prices, ctx.dim_symbol, ctx.index_prices, BENCHMARK_INDEX)
    turnover = rp.market_turnover(ctx.market_prices)
    # The benchmark and the market turnover are one row each; they enter as scalar subqueries.
    return (
        stocks.join(rel, "symbol", "left").join(corr.select("symbol", "correlation"), "symbol", "left")
        .withColumn("benchmark_level", bench.select("close_price").scalar())
        .withColumn("benchmark_pct_change", bench.select("pct_change").scalar())
        .withColumn("turnover", turnover.select("turnover").scalar())
        .withColumn("avg_turnover_20d", turnover.select("avg_turnover_20d").scalar())
        .select("symbol", "trading_date", "close_price", "pct_change", "stock_return", "benchmark_return",
                "relative", "correlation", "benchmark_level", "benchmark_pct_change", "turnover", "avg_turnover_20d")
    )


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return rt.market_breadth(FeedContext(spark, root).market_prices)


def event_impact(spark: SparkSession, root: str, benchmark: str = BENCHMARK_INDEX) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rt.event_impact(ctx.event_fact, ctx.market_prices, ctx.dim_symbol, ctx.index_prices, benchmark)


def total_return_history(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rt.total_return_history(ctx.market_prices, ctx.dim_symbol, ctx.silver_events)


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rt.signal_backtest(ctx.market_fact, ctx.dim_symbol)


def daily_fact_changes(spark: SparkSession, root: str, landed_by: str | None = None) -> DataFrame:
    """What bars landed after the processing date ``landed_by`` changed in the daily market fact.

    A late correction also changes the indicators of later days, and a late bad bar removes its whole day. By default the 30 newest
    processing dates count as new.
    """
    ctx = FeedContext(spark, root)
    feed = ctx.feed("bar_feed")
    if landed_by is None:
        newest = feed.select("processing_date").distinct().orderBy(F.desc("processing_date")).limit(NEW_LANDINGS + 1).collect()
        landed_by = newest[-1][0] if len(newest) > NEW_LANDINGS else ""
    earlier = silver_bars(feed.where(F.col("processing_date") <= landed_by), ctx.as_of)
    old = daily_market_fact(passing_bars(earlier, day_batch_errors(earlier)), ctx.dim_symbol, ctx.dim_date, ctx.as_of)
    return rt.fact_changes(old, ctx.market_fact, ["symbol_key", "date_key"], FACT_MEASURES)
