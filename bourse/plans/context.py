"""Shared derived tables of one job run, built lazily from a folder of landed feeds."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.timeutil import local_date_of_instant, on_local_day
from bourse.operators import alerts as al
from bourse.operators import cleaning, intraday
from bourse.operators.calendar import build_dim_date
from bourse.operators.dimensions import build_dim_symbol
from bourse.operators.facts import (
    corporate_event_fact,
    daily_index_fact,
    daily_market_fact,
    daily_prices,
    day_batch_errors,
    passing_bars,
)
from bourse.settings import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF
from bourse.sources import tables as tb
from bourse.sources.feeds import read_feed


class FeedContext:
    """Derived tables over the feeds under ``root``; each is built at most once per context.

    All are lazy DataFrames except where a property says it returns a Python value (a scalar
    from a one-row aggregate, used as a literal parameter). With ``lake``, the root of a loaded lake, the
    daily facts are read from its gold tables where they exist, instead of being computed from the feeds.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END,
                 lake: str | None = None):
        self.lake = lake
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def gold(self, table: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame | None:
        """A loaded daily fact between two dates, or None if there is none."""
        path = f"{(self.lake or '').rstrip('/')}/lake/{table}"
        return tb.scan_days(self.spark, path, first, last) if self.lake and tb.is_table(self.spark, path) else None

    # ---- daily model ----
    @cached_property
    def silver_bars(self) -> DataFrame:
        return cleaning.silver_bars(self.feed("bar_feed"), self.as_of)

    @cached_property
    def silver_index(self) -> DataFrame:
        return cleaning.silver_bars(self.feed("index_feed"), self.as_of, symbol_name="index_code")

    @cached_property
    def listing(self) -> DataFrame:
        return cleaning.silver_listing(self.feed("listing_feed"), self.as_of)

    @cached_property
    def dim_symbol(self) -> DataFrame:
        return build_dim_symbol(self.listing, self.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark, self.feed("holiday_list"), self.calendar_start, self.calendar_end)

    @cached_property
    def failing_days(self) -> DataFrame:
        return day_batch_errors(self.silver_bars)

    @cached_property
    def passing_market(self) -> DataFrame:
        return passing_bars(self.silver_bars, self.failing_days)

    @cached_property
    def passing_index(self) -> DataFrame:
        return passing_bars(self.silver_index, day_batch_errors(self.silver_index))

    @cached_property
    def market_fact(self) -> DataFrame:
        if (stored := self.gold("fact_daily_market")) is not None:
            return stored
        return daily_market_fact(self.passing_market, self.dim_symbol, self.dim_date, self.as_of)

    @cached_property
    def index_fact(self) -> DataFrame:
        if (stored := self.gold("fact_index_daily")) is not None:
            return stored
        return daily_index_fact(self.passing_index, self.dim_date, self.as_of)

    @cached_property
    def market_prices(self) -> DataFrame:
        """The market fact without its indicators, for reports on prices and volumes."""
        if (stored := self.gold("fact_daily_market")) is not None:
            return stored
        return daily_prices(self.passing_market, self.dim_symbol, self.dim_date)

    @cached_property
    def index_prices(self) -> DataFrame:
        """The index fact without its indicators."""
        if (stored := self.gold("fact_index_daily")) is not None:
            return stored
        return daily_prices(self.passing_index, None, self.dim_date, entity="index_code")

    @cached_property
    def silver_events(self) -> DataFrame:
        return cleaning.silver_events(self.feed("event_feed"))

    @cached_property
    def event_fact(self) -> DataFrame:
        fact, _ = corporate_event_fact(self.silver_events, self.dim_symbol, self.dim_date,
                                       self.calendar_start, self.calendar_end, self.as_of)
        return fact

    # ---- intraday ----
    @cached_property
    def candle_feed(self) -> DataFrame:
        return self.feed("candle_feed")

    @cached_property
    def candle_log(self) -> DataFrame:
        return intraday.candle_log(self.candle_feed)

    @cached_property
    def latest_candles(self) -> DataFrame:
        return intraday.latest_candles(self.candle_log)

    @cached_property
    def indicators(self) -> DataFrame:
        return intraday.session_indicators(self.latest_candles)

    @cached_property
    def combined_candidates(self) -> DataFrame:
        return al.evaluate_rules(self.indicators, [al.combined_rule()])

    @cached_property
    def stream_alerts(self) -> DataFrame:
        """Combined-rule alerts with the per-symbol cooldown (any alert type)."""
        return al.apply_cooldown(self.combined_candidates, ["symbol"])

    def day_candles(self, day: dt.date) -> DataFrame:
        """Raw candle messages of one local day; the scan skips the others."""
        return self.candle_feed.where(on_local_day(F.col("time"), day))

    def day_indicators(self, day: dt.date) -> DataFrame:
        """Indicators of one local day. Sessions never cross midnight, so that day's messages are enough."""
        return intraday.session_indicators(intraday.latest_candles(intraday.candle_log(self.day_candles(day))))

    def day_alerts(self, day: dt.date) -> DataFrame:
        """Combined-rule alerts of one local day.

        The cooldown needs no earlier day: the rule alerts only once a session has a VWAP or a volume
        history, longer after midnight than a cooldown lasts.
        """
        return al.apply_cooldown(al.evaluate_rules(self.day_indicators(day), [al.combined_rule()]), ["symbol"])

    @cached_property
    def latest_local_day(self) -> dt.date:
        """Local date of the newest candle; the default day of the intraday reports."""
        newest = self.candle_feed.agg(F.max("time")).first()[0]
        return local_date_of_instant(dt.datetime.fromtimestamp(newest, tz=dt.timezone.utc))

    @cached_property
    def newest_arrival(self) -> dt.datetime:
        """Arrival instant of the newest candle message; the default "now" of the feed reports."""
        ts = self.candle_feed.agg(F.max(F.unix_micros("received_at"))).first()[0]
        return dt.datetime.fromtimestamp(ts / 1_000_000, tz=dt.timezone.utc)

    @cached_property
    def latest_trading_date(self) -> dt.date:
        return self.market_prices.agg(F.max("trading_date")).first()[0]
