"""Audits of the loaded model and of raw landed bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import audits, cleaning
from bourse.operators import quality as q
from bourse.plans.context import FeedContext
from bourse.workspace import checkpoint_root


def audit_day_off_bars(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return audits.day_off_bars(ctx.market_fact, ctx.dim_date)


def audit_missing_days(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return audits.missing_days(ctx.market_fact, ctx.dim_date)


def audit_bar_violations(spark: SparkSession, root: str) -> DataFrame:
    return audits.bar_violations(FeedContext(spark, root).silver_bars)


def audit_warmup(spark: SparkSession, root: str) -> DataFrame:
    return audits.warmup_audit(FeedContext(spark, root).market_fact)


def audit_raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_bar_audit(FeedContext(spark, root).feed("bar_feed"))


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.field_profile(FeedContext(spark, root).feed("listing_feed"))


def fact_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return audits.candle_symbol_orphans(ctx.candle_log, ctx.dim_symbol)


def warehouse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every check of every table from bronze to gold: suite, check, dimension, severity, result and failing rows.

    Facts and cleaned bars are stored once, since each of their checks reads them again.
    """
    ctx = FeedContext(spark, root)
    checkpoint_root(spark)
    bars, index, dim_symbol, dim_date = (x.checkpoint() for x in (ctx.silver_bars, ctx.silver_index, ctx.dim_symbol, ctx.dim_date))
    tables = {
        "bronze_ohlcv": (cleaning.bronze_bars(ctx.feed("bar_feed"), ctx.as_of), q.bronze_bar_checks()),
        "bronze_index": (cleaning.bronze_bars(ctx.feed("index_feed"), ctx.as_of), q.bronze_bar_checks()),
        "bronze_symbols": (cleaning.bronze_listing(ctx.feed("listing_feed"), ctx.as_of), q.bronze_listing_checks()),
        "bronze_events": (cleaning.bronze_events(ctx.feed("event_feed"), ctx.as_of), q.bronze_event_checks()),
        "silver_ohlcv": (bars, q.silver_bar_checks()),
        "silver_index": (index, q.silver_bar_checks(key="index_code")),
        "silver_symbols": (ctx.listing, q.silver_listing_checks()),
        "silver_events": (ctx.silver_events, q.silver_event_checks()),
        "dim_date": (dim_date, q.dim_date_checks()),
        "dim_symbol": (dim_symbol, q.dim_symbol_checks()),
        "fact_daily_market": (ctx.market_fact.checkpoint(), q.market_fact_checks(dim_symbol, dim_date)),
        "fact_index_daily": (ctx.index_fact.checkpoint(), q.index_fact_checks(dim_date)),
        "fact_corporate_events": (ctx.event_fact, q.event_fact_checks(dim_symbol, dim_date)),
    }
    return reduce(DataFrame.unionByName, [q.run_suite(table, checks, suite, required) for suite, (table, (checks, required)) in tables.items()])
