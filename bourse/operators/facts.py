"""Star-schema facts: daily market and index facts, and the corporate-event fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.timeutil import timestamp_literal
from bourse.operators.calendar import date_key
from bourse.operators.indicators import add_daily_indicators, day_changes

FACT_MEASURES = [
    "open_price", "high_price", "low_price", "close_price", "volume", "price_change", "pct_change",
    "sma20", "ema20", "rsi14", "macd", "avg_volume_20d",
]
MARKET_FACT_COLUMNS = ["symbol_key", "date_key", "trading_date", *FACT_MEASURES, "updated_at"]
INDEX_FACT_COLUMNS = ["index_code", "date_key", "trading_date", *FACT_MEASURES, "updated_at"]
EVENT_FACT_COLUMNS = [
    "event_id", "symbol_key", "date_key", "symbol", "event_date", "event_code", "event_label",
    "title_vi", "value", "updated_at",
]

# Day-batch rules and the error name each one reports.
_PRICES = ["open_price", "high_price", "low_price", "close_price"]


def _bar_rule_violations() -> list[tuple[str, F.Column]]:
    o, h, lo, c, v = (F.col(x) for x in ["open_price", "high_price", "low_price", "close_price", "volume"])
    bad_price = F.lit(False)
    for p in _PRICES:
        bad_price = bad_price | F.coalesce(F.col(p) <= 0, F.lit(True))
    return [
        ("prices_positive", bad_price),
        ("volume_non_negative", F.coalesce(v < 0, F.lit(True))),
        ("high_ge_others", F.coalesce((h < lo) | (h < o) | (h < c), F.lit(False))),
        ("low_le_others", F.coalesce((lo > o) | (lo > c), F.lit(False))),
    ]


def day_batch_errors(silver: DataFrame, day_col: str = "trading_date") -> DataFrame:
    """Failing day batches: ``day_col``, ``row_count`` and the sorted names of the rules broken.

    A day fails when any of its rows has a null or non-positive price, a null or negative
    volume, or a high below / low above another price. Passing days are absent. One row per
    day, so the result is bounded by the calendar.
    """
    rules = _bar_rule_violations()
    agg = silver.groupBy(day_col).agg(
        F.count("*").alias("row_count"),
        *[F.max(cond.cast("int")).alias(f"_{name}") for name, cond in rules],
    )
    errors = F.array(*[F.when(F.col(f"_{name}") == 1, F.lit(name)) for name, _ in rules])
    return (
        agg.select(day_col, "row_count", F.array_sort(F.filter(errors, lambda x: x.isNotNull())).alias("errors"))
        .where(F.size("errors") > 0)
    )


def passing_bars(silver: DataFrame, failing: DataFrame, day_col: str = "trading_date") -> DataFrame:
    """Rows of days that passed validation; a failing day is left out whole."""
    return silver.join(failing.select(day_col), day_col, "left_anti")


class OrphanKeyError(ValueError):
    """Rows refer to a symbol or a date that its dimension does not hold."""


def check_orphans(rows: DataFrame, dim_symbol: DataFrame | None, dim_date: DataFrame,
                  symbol_col: str = "symbol", day_col: str = "trading_date") -> None:
    """Raise with the sorted missing values when a symbol or date has no dimension row.

    Only distinct values are compared; every missing one is named.
    """
    parts = []
    if dim_symbol is not None:
        syms = rows.select(F.col(symbol_col).alias("v")).distinct()
        missing = syms.join(dim_symbol.select(F.col("symbol").alias("v")), "v", "left_anti")
        parts.append(missing.select(F.lit("dim_symbol").alias("kind"), F.col("v").cast("string").alias("v")))
    days = rows.select(F.col(day_col).alias("v")).distinct()
    missing_days = days.join(dim_date.select(F.col("full_date").alias("v")), "v", "left_anti")
    parts.append(missing_days.select(F.lit("dim_date").alias("kind"), F.col("v").cast("string").alias("v")))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    missing_values = found.groupBy("kind").agg(F.array_sort(F.collect_set("v")).alias("v")).orderBy("kind").collect()
    if missing_values:
        msgs = [f"{len(r['v'])} value(s) missing from {r['kind']}: {', '.join(r['v'])}" for r in missing_values]
        raise OrphanKeyError("; ".join(msgs))


def daily_market_fact(
    passing: DataFrame,
    dim_symbol: DataFrame,
    dim_date: DataFrame,
    as_of: dt.datetime,
    day: dt.date | None = None,
    check: bool = True,
) -> DataFrame:
    """Daily market fact: indicators over every passing bar, keyed by symbol and date.

    Indicators always run over all history; ``day`` only filters the output. A symbol or date
    missing from its dimension raises instead of dropping rows.
    """
    bars = passing.where(F.col("close_price").isNotNull())
    if check:
        check_orphans(bars, dim_symbol, dim_date)
    ind = add_daily_indicators(bars, "symbol")
    if day is not None:
        ind = ind.where(F.col("trading_date") == F.lit(day))
    keyed = ind.join(dim_symbol.select("symbol", "symbol_key"), "symbol")
    return keyed.select(
        "symbol_key",
        date_key(F.col("trading_date")).alias("date_key"),
        "trading_date",
        *FACT_MEASURES,
        timestamp_literal(as_of).alias("updated_at"),
    )


def daily_prices(passing: DataFrame, dim_symbol: DataFrame | None, dim_date: DataFrame, entity: str = "symbol") -> DataFrame:
    """The rows of a daily fact with prices, volume and day-to-day changes only.

    For reports that need no indicator: nothing here leaves the JVM, and the window behind the changes
    disappears from the plan of a report that doesn't use them. Stocks get their ``symbol_key``; leave
    ``dim_symbol`` out for indices.
    """
    bars = passing.where(F.col("close_price").isNotNull())
    check_orphans(bars, dim_symbol, dim_date, symbol_col=entity)
    priced = bars.select(
        entity, date_key(F.col("trading_date")).alias("date_key"), "trading_date", *_PRICES, "volume", *day_changes(entity)
    )
    if dim_symbol is None:
        return priced
    return priced.join(dim_symbol.select("symbol", "symbol_key"), "symbol").drop("symbol")


def daily_index_fact(
    passing: DataFrame,
    dim_date: DataFrame,
    as_of: dt.datetime,
    day: dt.date | None = None,
    check: bool = True,
) -> DataFrame:
    """Index fact: the same indicators per ``index_code``, with no symbol dimension."""
    bars = passing.where(F.col("close_price").isNotNull())
    if check:
        check_orphans(bars, None, dim_date, symbol_col="index_code")
    ind = add_daily_indicators(bars, "index_code")
    if day is not None:
        ind = ind.where(F.col("trading_date") == F.lit(day))
    return ind.select(
        "index_code",
        date_key(F.col("trading_date")).alias("date_key"),
        "trading_date",
        *FACT_MEASURES,
        timestamp_literal(as_of).alias("updated_at"),
    )


def corporate_event_fact(
    silver_events: DataFrame,
    dim_symbol: DataFrame,
    dim_date: DataFrame,
    start: dt.date,
    end: dt.date,
    as_of: dt.datetime,
    check: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Event fact and the events dropped for lying outside [start, end] or having no date.

    Returns ``(fact, dropped)``. Kept events must find their symbol and date in the dimensions.
    """
    in_range = F.col("event_date").isNotNull() & F.col("event_date").between(F.lit(start), F.lit(end))
    kept = silver_events.where(in_range)
    dropped = silver_events.where(~F.coalesce(in_range, F.lit(False)))
    if check:
        check_orphans(kept, dim_symbol, dim_date, day_col="event_date")
    fact = kept.join(dim_symbol.select("symbol", "symbol_key"), "symbol").select(
        "event_id",
        "symbol_key",
        date_key(F.col("event_date")).alias("date_key"),
        "symbol",
        "event_date",
        "event_code",
        "event_label",
        "title_vi",
        "value",
        timestamp_literal(as_of).alias("updated_at"),
    )
    return fact, dropped
