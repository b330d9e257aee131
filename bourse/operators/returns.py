"""Returns over the daily facts: events against the market, dividends put back in, signals followed, and market breadth.

Everything per stock is a window over its rows in date order, so a job has one shuffle by stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.labels import BUY, SELL
from bourse.operators.asof import asof_lookup
from bourse.operators.reports import signal_columns, with_symbol

#: Trading days after an event at which its effect is measured.
EVENT_DAYS = (1, 5, 20)
#: Days in a year for yearly highs and lows.
YEAR = 365
#: Relative difference below which a close counts as equal to its average.
EQUAL = 1e-9


def market_breadth(stock_fact: DataFrame) -> DataFrame:
    """Per trading day: rising and falling stocks, their volume, new yearly highs and lows, and the advance-decline line.

    A stock counts for highs and lows only with a row at least a year earlier and another one within the year.
    """
    rows = Window.partitionBy("symbol_key").orderBy(F.unix_date("trading_date"))
    year = rows.rangeBetween(-YEAR, -1)
    close, change = F.col("close_price"), F.col("price_change")
    stocks = stock_fact.select(
        "trading_date", "close_price", "price_change", "volume", F.max("close_price").over(year).alias("high"), F.min("close_price").over(year).alias("low"),
        (F.date_diff("trading_date", F.min("trading_date").over(rows.rowsBetween(Window.unboundedPreceding, 0))) >= YEAR).alias("old"),
    )

    def volume(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("volume"))), F.lit(0)).cast("long")

    days = stocks.groupBy("trading_date").agg(
        F.count_if(change > 0).alias("advances"), F.count_if(change < 0).alias("declines"), F.count_if(change == 0).alias("unchanged"),
        volume(change > 0).alias("advancing_volume"), volume(change < 0).alias("declining_volume"),
        F.count_if(F.col("old") & (close > F.col("high"))).alias("new_highs"), F.count_if(F.col("old") & (close < F.col("low"))).alias("new_lows"),
    )
    # One row per trading day is left, so the running total needs no partitions.
    return days.withColumn("ad_line", F.sum(F.col("advances") - F.col("declines")).over(Window.orderBy("trading_date")))


def event_impact(event_fact: DataFrame, stock_fact: DataFrame, dim_symbol: DataFrame, index_fact: DataFrame, benchmark: str) -> DataFrame:
    """Per corporate event: its stock's return minus the benchmark's, from the last close before the event to 1, 5 and 20 trading days after it.

    Events without a close before them or without one after them are left out. A return is null if the stock has no such day yet, or the
    benchmark had no close by the first date.
    """
    index = index_fact.where(F.col("index_code") == benchmark).select(
        F.lit(1).alias("all"), F.col("trading_date").alias("index_date"), F.col("close_price").alias("level")
    )
    days = stock_fact.select(F.lit(1).alias("all"), "trading_date").distinct()
    # Both sides hold one row per trading day.
    levels = asof_lookup(days, index, "all", "trading_date", "index_date", ["level"], inclusive=True).select("trading_date", "level")
    order = Window.partitionBy("symbol").orderBy("trading_date")
    row = F.struct("trading_date", "close_price", "level")
    bases = with_symbol(stock_fact, dim_symbol).join(levels, "trading_date").select(
        "symbol", F.col("trading_date").alias("base_date"), "close_price", "level", *[F.lead(row, n).over(order).alias(f"day{n}") for n in EVENT_DAYS]
    )
    events = event_fact.select("event_id", "symbol", "event_code", "event_date")
    found = asof_lookup(events, bases, "symbol", "event_date", "base_date", ["close_price", "level", *[f"day{n}" for n in EVENT_DAYS]], inclusive=False)

    def excess(n: int) -> Column:
        stock = F.try_divide(F.col(f"day{n}.close_price"), F.col("close_price"))
        return (stock - F.try_divide(F.col(f"day{n}.level"), F.col("level"))).alias(f"excess_{n}d")

    return found.where(F.col("day1").isNotNull()).select(
        *events.columns, "base_date", F.col("day1.trading_date").alias("first_date"), *[excess(n) for n in EVENT_DAYS]
    )


def total_return_history(stock_fact: DataFrame, dim_symbol: DataFrame, events: DataFrame) -> DataFrame:
    """Per stock and day: close, dividend, the growth of 100 with dividends put back in, and the close adjusted for later dividends.

    A dividend belongs to the first row at or after its date; earlier than the second row or later than the last one it is left out.
    Dividends are in single currency units a share, prices in thousands.
    """
    order = Window.partitionBy("symbol").orderBy("trading_date")
    prices = with_symbol(stock_fact, dim_symbol).select("symbol", "trading_date", "close_price")
    paid = events.where((F.col("event_code") == "DIV") & (F.col("value") > 0)).select("symbol", "event_date", "value")
    before = prices.select("symbol", F.col("trading_date").alias("before"), F.lead("trading_date").over(order).alias("trading_date"))
    due = asof_lookup(paid, before, "symbol", "event_date", "before", ["trading_date"], inclusive=False)
    dividends = due.where(F.col("trading_date").isNotNull()).groupBy("symbol", "trading_date").agg((F.sum("value") / 1000).alias("dividend"))
    rows = prices.join(dividends, ["symbol", "trading_date"], "left").withColumn("dividend", F.coalesce("dividend", F.lit(0.0)))
    # (close + dividend) / previous close, multiplied up, is the plain price ratio times 1 + dividend / close of each payment.
    gain = F.log1p(F.col("dividend") / F.col("close_price"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("gained", F.sum(gain).over(order)).withColumn("later", F.coalesce(F.sum(gain).over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)))
    return rows.select(
        "symbol", "trading_date", "close_price", "dividend",
        (F.lit(100.0) * F.col("close_price") / F.first("close_price").over(whole) * F.exp("gained")).alias("total_index"),
        (F.col("close_price") * F.exp(-F.col("later"))).alias("adjusted_close"),
    )


def signal_backtest(stock_fact: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Per stock and signal: what holding the stock from each buy signal to the next sell signal would have earned, without costs.

    A position opens and closes at the close of the signal's row, so it earns from the next row on.
    """
    names = ("sma", "ema", "rsi", "macd")
    # A close that differs from its average by rounding only isn't above it.
    signals = stock_fact.select("symbol_key", "trading_date", "close_price", "pct_change", *signal_columns(F.col("close_price") * (1 - EQUAL)))
    rows = signals.select(
        "symbol_key", "trading_date", "close_price", "pct_change",
        F.inline(F.array(*[F.struct(F.lit(x).alias("strategy"), F.col(f"{x}_signal").alias("signal")) for x in names])),
    )
    order = Window.partitionBy("symbol_key", "strategy").orderBy("trading_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("signal").isin(BUY, SELL), F.col("signal")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("holds", F.coalesce(latest == BUY, F.lit(False))).withColumn("held", F.lag("holds", 1, False).over(order))
    rows = rows.withColumn("growth", F.sum(F.when(F.col("held"), F.log1p("pct_change")).otherwise(0.0)).over(so_far))
    rows = rows.withColumn("peak", F.greatest(F.lit(0.0), F.max("growth").over(so_far)))
    results = rows.groupBy("symbol_key", "strategy").agg(
        F.count_if(F.col("holds") & ~F.col("held")).alias("entries"), F.count_if("held").alias("held_days"),
        F.expm1(F.max_by("growth", "trading_date")).alias("strategy_return"),
        (F.max_by("close_price", "trading_date") / F.min_by("close_price", "trading_date") - 1).alias("hold_return"),
        F.max(-F.expm1(F.col("growth") - F.col("peak"))).alias("max_drawdown"),
    )
    return with_symbol(results, dim_symbol).select("symbol", *[c for c in results.columns if c != "symbol_key"])


def fact_changes(old: DataFrame, new: DataFrame, keys: list[str], measures: list[str], tolerance: float = 1e-6) -> DataFrame:
    """Rows that turn the daily fact ``old`` into ``new``: ``change`` is ``added``, ``changed`` or ``removed``.

    Values differ if only one is null or they are further apart than ``tolerance``. Removed rows keep their keys and date only.
    """
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select(*keys, F.struct("trading_date", *measures).alias(name))

    differs = F.lit(False)
    for m in measures:
        a, b = F.col(f"old.{m}"), F.col(f"new.{m}")
        differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tolerance, F.lit(False))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    both = side(old, "old").join(side(new, "new"), keys, "full").withColumn("change", change).where(F.col("change").isNotNull())
    return both.select(*keys, "change", F.coalesce("new.trading_date", "old.trading_date").alias("trading_date"), *[f"new.{m}" for m in measures])
