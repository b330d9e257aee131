"""Returns, breadth and changes of the daily facts on small tables worked out by hand."""

import datetime as dt

import pytest

from bourse.operators import returns
from bourse.plans import serving

D = dt.date(2026, 1, 5)
FACT = "symbol_key long, date_key int, trading_date date, close_price double, price_change double, pct_change double, volume long"


def _day(n):
    return D + dt.timedelta(days=n)


def _fact(spark, closes, volume=10):
    """``closes``: per symbol key, close by day number."""
    rows = []
    for key, by_day in closes.items():
        before = None
        for n, close in sorted(by_day.items()):
            change = None if before is None else close - before
            rows.append((key, n, _day(n), close, change, None if before is None else change / before, volume * key))
            before = close
    return spark.createDataFrame(rows, FACT)


@pytest.fixture(scope="module")
def symbols(spark):
    return spark.createDataFrame([(1, "AAA"), (2, "BBB")], "symbol_key long, symbol string")


def test_breadth_needs_a_row_a_year_back_and_one_within_the_year(spark):
    fact = _fact(spark, {1: {0: 9.0, 10: 10.0, 365: 9.5, 376: 9.0, 377: 9.0}, 2: {0: 1.0, 377: 5.0}})
    got = {r.trading_date: tuple(r)[1:] for r in returns.market_breadth(fact).collect()}
    assert got[_day(0)] == (0, 0, 0, 0, 0, 0, 0, 0)
    assert got[_day(10)] == (1, 0, 0, 10, 0, 0, 0, 1)
    assert got[_day(365)] == (0, 1, 0, 0, 10, 0, 0, 0)
    assert got[_day(376)] == (0, 1, 0, 0, 10, 0, 1, -1)
    # The second stock has no row within the year before, so its rise is no new high.
    assert got[_day(377)] == (1, 0, 1, 20, 0, 0, 0, 0)


def test_event_impact_starts_at_the_last_close_before(spark, symbols):
    stock = _fact(spark, {1: {k: 100.0 + k for k in range(0, 14, 2)}})
    index = spark.createDataFrame([("M", _day(k), 50.0 + k) for k in (1, 2, 5)], "index_code string, trading_date date, close_price double")
    events = spark.createDataFrame(
        [("before", "AAA", "DIV", _day(0)), ("on", "AAA", "DIV", _day(2)), ("between", "AAA", "ISS", _day(3)), ("last", "AAA", "ISS", _day(13)), ("other", "ZZZ", "DIV", _day(3))],
        "event_id string, symbol string, event_code string, event_date date",
    )
    got = {r.event_id: tuple(r)[4:] for r in returns.event_impact(events, stock, symbols, index, "M").collect()}
    assert got.keys() == {"on", "between"}
    assert got["on"] == (_day(0), _day(2), None, None, None)
    assert got["between"][:2] == (_day(2), _day(4)) and got["between"][4] is None
    assert got["between"][2:4] == pytest.approx((104 / 102 - 52 / 52, 112 / 102 - 55 / 52))


def test_total_return_puts_dividends_back(spark, symbols):
    fact = _fact(spark, {1: {0: 10.0, 2: 9.0, 4: 12.0}, 2: {0: 3.0, 1: 7.0}})
    paid = [("AAA", 0, 5000.0), ("AAA", 1, 400.0), ("AAA", 2, 600.0), ("AAA", 5, 900.0), ("AAA", 4, None), ("AAA", 3, 500.0)]
    events = spark.createDataFrame([(s, _day(n), "DIV", v) for s, n, v in paid] + [("AAA", _day(2), "ISS", 9000.0)],
                                   "symbol string, event_date date, event_code string, value double")
    rows = returns.total_return_history(fact, symbols, events).orderBy("symbol", "trading_date").collect()
    assert [r.dividend for r in rows] == [0.0, 1.0, 0.5, 0.0, 0.0]
    index = [100.0, 100.0 * (9 + 1) / 10, 100.0 * (12 + 0.5) / 9]
    assert [r.total_index for r in rows[:3]] == pytest.approx(index)
    assert [r.adjusted_close for r in rows[:3]] == pytest.approx([x * 12 / index[-1] for x in index])
    assert [r.adjusted_close for r in rows[3:]] == [3.0, 7.0]


def test_backtest_earns_after_the_signal(spark, symbols):
    closes = [10.0, 11.0, 12.0, 9.0, 8.0, 10.0]
    average = [None, 10.0, 10.0, 10.0, 8.0, 9.0]
    rows = [(1, _day(k), c, None if k == 0 else c / closes[k - 1] - 1, a, None, None, None) for k, (c, a) in enumerate(zip(closes, average))]
    fact = spark.createDataFrame(rows, "symbol_key long, trading_date date, close_price double, pct_change double, sma20 double, ema20 double, rsi14 double, macd double")
    got = {r.strategy: tuple(r)[2:] for r in returns.signal_backtest(fact, symbols).collect()}
    # Bought at 11, sold at 9; a close equal to its average doesn't buy; bought again on the last row.
    assert got["sma"] == pytest.approx((2, 2, 9 / 11 - 1, 0.0, 1 - 9 / 12))
    assert got["rsi"] == got["macd"] == got["ema"] == (0, 0, 0.0, 0.0, 0.0)


def test_changes_turn_the_old_fact_into_the_new(spark):
    old = _fact(spark, {1: {0: 10.0, 1: 11.0, 2: 12.0}, 2: {0: 5.0}})
    new = _fact(spark, {1: {0: 10.0 + 1e-9, 1: 11.5, 2: 12.0, 3: 13.0}})
    got = returns.fact_changes(old, new, ["symbol_key", "date_key"], ["close_price", "price_change"]).collect()
    assert {(r.symbol_key, r.date_key): (r.change, r.trading_date, r.close_price) for r in got} == {
        (1, 1): ("changed", _day(1), 11.5), (1, 2): ("changed", _day(2), 12.0), (1, 3): ("added", _day(3), 13.0), (2, 0): ("removed", _day(0), None),
    }


def test_no_changes_once_everything_has_landed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    last = spark.read.parquet(f"{root}/bar_feed.parquet").selectExpr("max(processing_date)").first()[0]
    assert serving.daily_fact_changes(spark, root, last).count() == 0
