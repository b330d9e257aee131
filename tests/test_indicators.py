import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators import indicators as ind


def _series(spark, closes, volumes=None, symbol="AAA"):
    start = dt.date(2026, 1, 1)
    volumes = volumes or [100 * (i + 1) for i in range(len(closes))]
    rows = [(symbol, start + dt.timedelta(days=i), float(c), int(v)) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, trading_date date, close_price double, volume long")


def _by_row(df):
    return {r["trading_date"].day if r["trading_date"].month == 1 else 31 + r["trading_date"].day: r
            for r in df.collect()}


def test_ramp_day_20(spark):
    closes = list(range(1, 22))
    out = _by_row(ind.add_daily_indicators(_series(spark, closes), "symbol"))
    r = out[20]
    assert r["price_change"] == 1.0
    assert r["sma20"] == pytest.approx(10.5)
    assert r["avg_volume_20d"] == pytest.approx(1050.0)
    assert r["ema20"] == pytest.approx(11.918651, abs=1e-6)
    assert r["rsi14"] == 100.0
    assert all(out[d]["ema20"] is None for d in range(1, 20))
    assert all(out[d]["macd"] is None for d in out)
    assert out[1]["price_change"] is None and out[1]["pct_change"] is None


def test_zigzag_values(spark):
    closes = [100 + (7 * n) % 11 for n in range(1, 31)]
    out = _by_row(ind.add_daily_indicators(_series(spark, closes), "symbol"))
    assert out[15]["rsi14"] == pytest.approx(49.295775, abs=1e-6)
    assert out[15]["sma20"] is None
    assert out[20]["sma20"] == pytest.approx(105.30)
    assert out[20]["ema20"] == pytest.approx(105.497062, abs=1e-6)
    assert out[20]["rsi14"] == pytest.approx(51.238270, abs=1e-6)
    assert out[25]["macd"] is None
    assert out[26]["macd"] == pytest.approx(-0.047141, abs=1e-6)
    assert out[30]["macd"] == pytest.approx(-0.367651, abs=1e-6)
    assert out[30]["rsi14"] == pytest.approx(46.542741, abs=1e-6)


def test_flat_and_falling_rsi(spark):
    flat = _by_row(ind.add_daily_indicators(_series(spark, [5.0] * 15), "symbol"))
    falling = _by_row(ind.add_daily_indicators(_series(spark, [float(30 - i) for i in range(15)]), "symbol"))
    assert flat[15]["rsi14"] == 100.0
    assert falling[15]["rsi14"] == 0.0
    assert flat[14]["rsi14"] is None


def test_pct_change_null_after_zero_close(spark):
    out = _by_row(ind.add_daily_indicators(_series(spark, [0.0, 2.0, 3.0]), "symbol"))
    assert out[2]["pct_change"] is None
    assert out[3]["pct_change"] == pytest.approx(0.5)


def test_entities_do_not_mix_and_input_order_does_not_matter(spark):
    a = _series(spark, [float(x) for x in range(1, 31)], symbol="AAA")
    b = _series(spark, [float(100 - x) for x in range(1, 31)], symbol="BBB")
    both = a.unionByName(b).orderBy(F.rand(7)).repartition(3)
    together = {(r["symbol"], r["trading_date"]): r for r in ind.add_daily_indicators(both, "symbol").collect()}
    alone = {(r["symbol"], r["trading_date"]): r for r in ind.add_daily_indicators(a, "symbol").collect()}
    for k, r in alone.items():
        assert together[k]["ema20"] == r["ema20"]
        assert together[k]["rsi14"] == r["rsi14"]


def test_recurrences_match_plain_loops(spark):
    closes = [100 + ((13 * n) % 17) * 0.37 - n * 0.05 for n in range(1, 300)]
    out = sorted(ind.add_daily_indicators(_series(spark, closes), "symbol").collect(), key=lambda r: r["trading_date"])
    ema = ind.ema_series(closes, 20)
    rsi = ind.wilder_rsi_series(closes)
    for i, r in enumerate(out):
        if i >= 19:
            assert r["ema20"] == pytest.approx(ema[i], rel=1e-12)
        if rsi[i] is not None:
            assert r["rsi14"] == pytest.approx(rsi[i], rel=1e-12)


def test_simple_and_ewm_rsi(spark):
    closes = [100 + (7 * n) % 11 for n in range(1, 31)]
    df = _series(spark, closes)
    simple = {r["trading_date"].day: r["rsi"] for r in ind.simple_rsi(df, "symbol").collect()}
    ewm = {r["trading_date"].day: r["rsi"] for r in ind.ewm_rsi(df, "symbol").collect()}
    ch = [closes[i] - closes[i - 1] for i in range(1, len(closes))]
    g = sum(max(x, 0) for x in ch[:14]) / 14
    lo = sum(max(-x, 0) for x in ch[:14]) / 14
    assert simple[14] is None
    assert simple[15] == round(100 - 100 / (1 + g / lo), 2)
    expected = ind.ewm_rsi_series([float(c) for c in closes])
    assert ewm[14] is None
    assert ewm[20] == pytest.approx(expected[19], rel=1e-12)


def test_bar_gaps(spark):
    days = [dt.date(2026, 1, d) for d in (1, 2, 6, 7, 20)]
    df = spark.createDataFrame([("X", d) for d in days], "symbol string, trading_date date")
    rows = sorted((r["trading_date"].day, r["gap_days"]) for r in ind.bar_gaps(df).collect())
    assert rows == [(6, 4), (20, 13)]
