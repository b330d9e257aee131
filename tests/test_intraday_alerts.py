import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators import alerts as al
from bourse.operators import intraday as it
from bourse.operators import latency as lt

UTC = dt.timezone.utc
# 09:00 local (UTC+7) on 2026-11-02 is 02:00 UTC.
OPEN = dt.datetime(2026, 11, 2, 2, 0, tzinfo=UTC)


def _secs(ts, start=OPEN):
    """Seconds from ``start`` of a collected timestamp (naive values are UTC in the test session)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return int((ts - start).total_seconds())


def _jump_rows():
    """Forty minutes in which the price goes to and fro between 50 and 51, then one at 70 on ninefold volume."""
    prices = [50.0 + k % 2 for k in range(40)] + [70.0]
    return [("J", OPEN + dt.timedelta(minutes=k), p, p, p, p, 900 if k == 40 else 100) for k, p in enumerate(prices)]


def _latest(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, candle_time timestamp, open double, high double, low double, close double, volume long"
    )


def test_jump_on_ninefold_volume_is_a_pump_risk(spark):
    ind = it.session_indicators(_latest(spark, _jump_rows()))
    by_min = {_secs(r["candle_time"]) // 60: r for r in ind.collect()}
    # 20 * 50 + 20 * 51 = 2020 at volume 100, then 70 at volume 900.
    assert by_min[39]["vwap"] == pytest.approx(50.5)
    assert by_min[40]["vwap"] == pytest.approx((2020 * 100 + 70 * 900) / 4900)
    assert by_min[39]["volume_ratio"] == 1.0
    assert by_min[40]["rsi14"] > 70 > by_min[39]["rsi14"] > 30
    candidates = al.evaluate_rules(ind, [al.combined_rule()])
    got = [(_secs(r["alert_time"]) // 60, r["alert_type"]) for r in al.apply_cooldown(candidates, ["symbol"]).collect()]
    assert got == [(40, "COMBINED_PUMP_RISK")]


def test_vwap_counts_only_session_hours(spark):
    base = dt.datetime(2026, 11, 3, 0, 0, tzinfo=UTC)  # 07:00 local
    times = [base + dt.timedelta(hours=1, minutes=59), base + dt.timedelta(hours=2),
             base + dt.timedelta(hours=7, minutes=45), base + dt.timedelta(hours=7, minutes=46)]
    rows = [("S", t, 10.0, 11.0, 9.0, 10.0 + i, 100) for i, t in enumerate(times)]
    out = sorted(it.session_vwap(_latest(spark, rows)).collect(), key=lambda r: r["candle_time"])
    assert out[0]["vwap"] is None
    p1 = (11 + 9 + 11) / 3
    p2 = (11 + 9 + 12) / 3
    assert out[1]["vwap"] == pytest.approx(p1)
    assert out[2]["vwap"] == pytest.approx((p1 + p2) / 2)
    assert out[3]["vwap"] == out[2]["vwap"]


def test_cooldown_timings(spark):
    t0 = OPEN
    rows = [(t0 + dt.timedelta(seconds=s), "S", "RSI", "RSI_OVERBOUGHT", "WARNING", 1.0, 75.0, 70.0, 0.0, "m")
            for s in (0, 240, 300, 540, 600)]
    cand = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(al.ALERT_COLUMNS, [
        "timestamp", "string", "string", "string", "string", "double", "double", "double", "double", "string"])))
    kept = sorted(_secs(r["alert_time"], t0) for r in al.apply_cooldown(cand, ["symbol", "rule_name"]).collect())
    assert kept == [0, 300, 600]
    assert al.cooldown_keep([0, 240, 300, 540, 600], 300) == [True, False, True, False, True]


def _ind_row(spark, **kw):
    base = dict(candle_time=OPEN, symbol="S", open=1.0, high=1.0, low=1.0, close=100.0, volume=1,
                vwap=None, sigma=None, rsi14=None, volume_ratio=None)
    base.update(kw)
    cols = it.INDICATOR_COLUMNS
    types = ["timestamp", "string", "double", "double", "double", "double", "long", "double", "double", "double", "double"]
    return spark.createDataFrame([tuple(base[c] for c in cols)], ",".join(f"{c} {t}" for c, t in zip(cols, types)))


@pytest.mark.parametrize("kw,expected", [
    (dict(close=103.0, vwap=100.0, sigma=1.0, rsi14=70.0, volume_ratio=3.0), "COMBINED_PUMP_RISK"),
    (dict(close=97.0, vwap=100.0, sigma=1.0, rsi14=30.0, volume_ratio=3.0), "COMBINED_PANIC_SELL"),
    (dict(close=103.0, vwap=100.0, sigma=1.0, rsi14=70.0), "COMBINED_OVERBOUGHT_BREAKOUT"),
    (dict(close=97.0, vwap=100.0, sigma=1.0, rsi14=30.0), "COMBINED_OVERSOLD_BREAKDOWN"),
    (dict(close=100.5, vwap=100.0, sigma=1.0, volume_ratio=3.0), "COMBINED_UNUSUAL_VOLUME"),
    (dict(close=103.0, vwap=100.0, sigma=1.0, rsi14=50.0, volume_ratio=3.0), "COMBINED_VOLUME_BREAKOUT"),
    (dict(close=97.0, vwap=100.0, sigma=1.0, rsi14=50.0, volume_ratio=3.0), "COMBINED_VOLUME_BREAKDOWN"),
    (dict(close=102.0, vwap=100.0, sigma=1.0, rsi14=70.0), None),  # exactly on the band is inside
    (dict(close=103.0, vwap=100.0, sigma=0.0, rsi14=90.0), None),  # no band without a positive sigma
    (dict(close=103.0, vwap=None, sigma=1.0, rsi14=None, volume_ratio=None), None),
    (dict(close=100.0, vwap=100.0, sigma=1.0, volume_ratio=2.99), None),
])
def test_combined_rule_table(spark, kw, expected):
    out = al.evaluate_rules(_ind_row(spark, **kw), [al.combined_rule()]).collect()
    assert [r["alert_type"] for r in out] == ([expected] if expected else [])


def test_single_rules_severity(spark):
    rows = al.evaluate_rules(_ind_row(spark, rsi14=85.0, volume_ratio=5.0, vwap=100.0, sigma=0.5, close=101.5),
                             [al.vwap_rule(), al.rsi_rule(), al.volume_spike_rule()]).collect()
    got = {r["rule_name"]: (r["alert_type"], r["severity"], r["threshold"]) for r in rows}
    assert got["RSI"] == ("RSI_OVERBOUGHT", "CRITICAL", 70.0)
    assert got["VOLUME_SPIKE"] == ("VOLUME_SPIKE", "CRITICAL", 3.0)
    assert got["VWAP"] == ("VWAP_BREAKOUT_UP", "WARNING", 101.0)
    low = al.evaluate_rules(_ind_row(spark, rsi14=30.0), [al.rsi_rule()]).collect()
    assert [(r["alert_type"], r["severity"]) for r in low] == [("RSI_OVERSOLD", "WARNING")]


def test_latency_buckets(spark):
    rows = [(OPEN + dt.timedelta(milliseconds=ms), "S", int(OPEN.timestamp())) for ms in (499, 500, 3000, -20)]
    feed = spark.createDataFrame(rows, "received_at timestamp, symbol string, time long")
    got = {r["bucket"]: r["n"] for r in lt.latency_histogram(feed).collect()}
    assert got == {"<500ms": 2, "500-1000ms": 1, "1000-1500ms": 0, "1500-2000ms": 0, "2000-3000ms": 0, ">3000ms": 1}


def test_latest_version_takes_whole_message(spark):
    t = OPEN
    rows = [
        (t + dt.timedelta(seconds=10), t, "S", "1", 1.0, 2.0, 0.5, 1.5, 10, 5),
        (t + dt.timedelta(seconds=20), t, "S", "1", 1.0, 3.0, 0.5, None, 20, 6),
        (t + dt.timedelta(seconds=20), t, "S", "1", 1.0, 2.5, 0.5, 1.7, 15, 4),
    ]
    log = spark.createDataFrame(rows, "received_at timestamp, candle_time timestamp, symbol string, resolution string, "
                                      "open double, high double, low double, close double, volume long, last_updated long")
    (r,) = it.latest_candles(log).collect()
    assert (r["high"], r["close"], r["volume"]) == (3.0, None, 20)
