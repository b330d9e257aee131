"""Reports on small tables worked out by hand, and what their plans read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators import feed, intraday, latency, reports
from bourse.plans import intraday as intraday_jobs
from bourse.plans import serving
from bourse.sources.feeds import CANDLE_FEED

UTC = dt.timezone.utc
OPEN = dt.datetime(2026, 11, 2, 2, 0, tzinfo=UTC)  # a Monday, 09:00 local
CANDLES = "symbol string, candle_time timestamp, open double, high double, low double, close double, volume long"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", ["fact_freshness", "market_turnover", "top_volume", "latest_eod_close", "market_overview"])
def test_price_reports_stay_in_the_jvm(spark, data_dir, report):
    assert "MapInPandas" not in _plan(getattr(serving, report)(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("report", ["vwap_signal", "recent_candles", "latency_summary", "intraday_summary"])
def test_day_reports_push_the_day_to_the_scan(spark, data_dir, report):
    assert "GreaterThanOrEqual(time," in _plan(getattr(intraday_jobs, report)(spark, f"{data_dir}/sf0.001"))


def test_rollup_cuts_bars_on_the_local_clock(spark):
    def candle(minutes, price, volume):
        return ("AAA", OPEN + dt.timedelta(minutes=minutes), price, price + 1, price - 1, price + 0.5, volume)

    # 09:00, 09:02 and 09:04 on Monday, Sunday 23:59 before it, and the next Sunday at 23:59.
    rows = [candle(0, 10.0, 1), candle(2, 30.0, 2), candle(4, 20.0, 4), candle(-541, 5.0, 8), candle(7 * 1440 - 541, 7.0, 16)]
    out = {(r["resolution"], r["bar_time"].replace(tzinfo=UTC)): r for r in intraday.candle_rollup(spark.createDataFrame(rows, CANDLES)).collect()}
    assert {r: sum(x["volume"] for (k, _), x in out.items() if k == r) for r in intraday.RESOLUTIONS} == dict.fromkeys(intraday.RESOLUTIONS, 31)
    bar = out["5", OPEN]
    assert (bar["open"], bar["high"], bar["low"], bar["close"], bar["candles"]) == (10.0, 31.0, 9.0, 20.5, 3)
    assert out["3", OPEN + dt.timedelta(minutes=3)]["volume"] == 4
    monday = dt.datetime(2026, 11, 1, 17, 0, tzinfo=UTC)
    week = {t: x["volume"] for (k, t), x in out.items() if k == "1W"}
    assert week == {monday: 23, monday - dt.timedelta(days=7): 8}


def test_alert_outcomes_stay_within_the_session(spark):
    closes = {0: 100.0, 4: 101.0, 5: 102.0, 6: 90.0, 29: 110.0, 200: 120.0, 1440: 500.0}
    candles = spark.createDataFrame([("AAA", OPEN + dt.timedelta(minutes=m), c) for m, c in closes.items()], "symbol string, candle_time timestamp, close double")
    alerts = spark.createDataFrame(
        [("AAA", OPEN + dt.timedelta(minutes=m), "X", "WARNING", closes[m]) for m in (0, 29, 200)],
        "symbol string, alert_time timestamp, alert_type string, severity string, price double",
    )
    got = [tuple(r)[5:] for r in reports.alert_outcomes(alerts, candles).orderBy("alert_time").collect()]
    assert got[0] == pytest.approx((0.02, -0.1, 0.1, 0.2))
    assert got[1][:3] == (None, None, None) and got[1][3] == pytest.approx(120 / 110 - 1)
    assert got[2] == (None, None, None, None)


def test_dividend_yield_counts_the_year_up_to_the_day(spark):
    day = dt.date(2026, 6, 1)
    fact = spark.createDataFrame([(1, dt.date(2026, 5, 29), 20.0), (1, dt.date(2026, 6, 2), 99.0), (2, dt.date(2026, 5, 1), 10.0)],
                                 "symbol_key int, trading_date date, close_price double")
    dim = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "symbol_key int, symbol string")
    events = spark.createDataFrame(
        [("AAA", "DIV", dt.date(2025, 6, 1), 700.0), ("AAA", "DIV", dt.date(2025, 6, 2), 500.0), ("AAA", "DIV", day, 1500.0),
         ("AAA", "DIV", day, None), ("AAA", "ISS", day, 900.0), ("AAA", "DIV", dt.date(2026, 6, 2), 300.0)],
        "symbol string, event_code string, event_date date, value double",
    )
    a, b = reports.dividend_yield(fact, dim, events, day).orderBy("symbol").collect()
    assert tuple(a) == ("AAA", dt.date(2026, 5, 29), 20.0, 2, 2000.0, pytest.approx(0.1))
    assert tuple(b) == ("BBB", dt.date(2026, 5, 1), 10.0, 0, 0.0, 0.0)


def test_rsi_forgets_what_left_the_buffer(spark):
    day = dt.datetime(2026, 11, 1, 17, 0, tzinfo=UTC)  # local midnight
    closes = [50.0 - k for k in range(20)] + [30.0] * 500
    rows = [("AAA", day + dt.timedelta(minutes=k), c, c, c, c, 1) for k, c in enumerate(closes)]
    rsi = [r["rsi14"] for r in intraday.session_indicators(spark.createDataFrame(rows, CANDLES)).orderBy("candle_time").collect()]
    assert rsi[13] is None and rsi[14] == rsi[499] == 0.0
    assert rsi[518] < 100 and rsi[519] == 100.0


def test_price_history_of_a_range_keeps_the_values(spark, data_dir):
    folder, cut = f"{data_dir}/sf0.001", dt.date(2020, 1, 1)
    everything = serving.price_history(spark, folder)
    name = everything.where("entity_kind = 'stock'").first()["entity"]
    whole = [r for r in everything.where(F.col("entity") == name).collect()]
    early = serving.price_history(spark, folder, name, last=cut - dt.timedelta(days=1)).collect()
    late = serving.price_history(spark, folder, name, first=cut).collect()
    assert early and late and early + late == whole
    assert serving.price_history(spark, folder, "no such name").isEmpty()


def test_foreign_flows_add_up_over_boards(spark):
    # Made-up socket messages for the test; the last one is cut off.
    payloads = [
        '{"T":"f","symbol":"AAA","boardId":"G1","buyVolume":5,"sellVolume":7,"buyTradedAmount":1.5}',
        '{"T":"f","symbol":"AAA","boardId":"G4","buyVolume":1,"sellTradedAmount":4.0}',
        '{"T":"f","symbol":"","buyVolume":9}', '{"T":"t","symbol":"AAA","buyVolume":9}', '{"T":"f","symbol":"AAA"',
    ]
    log = spark.createDataFrame([(k, dt.datetime(2026, 11, 2, 18, 0, tzinfo=UTC), p) for k, p in enumerate(payloads)],
                                "seq long, received_at timestamp, payload string")
    (row,) = feed.foreign_flow_daily(feed.parsed(log)).collect()
    assert tuple(row) == ("AAA", dt.date(2026, 11, 3), 2, 6, 7, 1.5, 4.0, -1, -2.5)


def test_latency_stream_emits_the_batch_rows(spark, scratch):
    def message(second):
        sent = OPEN + dt.timedelta(seconds=second)
        return (sent + dt.timedelta(milliseconds=100 + 7 * (second % 50)), "AAA", "1", 1.0, 1.0, 1.0, 1.0, 1, "b", int(sent.timestamp()), 1)

    for part in range(3):
        rows = [message(k) for k in range(part * 200, part * 200 + 200)]
        spark.createDataFrame(rows, CANDLE_FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(CANDLE_FEED).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    query = (latency.latency_per_minute_stream(stream, "1 minute").writeStream.format("parquet").outputMode("append")
             .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").orderBy("minute").collect()
    want = latency.latency_per_minute(spark.read.parquet(f"{scratch}/feed")).orderBy("minute").collect()
    assert len(want) == 10 and 8 <= len(got) < 10 and got == want[: len(got)]
