import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators import cleaning
from bourse.operators import quality as q
from bourse.operators.calendar import build_dim_date, holiday_calendar
from bourse.operators.dimensions import build_dim_symbol, upsert_dim_symbol
from bourse.operators.facts import OrphanKeyError, daily_market_fact, day_batch_errors
from bourse.sources import tables as tb
from bourse.sources.feeds import BAR_FEED

AS_OF = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def _outcome(spark, rows, schema, check):
    df = spark.createDataFrame(rows, schema)
    (r,) = q.run_suite(df, [check], "t").collect()
    return r


def test_quality_checks(spark):
    assert not _outcome(spark, [(1,), (None,)], "a long", q.not_null(["a"]))["passed"]
    r = _outcome(spark, [("A", 1), ("A", 1), ("B", 1)], "s string, d long", q.unique(["s", "d"]))
    assert r["failing_rows"] == 1
    r = _outcome(spark, [(10.0,), (150.0,), (None,)], "rsi double", q.in_range("rsi", 0, 100))
    assert r["failing_rows"] == 1
    r = _outcome(spark, [(1.0,), (0.0,), (None,)], "p double", q.positive(["p"]))
    assert not r["passed"] and r["failing_rows"] == 0
    r = _outcome(spark, [("LISTED",), ("WAT",), (None,)], "status string", q.in_set("status", ["LISTED", "DELISTED"]))
    assert r["failing_rows"] == 1
    r = _outcome(spark, [(10.0, 1.0), (5.0, 9.0)], "high double, low double", q.relation("high", ">=", "low"))
    assert r["failing_rows"] == 1
    assert not _outcome(spark, [(1.0, 1.0)], "a double, b double", q.relation("a", "~", "b"))["passed"]
    ref = spark.createDataFrame([(1,), (2,), (3,)], "key long")
    assert _outcome(spark, [(1,), (99,)], "key long", q.foreign_key("key", ref, "key"))["failing_rows"] == 1
    assert _outcome(spark, [], "key long", q.foreign_key("key", ref, "key"))["passed"]
    r = _outcome(spark, [(0.05,), (0.09,), (None,)], "pct_change double", q.daily_band("pct_change"))
    assert r["failing_rows"] == 1 and r["severity"] == q.WARNING
    r = _outcome(spark, [(dt.date(2026, 6, 15),), (dt.date(2026, 6, 16),)], "trading_date date",
                 q.matches_date("trading_date", dt.date(2026, 6, 15)))
    assert r["failing_rows"] == 1
    missing = _outcome(spark, [(1,)], "a long", q.not_null(["b"]))
    assert not missing["passed"]


def test_warning_does_not_invalidate(spark):
    df = spark.createDataFrame([(0.09,)], "pct_change double")
    res = q.validate(df, [q.daily_band("pct_change")], "fact")
    assert res.is_valid and res.warnings and not res.errors


def test_missing_required_columns_end_suite(spark):
    df = spark.createDataFrame([(1,)], "a long")
    rows = q.run_suite(df, [q.not_null(["a"])], "s", required=["a", "b"]).collect()
    assert len(rows) == 1 and not rows[0]["passed"]


def _raw_bars(spark, rows):
    return spark.createDataFrame(rows, BAR_FEED)


def test_silver_latest_version_wins(spark):
    rows = [
        ("fpt", "2026-06-14", 10.0, 12.0, 9.0, 11.0, 1000, "feed_a", "b1", "2026-06-14T00:00:00Z", "2026-06-14"),
        ("FPT ", "2026-06-14T00:00:00", 11.0, 13.0, 10.0, 12.0, 1100, "feed_a", "b2", "2026-06-14 00:01:00Z", "2026-06-14"),
        ("FPT", "", 1.0, 1.0, 1.0, 1.0, 1, "feed_a", "b3", "2026-06-15T00:00:00Z", "2026-06-15"),
    ]
    silver = cleaning.silver_bars(_raw_bars(spark, rows), AS_OF).collect()
    assert len(silver) == 1
    assert silver[0]["symbol"] == "FPT" and silver[0]["close_price"] == 12.0
    bronze = cleaning.bronze_bars(_raw_bars(spark, rows), AS_OF).collect()
    assert len(bronze) == 3 and sorted(r["symbol"] for r in bronze)[0] == "FPT"


def test_missing_stamp_counts_as_newest_in_bars(spark):
    rows = [
        ("AAA", "2026-06-14", 1.0, 1.0, 1.0, 1.0, 1, "s", "b1", "2026-06-14T00:00:00Z", "2026-06-14"),
        ("AAA", "2026-06-14", 2.0, 2.0, 2.0, 2.0, 2, "s", "b0", "unknown", "2026-06-14"),
    ]
    (r,) = cleaning.silver_bars(_raw_bars(spark, rows), AS_OF).collect()
    assert r["close_price"] == 2.0


def test_day_batch_errors(spark):
    rows = [
        ("AAA", dt.date(2026, 1, 5), 10.0, 11.0, 9.0, 10.5, 100),
        ("BBB", dt.date(2026, 1, 5), 10.0, 9.0, 9.5, 10.5, 100),
        ("AAA", dt.date(2026, 1, 6), -1.0, 11.0, 9.0, 10.5, None),
        ("AAA", dt.date(2026, 1, 7), 10.0, 11.0, 9.0, 10.5, 100),
    ]
    silver = spark.createDataFrame(rows, "symbol string, trading_date date, open_price double, high_price double, "
                                         "low_price double, close_price double, volume long")
    got = {r["trading_date"].day: (r["row_count"], r["errors"]) for r in day_batch_errors(silver).collect()}
    assert got == {5: (2, ["high_ge_others"]), 6: (1, ["low_le_others", "prices_positive", "volume_non_negative"])}


def test_dim_date(spark):
    hol = spark.createDataFrame([(dt.date(2026, 1, 1), " Tết Dương lịch "), (dt.date(2026, 1, 1), "Tết Dương lịch"),
                                 (dt.date(2026, 1, 2), "Nghỉ bù Tết")], "holiday_date date, holiday_name string")
    rows = {r["full_date"].day: r for r in build_dim_date(spark, hol, dt.date(2026, 1, 1), dt.date(2026, 1, 4)).collect()}
    assert len(rows) == 4
    assert rows[1]["is_day_off"] and rows[1]["event_name"] == "Tết Dương lịch" and rows[1]["event_type"] == "HOLIDAY"
    assert rows[2]["event_type"] == "COMPENSATION"
    assert rows[3]["is_weekend"] and rows[3]["date_key"] == 20260103 and not rows[4]["event_name"]
    with pytest.raises(ValueError):
        build_dim_date(spark, hol, dt.date(2026, 1, 4), dt.date(2026, 1, 1))
    cal = {r["holiday_date"].day: r for r in holiday_calendar(hol).collect()}
    assert cal[1]["names"] == "tết dương lịch" and cal[2]["types"] == "COMPENSATION"


def _listing(spark, rows):
    return spark.createDataFrame(rows, "symbol string, company_name string, sector_name string, company_profile string, "
                                       "listing_date date, exchange_code string, listed_status string")


def test_dim_symbol_keys_and_upsert(spark):
    base = _listing(spark, [(s, None, None, None, None, "HOSE", "LISTED") for s in ["VNM", "FPT", "AB", "A", "ZZZ1"]])
    dim = {r["symbol"]: r["symbol_key"] for r in build_dim_symbol(base, AS_OF).collect()}
    assert dim == {"A": 1, "AB": 2, "FPT": 3, "VNM": 4, "ZZZ1": 5}
    existing = build_dim_symbol(_listing(spark, [("FPT", "old", None, None, None, "HOSE", "LISTED"),
                                                 ("VNM", None, None, None, None, "HOSE", "LISTED")]), AS_OF)
    new = _listing(spark, [("FPT", None, "Tech", None, None, "HOSE", "LISTED"),
                           ("MSN", None, None, None, None, "HOSE", "LISTED")])
    out = {r["symbol"]: r for r in upsert_dim_symbol(existing, new, AS_OF).collect()}
    assert out["FPT"]["symbol_key"] == 1 and out["FPT"]["company_name"] is None and out["FPT"]["sector_name"] == "Tech"
    assert out["MSN"]["symbol_key"] == 3
    assert out["VNM"]["symbol_key"] == 2 and out["VNM"]["listed_status"] == "DELISTED"


def test_orphan_symbol_raises(spark):
    bars = spark.createDataFrame([("ZZZ", dt.date(2026, 1, 5), 1.0, 1.0, 1.0, 1.0, 1)],
                                 "symbol string, trading_date date, open_price double, high_price double, "
                                 "low_price double, close_price double, volume long")
    dim = build_dim_symbol(_listing(spark, [("AAA", None, None, None, None, "HOSE", "LISTED")]), AS_OF)
    cal = build_dim_date(spark, spark.createDataFrame([], "holiday_date date, holiday_name string"),
                         dt.date(2026, 1, 1), dt.date(2026, 1, 31))
    with pytest.raises(OrphanKeyError, match="missing from dim_symbol: ZZZ"):
        daily_market_fact(bars, dim, cal, AS_OF)


def test_replace_where_keeps_other_days_and_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    rows = [("FPT", dt.date(2026, 1, 19), 19.0, 202601), ("FPT", dt.date(2026, 1, 20), 20.0, 202601),
            ("FPT", dt.date(2026, 2, 2), 2.0, 202602)]
    schema = "symbol string, trading_date date, close double, month int"
    tb.write_table(spark.createDataFrame(rows, schema), path, None, "overwrite", ["month"])
    new = spark.createDataFrame([("FPT", dt.date(2026, 1, 20), 999.0, 202601)], schema)
    for _ in range(2):
        tb.replace_where(spark, path, new, "month", [202601], F.col("trading_date") == F.lit(dt.date(2026, 1, 20)))
    got = {r["trading_date"]: r["close"] for r in spark.read.parquet(path).collect()}
    assert got == {dt.date(2026, 1, 19): 19.0, dt.date(2026, 1, 20): 999.0, dt.date(2026, 2, 2): 2.0}


def test_staging_round_trip_and_empty(spark, scratch):
    rows = [("FPT", "2026-06-14", 10.0, 12.0, 9.0, 11.0, 1000, "VCI", "b1", "2026-06-14T00:00:00Z", "2026-06-14"),
            ("FPT", "2026-06-14", 10.0, 12.0, 9.0, 11.0, 1000, "VCI", "b1", "2026-06-14T00:00:00Z", "2026-06-14")]
    df = spark.createDataFrame(rows, BAR_FEED)
    tb.write_staging(df, scratch, "ohlcv")
    back = tb.read_staging(spark, scratch, "ohlcv", BAR_FEED)
    assert sorted(back.collect()) == sorted(df.collect())
    empty = tb.read_staging(spark, f"{scratch}/none", "ohlcv", BAR_FEED)
    assert empty.columns == BAR_FEED.fieldNames() and empty.count() == 0


def test_write_table_rejects_null_required(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("symbol", StringType(), False), StructField("value", LongType(), True)])
    df = spark.createDataFrame([(None, 1)], "symbol string, value long")
    with pytest.raises(tb.SchemaViolation):
        tb.write_table(df, f"{scratch}/t", schema, "overwrite")
    with pytest.raises(ValueError):
        tb.write_table(df, f"{scratch}/t", None, "merge")
