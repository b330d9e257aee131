"""Writes that are repeated, emptied or cut short must leave the tables that a single clean run leaves."""

import datetime as dt
import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bourse.operators.facts import OrphanKeyError, check_orphans
from bourse.plans import intraday, loads, serving
from bourse.sources import schemas
from bourse.sources import tables as tb
from bourse.streaming.alerts import update_symbol


def _months(spark, path):
    return sorted(tuple(r) for r in spark.read.schema("v int, month int").parquet(path).select("month", "v").collect())


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/t"
    tb.write_table(spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "v int, month int"), path, None, "overwrite", ["month"])
    return path


def test_full_overwrite_drops_absent_months(spark, table):
    tb.write_table(spark.createDataFrame([(9, 2)], "v int, month int"), table, None, "overwrite", ["month"])
    assert _months(spark, table) == [(2, 9)]


def test_emptied_partition_goes(spark, table):
    none = spark.createDataFrame([], "v int, month int")
    tb.replace_where(spark, table, none, "month", [2], F.col("v") == 3)
    assert _months(spark, table) == [(1, 1), (1, 2)]
    tb.replace_where(spark, table, none, "month", [1], F.col("v") == 1)
    assert _months(spark, table) == [(1, 2)]


def test_fully_expired_table_is_empty(spark, table):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    tb.rewrite_table(spark, table, F.lit(False), ["month"])
    assert _months(spark, table) == []
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_landing_a_batch_again_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("A", "2026-01-05", "b1"), ("B", "2026-01-05", "b2")], "symbol string, processing_date string, batch_id string")
    for _ in range(3):
        tb.write_staging(rows, scratch, "ohlcv")
    assert tb.read_staging(spark, scratch, "ohlcv", rows.schema).count() == 2


def test_loading_a_day_again_changes_nothing(spark, data_dir, scratch):
    feed, as_of, day = os.path.join(data_dir, "sf0.001"), dt.datetime(2026, 11, 28, tzinfo=dt.timezone.utc), dt.date(2026, 11, 26)
    seen = []
    for _ in range(2):
        fact, report = loads.load_daily_bars(spark, feed, scratch, as_of, day)
        seen.append([fact.count(), *(spark.read.parquet(report.paths[k]).count() for k in ("bronze", "silver", "gold"))])
    assert seen[0] == seen[1] and seen[0][0] > 0
    whole, _ = loads.load_daily_bars(spark, feed, f"{scratch}/other", as_of)
    assert sorted(fact.collect()) == sorted(whole.where(F.col("trading_date") == F.lit(day)).collect())
    loads.load_daily_bars(spark, feed, f"{scratch}/other", as_of, kind="index")
    stored = serving.price_history(spark, feed, first=day, last=day, lake=f"{scratch}/other")
    assert stored.where("entity_kind = 'stock'").count() == fact.count()


def test_every_missing_symbol_is_named(spark):
    rows = spark.createDataFrame([(f"S{k:02}", dt.date(2026, 1, 5)) for k in range(25)], "symbol string, trading_date date")
    symbols = spark.createDataFrame([("S00",)], "symbol string")
    days = spark.createDataFrame([(dt.date(2026, 1, 5),)], "full_date date")
    with pytest.raises(OrphanKeyError) as error:
        check_orphans(rows, symbols, days)
    assert all(f"S{k:02}" in str(error.value) for k in range(1, 25))


def test_backfill_without_reset_returns_current_rows(spark, data_dir, scratch):
    ctx = intraday.FeedContext(spark, os.path.join(data_dir, "sf0.001"))
    args = spark, ctx.candle_log, f"{scratch}/indicators", ctx.latest_local_day
    first = intraday.backfill_session(*args, True, ctx.newest_arrival).count()
    again = intraday.backfill_session(*args, False, ctx.newest_arrival)
    assert first > 0 and again.count() == first and again.select("version").distinct().collect()[0][0] == 1


class _State(SimpleNamespace):
    """Stands in for the state that Spark keeps per symbol."""

    exists, hasTimedOut, get, watermark = False, False, None, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, _):
        pass


def _candidates(times, severity="WARNING", version=1):
    return pd.DataFrame({
        "t": times, "version": version, "fired": True, "alert_type": "X", "severity": severity, "price": 1.0,
        "indicator_value": 1.0, "threshold": 1.0, "deviation_pct": 1.0, "message": "m",
    })


def test_closed_sessions_keep_their_alerts():
    state, final = _State(), {}
    for day in range(5):
        for hour in (2, 3, 4):
            now = (day * 24 + hour) * 3600
            for out in update_symbol(("S",), iter([_candidates([(now + 600 * k) * 1_000_000 for k in range(3)])]), state, cooldown=300):
                for session, rows in out.groupby("session_date"):
                    final[session] = int((~rows["is_marker"].astype(bool)).sum())
            state.watermark = (now - 3600) * 1000
    assert list(final.values()) == [9] * 5


def _failing_replacement(monkeypatch, path):
    """Makes the write that replaces ``path`` fail after it has begun."""
    write = tb.write_table

    def failing(df, target, *args, **more):
        if target == path:
            write(df.limit(0), target, *args, **more)
            raise OSError("disk full")
        write(df, target, *args, **more)

    monkeypatch.setattr(tb, "write_table", failing)


@pytest.mark.parametrize("months", [[], ["month"]])
def test_interrupted_overwrite_leaves_a_complete_copy(spark, scratch, monkeypatch, months):
    path = f"{scratch}/t"
    tb.write_table(spark.createDataFrame([(1, 1), (2, 2)], "v int, month int"), path, None, "overwrite", months)
    _failing_replacement(monkeypatch, path)
    with pytest.raises(tb.InterruptedOverwrite) as error:
        tb.overwrite_via_scratch(spark, spark.read.parquet(path).withColumn("v", F.col("v") + 10), path, None, months)
    assert error.value.copy in str(error.value) and _months(spark, error.value.copy) == [(1, 11), (2, 12)]


def test_failed_computation_leaves_the_table(spark, table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        tb.overwrite_via_scratch(spark, spark.read.parquet(table).withColumn("v", F.expr("int(v / (v - 2))")), table, None, ["month"])
    assert _months(spark, table) == [(1, 1), (1, 2), (2, 3)]


def test_quarantined_day_replaces_its_own_records(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2026, 1, 5), 1), (dt.date(2026, 1, 6), 2)], "trading_date date, v int")
    records = rows.select("trading_date", F.array(F.lit("b")).alias("batch_ids"), F.array(F.lit("bad")).alias("errors"), F.lit(1).alias("row_count"))
    for day in (None, dt.date(2026, 1, 5), dt.date(2026, 1, 5)):
        cut = F.lit(True) if day is None else F.col("trading_date") == F.lit(day)
        base = tb.quarantine(rows.where(cut), records.where(cut), scratch, "ohlcv", "trading_date")
    assert spark.read.schema(schemas.QUARANTINE_RECORD).json(f"{base}/records").count() == 2


def test_archived_day_can_become_empty(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    for day in ("2026-01-05", "2026-01-06"):
        assert tb.write_archive(rows, scratch, "t", day, ["v"]) == 2
    assert tb.write_archive(rows.limit(0), scratch, "t", "2026-01-05", ["v"]) == 0
    assert {str(r.date) for r in spark.read.parquet(f"{scratch}/archive/t").collect()} == {"2026-01-06"}


def test_date_range_reads_only_its_months(spark, scratch, capsys):
    days = [dt.date(2026, m, d) for m in (1, 2, 3) for d in (1, 20)]
    rows = spark.createDataFrame([(d, d.year * 100 + d.month) for d in days], "trading_date date, month int")
    tb.write_table(rows, f"{scratch}/t", None, "overwrite", ["month"])
    found = tb.scan_days(spark, f"{scratch}/t", dt.date(2026, 1, 15), dt.date(2026, 2, 10))
    assert [r[0] for r in found.orderBy("trading_date").collect()] == days[1:3]
    found.explain("formatted")
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out
