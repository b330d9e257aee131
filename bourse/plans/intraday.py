"""Intraday reports and jobs over the candle feed, computed in batch.

The default day is the local date of the newest candle, and the default "now" is the arrival
of the newest message, so the reports describe the latest session in the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.timeutil import local_date, local_date_of_instant, timestamp_literal
from bourse.operators import alerts as al
from bourse.operators import intraday as it
from bourse.operators import latency as lt
from bourse.operators import reports as rp
from bourse.plans.context import FeedContext
from bourse.settings import RETENTION_DAYS
from bourse.sources import schemas
from bourse.sources import tables as tb
from bourse.workspace import new_run_dir

ALERT_FIELDS = ["alert_time", "symbol", "rule_name", "alert_type", "severity", "price", "indicator_value",
                "threshold", "deviation_pct"]


def latest_candle_version(spark: SparkSession, root: str) -> DataFrame:
    return FeedContext(spark, root).latest_candles.drop("last_updated")


def session_vwap(spark: SparkSession, root: str) -> DataFrame:
    return it.session_vwap(FeedContext(spark, root).latest_candles)


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return it.volume_ratios(FeedContext(spark, root).latest_candles)


def intraday_overlays(spark: SparkSession, root: str) -> DataFrame:
    return it.intraday_overlays(FeedContext(spark, root).latest_candles)


def alert_combined_rule(spark: SparkSession, root: str) -> DataFrame:
    return FeedContext(spark, root).combined_candidates


def alert_vwap_band(spark: SparkSession, root: str) -> DataFrame:
    return al.evaluate_rules(FeedContext(spark, root).indicators, [al.vwap_rule()]).select(*ALERT_FIELDS)


def alert_rsi_levels(spark: SparkSession, root: str) -> DataFrame:
    return al.evaluate_rules(FeedContext(spark, root).indicators, [al.rsi_rule()]).select(*ALERT_FIELDS)


def alert_volume_spike(spark: SparkSession, root: str) -> DataFrame:
    return al.evaluate_rules(FeedContext(spark, root).indicators, [al.volume_spike_rule()]).select(*ALERT_FIELDS)


def alert_cooldown(spark: SparkSession, root: str) -> DataFrame:
    """All four rules, each with its own five-minute cooldown per symbol."""
    ctx = FeedContext(spark, root)
    rules = [al.combined_rule(), al.vwap_rule(), al.rsi_rule(), al.volume_spike_rule()]
    candidates = al.evaluate_rules(ctx.indicators, rules)
    return al.apply_cooldown(candidates, ["symbol", "rule_name"]).select(*ALERT_FIELDS)


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Critical alerts' payloads, appended to an outbox table and read back."""
    path = f"{new_run_dir(spark, 'alert_outbox')}/alert_outbox"
    al.outbox_payloads(FeedContext(spark, root).stream_alerts).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _candle_log_table(spark: SparkSession, ctx: FeedContext, path: str) -> None:
    log = ctx.candle_log.withColumn("session_date", local_date(F.col("candle_time")))
    tb.write_table(log, path, None, "overwrite", ["session_date"])


def candle_retention(spark: SparkSession, root: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Candle log after expiring rows older than ``days`` local days before the newest arrival."""
    ctx = FeedContext(spark, root)
    as_of = ctx.newest_arrival
    path = f"{new_run_dir(spark, 'candle_retention')}/rt_candles"
    _candle_log_table(spark, ctx, path)
    today = F.lit(local_date_of_instant(as_of))
    schema = spark.read.parquet(path).schema
    tb.rewrite_table(spark, path, F.date_add(F.col("session_date"), days) > today, ["session_date"])
    return spark.read.schema(schema).parquet(path).select(*it.CANDLE_LOG_COLUMNS)


def _indicator_rows(indicators: DataFrame, version: int, recomputed: bool, created: dt.datetime) -> DataFrame:
    return indicators.select(
        *it.INDICATOR_COLUMNS,
        F.lit(version).cast("long").alias("version"),
        F.lit(recomputed).alias("is_recomputed"),
        timestamp_literal(created).alias("created_at"),
        local_date(F.col("candle_time")).alias("session_date"),
    )


def backfill_session(spark: SparkSession, log: DataFrame, path: str, day: dt.date, reset: bool,
                     created: dt.datetime) -> DataFrame:
    """Recompute local day ``day``'s indicators from the stored candles.

    With ``reset``, that day's partition of the indicator table at ``path`` is replaced and other
    days are left untouched; otherwise the rows are appended as a version above all that the day has.
    Returns the day's current rows.
    """
    todays = log.where(local_date(F.col("candle_time")) == F.lit(day))
    version = 0
    if not reset and tb.is_table(spark, path):
        stored = spark.read.parquet(path).where(F.col("session_date") == F.lit(day))
        version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    rows = _indicator_rows(it.session_indicators(it.latest_candles(todays)), version, True, created)
    if reset:
        tb.replace_where(spark, path, rows, "session_date", [day], F.lit(True), schemas.RT_INDICATORS)
    else:
        tb.write_table(rows, path, schemas.RT_INDICATORS, "append", ["session_date"])
    return spark.read.parquet(path).where((F.col("session_date") == F.lit(day)) & (F.col("version") == version))


def session_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the newest session's indicator rows in place, other days untouched."""
    ctx = FeedContext(spark, root)
    path = f"{new_run_dir(spark, 'session_backfill')}/rt_indicators"
    created = ctx.newest_arrival
    tb.write_table(_indicator_rows(ctx.indicators, 0, False, created), path, schemas.RT_INDICATORS, "overwrite",
                   ["session_date"])
    out = backfill_session(spark, ctx.candle_log, path, ctx.latest_local_day, True, created)
    return out.select(*it.INDICATOR_COLUMNS)


def daily_archive_job(spark: SparkSession, ctx: FeedContext, run: str, day: dt.date,
                      alerts: DataFrame | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Archive local day ``day``'s raw candles, indicators and alerts; returns the candles and the manifest.

    The manifest, one row count per table, is stored beside the archive under ``manifest/date=D``.
    """
    candles = ctx.day_candles(day).select(
        "symbol", F.timestamp_seconds("time").alias("candle_time"), "open", "high", "low", "close", "volume"
    )
    manifest = {"candles": tb.write_archive(candles, run, "candles", day, ["symbol", "candle_time"])}
    manifest["indicators"] = tb.write_archive(ctx.day_indicators(day), run, "indicators", day, ["symbol", "candle_time"])
    al_rows = ctx.day_alerts(day) if alerts is None else alerts.where(local_date(F.col("alert_time")) == F.lit(day))
    manifest["alerts"] = tb.write_archive(al_rows, run, "alerts", day, ["symbol", "alert_time"])
    counts = spark.createDataFrame(list(manifest.items()), "table_name string, row_count long")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{run}/archive/manifest/date={day}")
    path = f"{run}/archive/candles"
    if manifest["candles"]:
        out = spark.read.parquet(path).where(F.col("date") == str(day)).drop("date")
    else:
        out = candles.limit(0)
    return out, manifest


def daily_archive(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    out, _ = daily_archive_job(spark, ctx, new_run_dir(spark, "daily_archive"), ctx.latest_local_day)
    return out


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return lt.latency_summary(ctx.candle_feed, ctx.newest_arrival)


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How the price moved after each alert of the candle stream."""
    ctx = FeedContext(spark, root)
    return rp.alert_outcomes(ctx.stream_alerts, ctx.indicators)


def intraday_rsi_buffer(spark: SparkSession, root: str) -> DataFrame:
    """Intraday RSI of sessions that outlast the buffer of closes, seeded afresh from the buffer at each candle."""
    log = it.candle_log(FeedContext(spark, root).feed("long_session_feed"))
    return it.session_indicators(it.latest_candles(log)).select("symbol", "candle_time", "close", "rsi14")


def candle_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles rolled up to the longer chart resolutions."""
    return it.candle_rollup(FeedContext(spark, root).latest_candles)


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return lt.latency_quantiles_approx(FeedContext(spark, root).candle_feed)


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lt.latency_histogram(FeedContext(spark, root).candle_feed)


def stream_activity(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    now = ctx.newest_arrival
    return lt.stream_activity(ctx.candle_feed, ctx.day_alerts(local_date_of_instant(now)), now)


def feed_status(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return lt.feed_status(ctx.candle_feed, ctx.newest_arrival)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return rp.latest_prices(FeedContext(spark, root).latest_candles)


def previous_close(spark: SparkSession, root: str) -> DataFrame:
    """Previous trading-day close for every (symbol, local day) with candles."""
    ctx = FeedContext(spark, root)
    probes = ctx.latest_candles.select("symbol", local_date(F.col("candle_time")).alias("day")).distinct()
    return rp.previous_close(probes, ctx.market_prices, ctx.dim_symbol, ctx.dim_date)


def _day_summary(ctx: FeedContext, day: dt.date) -> DataFrame:
    todays = ctx.day_indicators(day)
    probes = todays.select("symbol").distinct().withColumn("day", F.lit(day))
    prev = rp.previous_close(probes, ctx.market_prices, ctx.dim_symbol, ctx.dim_date)
    return rp.intraday_summary(todays, prev)


def intraday_summary(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return _day_summary(ctx, ctx.latest_local_day)


def vwap_signal(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.vwap_signal(ctx.day_indicators(ctx.latest_local_day), ctx.latest_local_day)


def recent_candles(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return rp.recent_candles(ctx.day_indicators(ctx.latest_local_day), ctx.latest_local_day)


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return rp.recent_alerts(FeedContext(spark, root).stream_alerts)


def realtime_view(spark: SparkSession, root: str) -> DataFrame:
    """Realtime page in one table: per symbol of the newest session, its summary, VWAP signal,
    and the count and latest type of its alerts that day."""
    ctx = FeedContext(spark, root)
    day = ctx.latest_local_day
    summary = _day_summary(ctx, day)
    signal = rp.vwap_signal(ctx.day_indicators(day), day).select("symbol", "signal")
    todays_alerts = ctx.day_alerts(day).groupBy("symbol").agg(
        F.count("*").alias("alerts_today"), F.max_by("alert_type", "alert_time").alias("last_alert_type")
    )
    return summary.join(signal, "symbol", "left").join(todays_alerts, "symbol", "left").select(
        *summary.columns, "signal", F.coalesce("alerts_today", F.lit(0)).cast("long").alias("alerts_today"),
        "last_alert_type",
    )
