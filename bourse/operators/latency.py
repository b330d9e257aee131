"""Feed latency and activity reports over the raw candle feed.

Latency is ``received_at - candle_time`` in milliseconds over every landed message, repeats
included. Exact percentiles are used where the input is bounded by a time window (a recent
window, or one arrival minute); the whole-feed per-symbol report uses the approximate
percentile sketch, whose memory does not grow with the data.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.numeric import round_half_away
from bourse.functions.timeutil import local_date, local_date_of_instant, millis_between, on_local_day, timestamp_literal

LATENCY_BUCKETS = ["<500ms", "500-1000ms", "1000-1500ms", "1500-2000ms", "2000-3000ms", ">3000ms"]


def with_latency(feed: DataFrame) -> DataFrame:
    """Add ``candle_time``, ``latency_us`` (exact integer microseconds) and ``latency_ms``."""
    ct = F.timestamp_seconds("time")
    us = F.unix_micros("received_at") - F.col("time") * F.lit(1_000_000)
    return (feed.withColumn("candle_time", ct).withColumn("latency_us", us)
            .withColumn("latency_ms", millis_between(F.col("received_at"), ct)))


def _mean_ms() -> F.Column:
    """Mean latency in ms from the exact integer microsecond sum, so that it does not depend on
    the order in which partitions are added up."""
    return F.sum("latency_us") / F.count("latency_us") / F.lit(1000.0)


def _stats(lat: F.Column, qs: list[float]) -> list[F.Column]:
    return [round_half_away(F.percentile(lat, q) / F.lit(1000.0), 1) for q in qs]


def latency_summary(feed: DataFrame, as_of: dt.datetime, window_minutes: int = 10) -> DataFrame:
    """Count, mean, p50, p95, p99, min and max latency over the recent window of the local day."""
    start = as_of - dt.timedelta(minutes=window_minutes)
    since = calendar.timegm(start.utctimetuple()) + (start.microsecond > 0)
    recent = with_latency(feed.where(on_local_day(F.col("time"), local_date_of_instant(as_of)) & (F.col("time") >= since)))
    x = F.col("latency_ms")
    p50, p95, p99 = _stats(F.col("latency_us"), [0.5, 0.95, 0.99])
    return recent.agg(
        F.count("*").alias("n"),
        round_half_away(_mean_ms(), 1).alias("mean_ms"),
        p50.alias("p50_ms"),
        p95.alias("p95_ms"),
        p99.alias("p99_ms"),
        round_half_away(F.min(x), 1).alias("min_ms"),
        round_half_away(F.max(x), 1).alias("max_ms"),
    )


def latency_quantiles_approx(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol over the whole feed: exact count and max, approximate p50, p95 and p99.

    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the group, well inside 1%.
    """
    lat = with_latency(feed).where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("symbol").agg(
        F.count("*").alias("n"), q.alias("_q"), F.max("latency_ms").alias("max_ms")
    ).select(
        "symbol", "n",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
        "max_ms",
    )


def _minute_stats() -> list[F.Column]:
    return [
        F.count("*").alias("n"),
        round_half_away(_mean_ms(), 1).alias("mean_ms"),
        round_half_away(F.percentile("latency_us", 0.95) / F.lit(1000.0), 1).alias("p95_ms"),
    ]


def latency_per_minute(feed: DataFrame) -> DataFrame:
    """Per arrival minute: message count, mean and exact p95 latency, 1 decimal."""
    return with_latency(feed).groupBy(F.date_trunc("minute", "received_at").alias("minute")).agg(*_minute_stats())


def latency_per_minute_stream(feed: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """The same report over a stream: a minute is emitted once, when no message may still arrive for it.

    ``delay`` is how far ``received_at`` may run out of order between files.
    """
    timely = with_latency(feed).withWatermark("received_at", delay)
    return timely.groupBy(F.window("received_at", "1 minute").alias("w")).agg(*_minute_stats()).select("w.start", "n", "mean_ms", "p95_ms").withColumnRenamed("start", "minute")


def latency_bucket(x: F.Column) -> F.Column:
    """Bucket label with exclusive upper edges; 3000 ms and above is the last bucket."""
    return (
        F.when(x < 500, LATENCY_BUCKETS[0])
        .when(x < 1000, LATENCY_BUCKETS[1])
        .when(x < 1500, LATENCY_BUCKETS[2])
        .when(x < 2000, LATENCY_BUCKETS[3])
        .when(x < 3000, LATENCY_BUCKETS[4])
        .otherwise(LATENCY_BUCKETS[5])
    )


def latency_histogram(feed: DataFrame) -> DataFrame:
    """Messages per latency bucket; all six buckets present, empty ones with 0."""
    spark = feed.sparkSession
    counts = with_latency(feed).groupBy(latency_bucket(F.col("latency_ms")).alias("bucket")).agg(
        F.count("*").alias("n")
    )
    buckets = spark.createDataFrame([(b, i) for i, b in enumerate(LATENCY_BUCKETS)], "bucket string, _ord int")
    return (
        F.broadcast(buckets).join(counts, "bucket", "left")
        .select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def stream_activity(feed: DataFrame, alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Messages per second over the last minute, and today's candle and alert counts."""
    now = timestamp_literal(as_of)
    minute_ago = timestamp_literal(as_of - dt.timedelta(seconds=60))
    day = F.lit(local_date_of_instant(as_of))
    ct = F.timestamp_seconds("time")
    feed_counts = feed.agg(
        F.count_if((F.col("received_at") > minute_ago) & (F.col("received_at") <= now)).alias("_recent"),
        F.count_if((local_date(ct) == day) & (ct <= now)).alias("candles_today"),
    )
    alerts_today = alerts.select(F.count_if(local_date(F.col("alert_time")) == day)).scalar()
    return feed_counts.withColumn("alerts_today", alerts_today).select(
        round_half_away(F.col("_recent") / 60.0, 1).alias("msgs_per_sec"),
        F.col("candles_today").cast("long"),
        F.col("alerts_today").cast("long"),
    )


def feed_status(feed: DataFrame, as_of: dt.datetime, live_s: float = 120, slow_s: float = 300) -> DataFrame:
    """Newest message at or before ``as_of``, its latency and age: live, slow or lost."""
    now = timestamp_literal(as_of)
    seen = feed.where(F.col("received_at") <= now)
    newest = seen.agg(
        F.max_by(
            F.struct("symbol", "received_at", "time"),
            F.struct("received_at", "last_updated", "symbol"),
        ).alias("m")
    )
    age = millis_between(now, F.col("m.received_at")) / 1000.0
    return newest.select(
        F.col("m.symbol").alias("symbol"),
        F.col("m.received_at").alias("received_at"),
        millis_between(F.col("m.received_at"), F.timestamp_seconds(F.col("m.time"))).alias("latency_ms"),
        age.alias("age_s"),
        F.when(age < live_s, "live").when(age < slow_s, "slow").otherwise("lost").alias("status"),
    )
