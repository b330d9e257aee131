"""Feed latency per arrival minute as a stream, with a closing mark for the last minutes of a feed that has ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.latency import latency_per_minute_stream
from bourse.sources.feeds import CANDLE_FEED
from bourse.streaming.sources import land_mark, parquet_stream

#: How far arrival stamps may run out of order between files.
LATENESS = dt.timedelta(minutes=10)


def close_minutes(spark: SparkSession, marks: str, newest: dt.datetime | None = None) -> None:
    """Land a closing mark, so that every minute up to that of ``newest`` becomes final; without it only the folder is created."""
    land_mark(spark, marks, CANDLE_FEED, None if newest is None else newest + LATENESS + dt.timedelta(minutes=2))


def start_latency(spark: SparkSession, source: str, marks: str, path: str, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the messages at ``source`` into the table of minutes at ``path``. The mark's own minute never becomes final."""
    feed = parquet_stream(spark, source, CANDLE_FEED, max_files_per_trigger).unionByName(parquet_stream(spark, marks, CANDLE_FEED))
    rows = latency_per_minute_stream(feed, f"{int(LATENESS.total_seconds())} seconds")
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
