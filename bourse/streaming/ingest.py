"""Candle message stream into the append-only candle log.

Invalid messages (no symbol, a missing or non-positive price, a negative volume) are dropped;
accepted and dropped messages are counted with ``observe`` on every micro-batch. The file sink
commits each micro-batch exactly once through its own log, so a restart from the checkpoint
neither loses nor repeats rows.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from bourse.functions.timeutil import local_date
from bourse.operators.intraday import candle_log, valid_candle
from bourse.sources.feeds import CANDLE_FEED
from bourse.streaming.sources import parquet_stream


@dataclass
class IngestCounts:
    received: int = 0
    accepted: int = 0
    dropped: int = 0


def start_candle_ingest(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from the candle files at ``source`` into the log at ``log_path``."""
    raw = parquet_stream(spark, source, CANDLE_FEED, max_files_per_trigger)
    valid = valid_candle()
    observed = raw.observe(
        "candle_ingest",
        F.count(F.lit(1)).alias("received"),
        F.count_if(valid).alias("accepted"),
        F.count_if(~valid).alias("dropped"),
    )
    log = candle_log(observed).withColumn("session_date", local_date(F.col("candle_time")))
    writer = (
        log.writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("session_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class IngestCounter(StreamingQueryListener):
    """Observed counts of every micro-batch of the queries that start while it is registered.

    A query itself remembers only its latest progress reports, so longer runs have to be counted as they go.
    """

    def __init__(self, metric: str = "candle_ingest"):
        self.metric = metric
        self.batches: dict[str, dict[int, IngestCounts]] = {}
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        m = event.progress.observedMetrics.get(self.metric)
        if m is not None:
            run = self.batches.setdefault(str(event.progress.runId), {})
            run[event.progress.batchId] = IngestCounts(int(m["received"]), int(m["accepted"]), int(m["dropped"]))

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def per_batch(self, query: StreamingQuery, timeout: float = 60) -> dict[int, IngestCounts]:
        """Counts by batch id of a query that has stopped, once its last report has arrived."""
        run = str(query.runId)
        with self._change:
            if not self._change.wait_for(lambda: run in self._ended, timeout):
                raise TimeoutError("the stopped query has not reported its end")
        return self.batches.get(run, {})
