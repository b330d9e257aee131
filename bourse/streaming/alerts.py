"""Alert stream over versioned indicator rows, with the per-symbol cooldown kept in state.

The rule is a native column expression evaluated on every indicator row as it streams in.
State per symbol holds the latest version of each candle's candidate (an alert or none) for
the sessions still open, plus the last alert emitted before them. On each update the cooldown
is replayed over the candidates in time order and the whole emitted set of each open session is
written again under a higher ``alert_version``, with one marker row per session so that a
session whose alerts all disappeared is also visible. Readers take, per symbol and session,
the rows of the highest version: the same alerts as one batch run. Notifications come from
``bourse.streaming.raised``, which also keeps alerts that are withdrawn later.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from bourse.operators.alerts import ALERT_COLUMNS, combined_rule, cooldown_keep
from bourse.settings import COOLDOWN_SECONDS, LOCAL_OFFSET_SECONDS
from bourse.sources.schemas import RT_INDICATORS
from bourse.streaming.sources import parquet_stream

_FIELDS = ["alert_type", "severity", "price", "indicator_value", "threshold", "deviation_pct", "message"]

STATE_SCHEMA = StructType([
    StructField("t", ArrayType(LongType())),
    StructField("version", ArrayType(LongType())),
    StructField("fired", ArrayType(BooleanType())),
    StructField("alert_type", ArrayType(StringType())),
    StructField("severity", ArrayType(StringType())),
    StructField("price", ArrayType(DoubleType())),
    StructField("indicator_value", ArrayType(DoubleType())),
    StructField("threshold", ArrayType(DoubleType())),
    StructField("deviation_pct", ArrayType(DoubleType())),
    StructField("message", ArrayType(StringType())),
    StructField("seed", LongType()),
    StructField("alert_version", LongType()),
])

EMIT_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("session_date", DateType()),
    StructField("t", LongType()),
    StructField("alert_type", StringType()),
    StructField("severity", StringType()),
    StructField("price", DoubleType()),
    StructField("indicator_value", DoubleType()),
    StructField("threshold", DoubleType()),
    StructField("deviation_pct", DoubleType()),
    StructField("message", StringType()),
    StructField("alert_version", LongType()),
    StructField("is_marker", BooleanType()),
])

_DAY_US = 86_400_000_000


def _local_day(t_us: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=(t_us // 1_000_000 + LOCAL_OFFSET_SECONDS) // 86400)


def update_symbol(key, batches, state, cooldown: int = COOLDOWN_SECONDS):
    """Merge candidate versions, replay the cooldown and emit each open session's alert set."""
    (symbol,) = key
    if state.hasTimedOut:
        state.remove()
        return
    if state.exists:
        s = state.get
        cur = {int(t): [int(vv)] + [s[i + 2][j] for i in range(8)] for j, (t, vv) in enumerate(zip(s[0], s[1]))}
        seed, alert_version = s[10], s[11]
    else:
        cur, seed, alert_version = {}, None, 0
    changed = False
    # A session a day behind the watermark is closed: it leaves the state whole, so its last alert set stays as it is.
    open_from = _local_day(state.getCurrentWatermarkMs() * 1000 - _DAY_US)
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            t, ver = int(row.t), int(row.version)
            old = cur.get(t)
            if old is None and _local_day(t) < open_from:
                continue
            if old is None or ver > old[0]:
                cur[t] = [ver, bool(row.fired)] + [getattr(row, f) for f in _FIELDS]
                changed = True
    if not changed:
        return
    times = sorted(cur)
    candidates = [t for t in times if cur[t][1]]
    keep = cooldown_keep(([seed] if seed is not None else []) + candidates, cooldown * 1_000_000)
    if seed is not None:
        keep = keep[1:]
    emitted = [t for t, k in zip(candidates, keep) if k]
    alert_version += 1
    sessions = sorted({_local_day(t) for t in times})
    rows = [
        {"symbol": symbol, "session_date": _local_day(t), "t": t,
         **{f: cur[t][2 + i] for i, f in enumerate(_FIELDS)},
         "alert_version": alert_version, "is_marker": False}
        for t in emitted
    ]
    rows += [{"symbol": symbol, "session_date": d, "t": None, **{f: None for f in _FIELDS},
              "alert_version": alert_version, "is_marker": True} for d in sessions]
    # The last alert of a closed session seeds the next one's cooldown.
    old_emitted = [t for t in emitted if _local_day(t) < open_from]
    if old_emitted:
        seed = max(old_emitted + ([seed] if seed is not None else []))
    kept_times = [t for t in times if _local_day(t) >= open_from]
    state.update((
        kept_times,
        [cur[t][0] for t in kept_times],
        [cur[t][1] for t in kept_times],
        *[[cur[t][2 + i] for t in kept_times] for i in range(len(_FIELDS))],
        seed,
        alert_version,
    ))
    last = max(times) // 1000
    state.setTimeoutTimestamp(max(last + 2 * 86_400_000, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(rows, columns=EMIT_SCHEMA.fieldNames())


def alert_stream(indicator_rows: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Versioned alert rows from a stream of versioned indicator rows (combined rule)."""
    a = combined_rule()
    prepared = indicator_rows.withWatermark("candle_time", lateness).select(
        "symbol", "candle_time", F.unix_micros("candle_time").alias("t"), "version",
        a.isNotNull().alias("fired"),
        *[a[f].alias(f) if f not in ("price",) else F.col("close").alias("price") for f in _FIELDS],
    )
    return prepared.groupBy("symbol").applyInPandasWithState(
        update_symbol, EMIT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def final_alerts(versioned: DataFrame) -> DataFrame:
    """Alerts of the highest version of each symbol's session: the settled alert table."""
    top = versioned.groupBy("symbol", "session_date").agg(F.max("alert_version").alias("alert_version"))
    rows = versioned.join(top, ["symbol", "session_date", "alert_version"]).where(~F.col("is_marker"))
    return rows.select(
        F.timestamp_micros("t").alias("alert_time"), "symbol", F.lit("COMBINED").alias("rule_name"),
        "alert_type", "severity", "price", "indicator_value", "threshold", "deviation_pct", "message",
    ).select(*ALERT_COLUMNS)


def start_alert_stream(spark: SparkSession, indicators_path: str, alerts_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Stream the indicator table into the versioned alert table.

    Each micro-batch is written under its own batch folder with overwrite, so a replayed batch
    after a restart replaces its earlier attempt instead of duplicating it.
    """
    ind_schema = StructType([f for f in RT_INDICATORS.fields])
    rows = alert_stream(parquet_stream(spark, indicators_path, ind_schema))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
