"""Defaults shared by the jobs. Every one of them is also a function argument."""

from __future__ import annotations

import datetime as dt

# Local market time is a fixed UTC+7 offset (no daylight saving).
LOCAL_OFFSET_SECONDS = 7 * 3600

# Continuous trading window, local clock, both ends inclusive: 09:00:00 to 14:45:00.
SESSION_START_SECONDS = 9 * 3600
SESSION_END_SECONDS = 14 * 3600 + 45 * 60

# Default "now" of the batch jobs; later than every landed stamp so that a missing
# ingest stamp sorts as the newest version.
DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)

# Default calendar range of the date dimension.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)

# Indicator periods.
SMA_PERIOD = 20
EMA_PERIOD = 20
MACD_FAST = 12
MACD_SLOW = 26
RSI_PERIOD = 14
AVG_VOLUME_PERIOD = 20

# Intraday alerting defaults.
BAND_K = 2.0
BAND_PCT = 1.5
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
RSI_CRITICAL_HIGH = 85.0
RSI_CRITICAL_LOW = 15.0
VOLUME_LOOKBACK = 20
VOLUME_SPIKE_RATIO = 3.0
VOLUME_SPIKE_CRITICAL = 5.0
COOLDOWN_SECONDS = 300
RSI_BUFFER = 500

# Realtime tables expire after this many days.
RETENTION_DAYS = 90

# Benchmark index of the market page.
BENCHMARK_INDEX = "MKT_ALL"
