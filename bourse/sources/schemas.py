"""Declared schemas of the lake tables. ``nullable=False`` marks a required field."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, DT, TS, L, I, B = StringType(), DoubleType(), DateType(), TimestampType(), LongType(), IntegerType(), BooleanType()


def _schema(spec: str, types: dict) -> StructType:
    """Build a schema from ``"name:type[!], ..."``; ``!`` marks a required field."""
    out = []
    for part in spec.split(","):
        name, typ = part.strip().split(":")
        required = typ.endswith("!")
        out.append(StructField(name, types[typ.rstrip("!")], not required))
    return StructType(out)


_T = {"s": S, "d": D, "dt": DT, "ts": TS, "l": L, "i": I, "b": B}

LINEAGE = "source:s!, batch_id:s!, ingested_at:ts!"
PRICES = "open_price:d!, high_price:d!, low_price:d!, close_price:d!, volume:l!"

BRONZE_BARS = _schema(
    f"symbol:s!, time:dt, open:d, high:d, low:d, close:d, volume:l, {LINEAGE}, processing_date:dt", _T
)
SILVER_BARS = _schema(
    f"symbol:s!, trading_date:dt!, {PRICES}, {LINEAGE}, updated_at:ts!", _T
)
SILVER_INDEX = _schema(
    f"index_code:s!, trading_date:dt!, {PRICES}, {LINEAGE}, updated_at:ts!", _T
)
BRONZE_LISTING = _schema(
    "symbol:s!, company_name:s, sector_name:s, company_profile:s, listing_date:dt, exchange_code:s, "
    f"listed_status:s!, {LINEAGE}", _T
)
SILVER_LISTING = _schema(
    "symbol:s!, company_name:s, sector_name:s, company_profile:s, listing_date:dt, exchange_code:s, "
    "listed_status:s!, source:s!, batch_id:s!, updated_at:ts!", _T
)
BRONZE_EVENTS = _schema(
    "event_id:s!, symbol:s!, event_code:s!, event_title_vi:s, value_per_share:d, event_date:dt, "
    f"{LINEAGE}, processing_date:dt!", _T
)
SILVER_EVENTS = _schema(
    "event_id:s!, symbol:s!, event_date:dt, event_code:s!, event_label:s!, title_vi:s, value:d, "
    "source:s!, ingested_at:ts", _T
)
DIM_DATE = _schema(
    "date_key:i!, full_date:dt!, day:i!, cal_week:i!, cal_month:i!, cal_quarter:i!, cal_year:i!, "
    "is_weekend:b!, event_name:s, event_type:s, is_day_off:b!", _T
)
DIM_SYMBOL = _schema(
    "symbol_key:l!, symbol:s!, company_name:s, sector_name:s, company_profile:s, listing_date:dt, "
    "exchange_code:s!, listed_status:s!, updated_at:ts!", _T
)
_MEASURES = (
    "price_change:d, pct_change:d, sma20:d, ema20:d, rsi14:d, macd:d, avg_volume_20d:d, updated_at:ts!"
)
FACT_DAILY_MARKET = _schema(
    f"symbol_key:l!, date_key:i!, trading_date:dt!, {PRICES}, {_MEASURES}", _T
)
FACT_INDEX_DAILY = _schema(
    f"index_code:s!, date_key:i!, trading_date:dt!, {PRICES}, {_MEASURES}", _T
)
FACT_CORPORATE_EVENTS = _schema(
    "event_id:s!, symbol_key:l!, date_key:i!, symbol:s!, event_date:dt!, event_code:s!, event_label:s!, "
    "title_vi:s, value:d, updated_at:ts!", _T
)
RT_CANDLES = _schema(
    "received_at:ts, candle_time:ts!, symbol:s!, resolution:s!, open:d!, high:d!, low:d!, close:d!, "
    "volume:l, last_updated:l!", _T
)
RT_INDICATORS = _schema(
    "candle_time:ts!, symbol:s!, open:d!, high:d!, low:d!, close:d!, volume:l!, vwap:d, sigma:d, rsi14:d, "
    "volume_ratio:d, version:l!, is_recomputed:b!, created_at:ts!, session_date:dt!", _T
)
RT_ALERTS = _schema(
    "alert_time:ts!, symbol:s!, rule_name:s!, alert_type:s!, severity:s!, price:d!, indicator_value:d, "
    "threshold:d!, deviation_pct:d!, message:s!", _T
)
QUARANTINE_RECORD = StructType([
    StructField("domain", S), StructField("processing_date", S),
    StructField("batch_ids", ArrayType(S)), StructField("errors", ArrayType(S)), StructField("row_count", L),
    StructField("uri", S),
])
