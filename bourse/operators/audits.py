"""Audits of loaded data: days off with bars, missing days, rule breaks, warm-up and raw counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.settings import AVG_VOLUME_PERIOD, EMA_PERIOD, MACD_SLOW, RSI_PERIOD, SMA_PERIOD


def day_off_bars(stock_fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows dated on a day off, counted per date."""
    off = dim_date.where(F.col("is_day_off")).select("date_key")
    return stock_fact.join(off, "date_key", "left_semi").groupBy("trading_date").agg(F.count("*").alias("row_count"))


def missing_days(stock_fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trading days between the first and last fact date that have no fact row."""
    lo = stock_fact.select(F.min("trading_date")).scalar()
    hi = stock_fact.select(F.max("trading_date")).scalar()
    days = dim_date.where(~F.col("is_day_off") & F.col("full_date").between(lo, hi)).select(
        F.col("full_date").alias("missing_date"))
    have = stock_fact.select(F.col("trading_date").alias("missing_date")).distinct()
    return days.join(have, "missing_date", "left_anti")


def bar_violations(silver: DataFrame) -> DataFrame:
    """Silver bars breaking price order, positive low or non-negative volume (null comparisons pass)."""
    o, h, lo, c, v = (F.col(x) for x in ["open_price", "high_price", "low_price", "close_price", "volume"])
    rules = [h >= lo, h >= o, h >= c, lo <= o, lo <= c, lo > 0, v >= 0]
    bad = F.lit(False)
    for r in rules:
        bad = bad | F.coalesce(~r, F.lit(False))
    return silver.where(bad).select("symbol", "trading_date", "open_price", "high_price", "low_price", "close_price", "volume")


_WARMUP = [
    ("sma20", SMA_PERIOD - 1),
    ("ema20", EMA_PERIOD - 1),
    ("avg_volume_20d", AVG_VOLUME_PERIOD - 1),
    ("rsi14", RSI_PERIOD),
    ("macd", MACD_SLOW - 1),
]


def warmup_audit(stock_fact: DataFrame, entity: str = "symbol_key") -> DataFrame:
    """Null count of each indicator against the expected warm-up: sum over entities of min(rows, w)."""
    per = stock_fact.groupBy(entity).agg(
        F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c, _ in _WARMUP]
    )
    totals = per.agg(
        *[F.sum(f"_n_{c}").alias(f"n_{c}") for c, _ in _WARMUP],
        *[F.sum(F.least(F.col("_rows"), F.lit(w))).alias(f"e_{c}") for c, w in _WARMUP],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("long").alias("nulls"),
                 F.coalesce(F.col(f"e_{c}"), F.lit(0)).cast("long").alias("expected"))
        for c, _ in _WARMUP
    ])
    return totals.select(F.inline(rows)).withColumn("ok", F.col("nulls") == F.col("expected"))


_RAW_REQUIRED = ["symbol", "time", "open", "high", "low", "close", "volume"]


def raw_bar_audit(raw: DataFrame) -> DataFrame:
    """Six error counts over raw staged bars, before any cleaning."""
    present = [c for c in _RAW_REQUIRED if c in raw.columns]
    missing = len(_RAW_REQUIRED) - len(present)
    any_null = F.lit(False)
    for c in present:
        any_null = any_null | F.col(c).isNull()
    prices = [c for c in ["open", "high", "low", "close"] if c in raw.columns]
    non_pos = F.lit(False)
    for p in prices:
        non_pos = non_pos | F.coalesce(F.col(p) <= 0, F.lit(False))
    o, h, lo, c = (F.col(x) for x in ["open", "high", "low", "close"])
    bad_order = F.coalesce((h < F.greatest(o, c, lo)) | (lo > F.least(o, c)), F.lit(False))
    null_in_order = o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    counts = raw.agg(
        F.count("*").alias("_rows"),
        F.count_if(any_null).alias("rows_with_null"),
        F.count_if(non_pos).alias("non_positive_price"),
        F.count_if(F.coalesce(F.col("volume") < 0, F.lit(False))).alias("negative_volume"),
        F.count_if(~null_in_order & bad_order).alias("bad_ohlc_order"),
    )
    distinct = raw.distinct().select(F.count("*")).scalar()
    both = counts.withColumn("_distinct", distinct)
    rows = F.array(
        F.struct(F.lit("missing_columns").alias("check_name"), F.lit(missing).cast("long").alias("failing")),
        F.struct(F.lit("rows_with_null").alias("check_name"), F.col("rows_with_null").cast("long").alias("failing")),
        F.struct(F.lit("duplicate_rows").alias("check_name"), (F.col("_rows") - F.col("_distinct")).cast("long").alias("failing")),
        F.struct(F.lit("non_positive_price").alias("check_name"), F.col("non_positive_price").cast("long").alias("failing")),
        F.struct(F.lit("negative_volume").alias("check_name"), F.col("negative_volume").cast("long").alias("failing")),
        F.struct(F.lit("bad_ohlc_order").alias("check_name"), F.col("bad_ohlc_order").cast("long").alias("failing")),
    )
    return both.select(F.inline(rows))


def candle_symbol_orphans(log: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Candle rows whose symbol the symbol dimension lacks, counted per symbol; nulls pass."""
    rows = log.where(F.col("symbol").isNotNull()).select("symbol")
    return rows.join(dim_symbol.select("symbol"), "symbol", "left_anti").groupBy("symbol").agg(
        F.count("*").alias("row_count")
    )


# Wanted fields of a listing and the candidate source columns for each, in order of preference.
LISTING_FIELD_SPECS = {
    "symbol": ["ticker", "symbol"],
    "company_name": ["company_name", "organ_name", "short_name"],
    "sector": ["sector_name", "industry_name", "icb_name"],
    "exchange": ["exchange_code", "exchange", "com_group_code"],
    "listing_date": ["listing_date"],
    "profile": ["company_profile", "profile"],
    "status": ["listed_status", "status"],
}


def field_profile(df: DataFrame, specs: dict[str, list[str]] = LISTING_FIELD_SPECS) -> DataFrame:
    """Per wanted field: the first candidate column with values, its fill rate and status.

    ``PASS`` when a candidate has values, ``EMPTY`` when candidates exist but are all empty,
    ``MISSING`` when none exists. ``overall`` is ``OK`` when every field passes, ``NO DATA``
    when none does, else ``PARTIAL``. One aggregation counts every candidate column.
    """
    present = [c for c in dict.fromkeys(x for cands in specs.values() for x in cands) if c in df.columns]
    def filled(c: str) -> F.Column:
        return F.count(F.when(F.trim(F.col(c).cast("string")) != "", F.col(c)))

    counts = df.agg(F.count("*").alias("_rows"), *[filled(c).alias(f"_f_{c}") for c in present])
    entries = []
    for field, cands in specs.items():
        avail = [c for c in cands if c in present]
        chosen = F.lit(None).cast("string")
        rate = F.lit(None).cast("double")
        for c in reversed(avail):
            has = F.col(f"_f_{c}") > 0
            chosen = F.when(has, F.lit(c)).otherwise(chosen)
            rate = F.when(has, F.col(f"_f_{c}") / F.col("_rows")).otherwise(rate)
        status = F.lit("MISSING") if not avail else F.when(chosen.isNotNull(), "PASS").otherwise("EMPTY")
        entries.append(F.struct(F.lit(field).alias("field"), chosen.alias("column"),
                                F.coalesce(rate, F.lit(0.0)).alias("fill_rate"), status.alias("status")))
    rows = counts.select(F.inline(F.array(*entries)))
    verdict = rows.select(
        F.when(F.count_if(F.col("status") == "PASS") == F.count("*"), "OK")
        .when(F.count_if(F.col("status") == "PASS") == 0, "NO DATA")
        .otherwise("PARTIAL")
    ).scalar()
    return rows.withColumn("overall", verdict)
