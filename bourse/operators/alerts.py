"""Alert rules over intraday indicator rows, and the cooldown between emitted alerts.

A rule is a column expression giving a nullable alert struct per row, so every rule runs inside
whole-stage code generation on a table or a stream. The cooldown depends on the last *emitted*
alert, a recurrence, so it runs as an ordered pass; candidates are first cut into runs wherever
two consecutive ones are at least the cooldown apart (the later one is then always emitted),
which keeps each group small and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.scan import clustered
from bourse.settings import (
    BAND_K,
    BAND_PCT,
    COOLDOWN_SECONDS,
    RSI_CRITICAL_HIGH,
    RSI_CRITICAL_LOW,
    RSI_OVERBOUGHT,
    RSI_OVERSOLD,
    VOLUME_SPIKE_CRITICAL,
    VOLUME_SPIKE_RATIO,
)

ALERT_COLUMNS = [
    "alert_time", "symbol", "rule_name", "alert_type", "severity", "price", "indicator_value",
    "threshold", "deviation_pct", "message",
]


def _alert(rule: str, alert_type, severity, indicator: Column, threshold: Column, deviation: Column,
           message: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule_name"),
        (alert_type if isinstance(alert_type, Column) else F.lit(alert_type)).alias("alert_type"),
        (severity if isinstance(severity, Column) else F.lit(severity)).alias("severity"),
        indicator.cast("double").alias("indicator_value"),
        threshold.cast("double").alias("threshold"),
        deviation.cast("double").alias("deviation_pct"),
        message.alias("message"),
    )


def _band_flags(mode: str, k: float, pct: float) -> tuple[Column, Column, Column, Column]:
    close, vwap, sigma = F.col("close"), F.col("vwap"), F.col("sigma")
    if mode == "pct":
        has_band = F.coalesce(vwap > 0, F.lit(False))
        upper = vwap * (1 + pct / 100.0)
        lower = vwap * (1 - pct / 100.0)
    else:
        has_band = F.coalesce((vwap > 0) & (sigma > 0), F.lit(False))
        upper = vwap + F.lit(k) * sigma
        lower = vwap - F.lit(k) * sigma
    up = has_band & F.coalesce(close > upper, F.lit(False))
    down = has_band & F.coalesce(close < lower, F.lit(False))
    return up, down, upper, lower


def _deviation() -> Column:
    vwap = F.col("vwap")
    return F.when(F.coalesce(vwap > 0, F.lit(False)), (F.col("close") - vwap) / vwap * 100.0).otherwise(F.lit(0.0))


def _msg(template: str, *cols: Column) -> Column:
    return F.format_string(template, F.col("symbol"), *cols)


def combined_rule(k: float = BAND_K, mode: str = "sigma", pct: float = BAND_PCT) -> Column:
    """Band breaks, RSI extremes and volume spikes together; the first matching case wins."""
    up, down, _, _ = _band_flags(mode, k, pct)
    hot = F.coalesce(F.col("rsi14") >= RSI_OVERBOUGHT, F.lit(False))
    cold = F.coalesce(F.col("rsi14") <= RSI_OVERSOLD, F.lit(False))
    spike = F.coalesce(F.col("volume_ratio") >= VOLUME_SPIKE_RATIO, F.lit(False))
    dev = _deviation()
    rsi, ratio = F.col("rsi14"), F.col("volume_ratio")
    hi_t, lo_t, sp_t = F.lit(RSI_OVERBOUGHT), F.lit(RSI_OVERSOLD), F.lit(VOLUME_SPIKE_RATIO)
    price = F.col("close")
    return (
        F.when(up & hot & spike, _alert("COMBINED", "COMBINED_PUMP_RISK", "CRITICAL", rsi, hi_t, dev,
               _msg("%s: price %.2f above the band with RSI %.2f and volume x%.2f", price, rsi, ratio)))
        .when(down & cold & spike, _alert("COMBINED", "COMBINED_PANIC_SELL", "CRITICAL", rsi, lo_t, dev,
              _msg("%s: price %.2f below the band with RSI %.2f and volume x%.2f", price, rsi, ratio)))
        .when(up & hot, _alert("COMBINED", "COMBINED_OVERBOUGHT_BREAKOUT", "WARNING", rsi, hi_t, dev,
              _msg("%s: price %.2f above the band, RSI %.2f overbought", price, rsi)))
        .when(down & cold, _alert("COMBINED", "COMBINED_OVERSOLD_BREAKDOWN", "WARNING", rsi, lo_t, dev,
              _msg("%s: price %.2f below the band, RSI %.2f oversold", price, rsi)))
        .when(spike & ~up & ~down, _alert("COMBINED", "COMBINED_UNUSUAL_VOLUME", "WARNING", ratio, sp_t, dev,
              _msg("%s: volume x%.2f inside the band at %.2f", ratio, price)))
        .when(spike & up, _alert("COMBINED", "COMBINED_VOLUME_BREAKOUT", "WARNING", ratio, sp_t, dev,
              _msg("%s: volume x%.2f with price %.2f above the band", ratio, price)))
        .when(spike & down, _alert("COMBINED", "COMBINED_VOLUME_BREAKDOWN", "WARNING", ratio, sp_t, dev,
              _msg("%s: volume x%.2f with price %.2f below the band", ratio, price)))
    )


def vwap_rule(k: float = BAND_K, mode: str = "sigma", pct: float = BAND_PCT) -> Column:
    """Close outside the band around session VWAP; the threshold is the band crossed."""
    up, down, upper, lower = _band_flags(mode, k, pct)
    vwap, price = F.col("vwap"), F.col("close")
    dev = _deviation()
    if mode == "pct":
        upper_t, lower_t = F.lit(pct), F.lit(-pct)
    else:
        upper_t, lower_t = upper, lower
    return (
        F.when(up, _alert("VWAP", "VWAP_BREAKOUT_UP", "WARNING", vwap, upper_t, dev,
               _msg("%s: price %.2f broke above VWAP %.2f", price, vwap)))
        .when(down, _alert("VWAP", "VWAP_BREAKDOWN", "WARNING", vwap, lower_t, dev,
              _msg("%s: price %.2f broke below VWAP %.2f", price, vwap)))
    )


def rsi_rule() -> Column:
    """Overbought at RSI >= 70 (critical from 85) and oversold at <= 30 (critical to 15)."""
    rsi = F.col("rsi14")
    zero = F.lit(0.0)
    return (
        F.when(rsi >= RSI_OVERBOUGHT, _alert(
            "RSI", "RSI_OVERBOUGHT", F.when(rsi >= RSI_CRITICAL_HIGH, "CRITICAL").otherwise("WARNING"),
            rsi, F.lit(RSI_OVERBOUGHT), zero, _msg("%s: RSI %.2f overbought", rsi)))
        .when(rsi <= RSI_OVERSOLD, _alert(
            "RSI", "RSI_OVERSOLD", F.when(rsi <= RSI_CRITICAL_LOW, "CRITICAL").otherwise("WARNING"),
            rsi, F.lit(RSI_OVERSOLD), zero, _msg("%s: RSI %.2f oversold", rsi)))
    )


def volume_spike_rule() -> Column:
    """Volume at three times the recent mean or more (critical from five)."""
    ratio = F.col("volume_ratio")
    return F.when(ratio >= VOLUME_SPIKE_RATIO, _alert(
        "VOLUME_SPIKE", "VOLUME_SPIKE",
        F.when(ratio >= VOLUME_SPIKE_CRITICAL, "CRITICAL").otherwise("WARNING"),
        ratio, F.lit(VOLUME_SPIKE_RATIO), F.lit(0.0), _msg("%s: volume x%.2f the recent mean", ratio)))


RULES = {
    "COMBINED": combined_rule,
    "VWAP": vwap_rule,
    "RSI": rsi_rule,
    "VOLUME_SPIKE": volume_spike_rule,
}


def evaluate_rules(indicators: DataFrame, rules: list[Column]) -> DataFrame:
    """Alert candidates: one row per indicator row and rule that fires."""
    fired = indicators.select(
        F.col("candle_time").alias("alert_time"),
        "symbol",
        F.col("close").alias("price"),
        F.filter(F.array(*rules), lambda a: a.isNotNull()).alias("_alerts"),
    ).where(F.size("_alerts") > 0)
    return fired.select("alert_time", "symbol", "price", F.explode("_alerts").alias("_a")).select(
        "alert_time", "symbol", "_a.rule_name", "_a.alert_type", "_a.severity", "price",
        "_a.indicator_value", "_a.threshold", "_a.deviation_pct", "_a.message",
    )


def cooldown_keep(times: list[int], cooldown: int = COOLDOWN_SECONDS) -> list[bool]:
    """Greedy cooldown over sorted times: keep a time unless it is within ``cooldown`` of the last kept."""
    keep = []
    last = None
    for t in times:
        ok = last is None or t - last >= cooldown
        keep.append(ok)
        if ok:
            last = t
    return keep


def apply_cooldown(candidates: DataFrame, keys: list[str], cooldown: int = COOLDOWN_SECONDS) -> DataFrame:
    """Emit a candidate unless an alert with the same ``keys`` was emitted less than ``cooldown`` s before.

    Suppressed candidates do not extend the wait. Runs of candidates separated by at least the
    cooldown are independent, so rows are clustered by key and run (spreading a busy key over
    many tasks) and one ordered pass keeps the last emitted time per run.
    """
    w = Window.partitionBy(*keys).orderBy("alert_time")
    t = F.unix_micros("alert_time")
    gap = t - F.lag(t).over(w)
    starts = F.when(gap.isNull() | (gap >= cooldown * 1_000_000), 1).otherwise(0)
    runs = candidates.withColumn("_t", t).withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_start")
    columns = candidates.columns
    limit = cooldown * 1_000_000
    run_keys = [*keys, "_run"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One pass over the clustered rows: a new (key, run) resets the last emitted time; the
        # current run carries over into the next Arrow batch.
        current, last = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            ks = list(zip(*(pdf[c].tolist() for c in run_keys)))
            ts = pdf["_t"].astype("int64").tolist()
            keep = [False] * len(ts)
            for i, (k, x) in enumerate(zip(ks, ts)):
                if k != current:
                    current, last = k, None
                if last is None or x - last >= limit:
                    keep[i] = True
                    last = x
            yield pdf.loc[keep, columns]

    return clustered(runs, run_keys, ["_t"]).mapInPandas(scan, candidates.schema)


def payload_document() -> Column:
    """The JSON notification document of an alert row."""
    return F.to_json(F.struct("symbol", "alert_type", "rule_name", "price", "indicator_value", "threshold",
                              "alert_time", "message"))


def outbox_payloads(alerts: DataFrame) -> DataFrame:
    """One JSON notification document per critical alert; warnings give nothing."""
    return alerts.where(F.col("severity") == "CRITICAL").select(
        "symbol", "alert_time", payload_document().alias("payload"))
