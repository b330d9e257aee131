"""bourse: market-data lakehouse jobs written as Spark DataFrame and Structured Streaming plans.

Daily bars, listings and corporate events are cleaned into bronze, silver and a star schema with
technical indicators; one-minute candle streams become session VWAP, RSI, volume signals and alerts;
serving, audit and feed-latency reports are DataFrame functions over those tables.
"""

__all__ = ["settings"]
