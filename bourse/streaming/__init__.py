"""Structured Streaming jobs: candle ingest, per-session indicators and alerts with cooldown."""
