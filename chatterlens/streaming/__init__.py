"""Structured Streaming jobs: ingest (raw -> reduced) and digest (reduced -> tables)."""
