"""Structured Streaming forms of the daily CSV ingest and the daily merge."""
