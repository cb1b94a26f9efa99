"""Incremental ingest and running aggregates on Structured Streaming."""
