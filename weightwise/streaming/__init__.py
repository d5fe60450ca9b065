"""Incremental ingest of survey deliveries with Structured Streaming."""
