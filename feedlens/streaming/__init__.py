"""Incremental versions of the ingest and counting jobs, on Structured Streaming."""
