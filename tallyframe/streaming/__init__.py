"""Incremental (Structured Streaming) versions of the ingest and count jobs."""
