"""Structured Streaming versions of the ingest, aggregation and request jobs."""
