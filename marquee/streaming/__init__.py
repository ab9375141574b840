"""Structured Streaming forms of the ingest and publish jobs."""
