"""Structured Streaming ingest and running aggregates over arriving reading files."""
