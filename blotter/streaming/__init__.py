"""Structured Streaming ingest of delivered complaint lines."""
