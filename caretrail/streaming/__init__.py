"""Structured Streaming ingest of arriving encounter and lab records."""
