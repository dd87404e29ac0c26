"""Structured Streaming ingest of landing folders and continuously maintained summaries."""
