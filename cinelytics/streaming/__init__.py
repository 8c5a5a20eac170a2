"""Structured Streaming versions of the gates, deduplication and running counts."""
