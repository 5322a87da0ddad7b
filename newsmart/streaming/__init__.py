"""Structured Streaming versions of the load and of running counts."""
