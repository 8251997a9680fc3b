"""Structured Streaming jobs for extracts that arrive over time."""
