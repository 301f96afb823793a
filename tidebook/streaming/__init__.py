"""Structured Streaming jobs, each of which incrementally maintains one table."""
