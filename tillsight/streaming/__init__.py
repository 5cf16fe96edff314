"""Structured Streaming versions of the summary and load jobs."""
