"""Structured Streaming versions of the landing and reporting jobs."""
