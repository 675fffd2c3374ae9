"""Structured Streaming versions of the landing and daily jobs."""
