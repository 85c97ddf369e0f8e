"""Structured Streaming versions of the statistics and feed checks."""
