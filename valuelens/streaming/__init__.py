"""Restartable Structured Streaming jobs over arriving files and rate observations."""
