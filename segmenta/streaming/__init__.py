"""Structured Streaming jobs over arriving rating cards."""
