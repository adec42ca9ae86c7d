"""Structured Streaming jobs over the fact feeds."""
