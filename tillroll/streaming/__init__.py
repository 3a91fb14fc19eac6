"""Structured Streaming jobs over landed bus messages."""
