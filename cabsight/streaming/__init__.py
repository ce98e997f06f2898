"""Structured Streaming jobs over trip records arriving as files."""
