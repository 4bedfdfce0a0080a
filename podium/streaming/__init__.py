"""Structured Streaming jobs over landed page files."""
