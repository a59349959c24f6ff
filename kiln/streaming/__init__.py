"""Structured Streaming jobs over the feed of digit records."""
