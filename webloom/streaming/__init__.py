"""Structured Streaming jobs over newly ingested archive records."""
