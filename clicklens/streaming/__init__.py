"""Structured Streaming jobs over arriving search-log rows."""
