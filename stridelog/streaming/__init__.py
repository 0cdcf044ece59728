"""Structured Streaming jobs over landed feed pages and detail records."""
