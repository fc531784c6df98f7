"""Structured Streaming jobs over the till feed and the migration log."""
