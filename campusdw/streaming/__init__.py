"""Structured Streaming jobs over the raw logs as they land."""
