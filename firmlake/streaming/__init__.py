"""Structured Streaming jobs that keep lake tables up to date."""
