"""Structured Streaming jobs and the helpers they share."""
