"""Structured Streaming jobs and the daily feature merge."""
