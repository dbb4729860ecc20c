"""Structured Streaming jobs with exactly-once, restartable table output."""
