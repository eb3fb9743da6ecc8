"""Structured Streaming jobs with exactly-once processing, even for late or duplicate rows."""
