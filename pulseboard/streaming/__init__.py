"""Structured Streaming jobs that keep staged tables and pillars current."""
