"""Structured Streaming jobs over arriving history-log lines."""
