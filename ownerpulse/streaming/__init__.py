"""Structured Streaming jobs over the event and touch logs."""
