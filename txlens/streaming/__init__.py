"""Structured Streaming jobs on the message feed. Each `start_` function returns its running query."""
