"""Data sources and sinks: input tables, the message feed and persisted result tables."""
