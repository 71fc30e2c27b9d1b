"""Batch and streaming analytics for monitoring money transfers on Apache Spark."""
