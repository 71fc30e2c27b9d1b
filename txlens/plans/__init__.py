"""Reusable DataFrame plans that keep partitions balanced under heavy key skew."""
