"""Structured Streaming loaders and running aggregates."""
