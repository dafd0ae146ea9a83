"""Continuous and incremental matching with Structured Streaming."""
