"""Readers for matching sources."""
