"""Pair generation, comparison, classification, labels and statistics."""
