"""Column-level functions: field comparators and text cleaning."""
