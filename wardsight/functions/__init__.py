"""Column expressions and small helpers for wide tables."""
