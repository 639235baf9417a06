"""Resistance model training, and the common interface for scoring and explaining models."""
