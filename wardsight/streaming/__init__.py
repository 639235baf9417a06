"""Structured Streaming jobs that incrementally update features, labels and scores as new files arrive."""
