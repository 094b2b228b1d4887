"""Structured Streaming jobs that incrementally update offers, scores and metrics as files arrive."""
