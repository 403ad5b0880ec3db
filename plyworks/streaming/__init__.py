"""Structured Streaming jobs that incrementally update results as games and plies arrive."""
