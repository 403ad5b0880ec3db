"""Cleaning, deduplicating, tokenising and sharding text for training language models."""
