"""Grouping moves by rating, evaluation and thinking time, and describing the groups."""
