"""Reusable relational operators that are robust to data skew."""
