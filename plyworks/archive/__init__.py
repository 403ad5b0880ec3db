"""Parsing, cohort selection and data quality checks for the raw PGN archive."""
