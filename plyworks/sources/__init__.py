"""Data I/O: explicit schemas, PGN and CSV files, and commit-versioned tables."""
