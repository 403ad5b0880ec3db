"""Derivation and validation of the move table, and reports on time usage and mistakes."""
