"""Tests for the plyworks library."""
