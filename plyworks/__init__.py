"""Analytics for very large archives of chess games, built on Spark DataFrames."""

__version__ = "0.1.0"
