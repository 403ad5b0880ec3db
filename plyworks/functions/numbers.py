"""Strict numeric parsing and error-safe arithmetic."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for numbers. A PGN number has at most nine digits, so it always fits in an int.
PGN_NUMBER = r"[+-]?\d{1,9}"
INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches the pattern."""
    return text.rlike(_anchor_pattern(pattern))


def try_parse(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`; null unless it fully matches the pattern and fits the type.

    A plain cast would also accept padding and literals such as `NaN`. `text` is referenced only
    once, which matters when it is an expensive expression that gets inlined into a filter.
    """
    return F.get(
        F.regexp_extract_all(text, F.lit(_anchor_pattern(pattern)), 0), 0
    ).try_cast(data_type)


def number_or_zero(text: Column) -> Column:
    """Parse a PGN number such as `1500` or `+6`; 0 for anything else, including null."""
    return F.coalesce(try_parse(text, PGN_NUMBER, "int"), F.lit(0))


def is_finite(value: Column) -> Column:
    """Check that a float is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def floor_div(value: Column, divisor: float) -> Column:
    """Divide and round towards negative infinity, returning a bigint."""
    return F.floor(value / divisor)


def floor_to(value: Column, step: int) -> Column:
    """Round down to the nearest multiple of `step`."""
    return floor_div(value, step) * step


def bucket_lower_bound(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the largest of the positive `lower_bounds` that is <= the value, or 0 if none is."""
    return F.greatest(
        F.lit(0), *(F.when(value >= bound, bound) for bound in lower_bounds)
    )


def floored_mean(first: Column, second: Column) -> Column:
    """Return the floored mean of two integers, avoiding overflow."""
    return floor_div(first.cast("long") + second, 2)


def clip(value: Column, lo: float, hi: float) -> Column:
    """Clip the value to [`lo`, `hi`], preserving nulls."""
    return F.when(value < lo, lo).when(value > hi, hi).otherwise(value)
