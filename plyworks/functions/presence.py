"""Column expressions for handling missing and conflicting values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return all_not_null(column) & (F.col(column) != "")


def unique_value_or_null(value: Column) -> Column:
    """Aggregate a group to its only distinct non-null value; null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))
