"""Helpers for comparing Spark results against DuckDB."""

import math

import duckdb
import pyarrow as pa

from plyworks.sources.tables import TABLES
from plyworks.sql_specs import load_spec


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def run_spec(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL specs in DuckDB."""
    return run_sql(data_dir, load_spec(name))


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    found = _strip_timezones(found)
    expected = _strip_timezones(expected)
    assert found.schema == expected.schema, f"{found.schema}\n!=\n{expected.schema}"
    for row, expected_row in zip(_sort_rows(found), _sort_rows(expected), strict=False):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
