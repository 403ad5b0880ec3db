"""Helpers for building small test tables and data directories."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plyworks.sources.tables import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SAVED_MODEL_TABLES = {
    "saved_bounds": [
        ("eval", -8, 8),
        ("thinking_s", -64, 64),
        ("white_elo", 976, 2000),
    ],
    # Centroids 7 and 3 are identical, so ties must resolve to 3. Centroid 40 is a distant outlier.
    "saved_centres": [
        (7, 0.5, 0.5, 0.5),
        (3, 0.5, 0.5, 0.5),
        (0, 0.125, 0.5, 0.5),
        (12, 0.875, 0.5, 0.625),
        (5, 0.5, 0.875, 0.5),
        (40, -1e12, -1e12, -1e12),
    ],
}


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(**offset)


def create_arrow_table(name: str, rows) -> pa.Table:
    """Create an Arrow table with the named table's schema.

    Each row is a tuple or a dict. Columns omitted from a dict are null.
    """
    columns = (column.split() for column in TABLES[name].split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name: str, rows):
    """Create a DataFrame from the same inputs as `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_data_dir(data_dir: Path, **rows_by_table) -> str:
    """Write every table as Parquet. Omitted tables are empty, except the saved model tables."""
    for name in TABLES:
        rows = {**SAVED_MODEL_TABLES, **rows_by_table}.get(name, [])
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
