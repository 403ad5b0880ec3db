"""Helpers for adding result columns to a document DataFrame, whatever its other columns and ids."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import Texts
from plyworks.operators.lineage import as_lookup

TEXT_KEY = "text_key"

# Intermediate arrays are many times larger than their text; this size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 18

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_key(*values: Column) -> Column:
    """Return a 128-bit hash of the values for use as a join or grouping key."""
    high = F.xxhash64(*values)
    low = F.xxhash64(F.lit(1), *values)
    return F.named_struct(F.lit("high"), high, F.lit("low"), low)


def iter_chunks(
    rows: pa.Array, offsets: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Yield slices of `rows` spanning at most `max_size`, as measured by the rows' `offsets`.

    A row larger than `max_size` gets its own chunk.
    """
    start = 0
    while start < len(rows):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield rows[start:end]
        start = end


def map_texts(
    text: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Each task creates one kernel and calls it on arrays of complete UTF-8 texts. Only the text
    column is sent to Python. The UDF is deterministic but marked non-deterministic, because
    Catalyst would otherwise re-evaluate it for every filter on its result.
    """

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            yield from map(
                kernel, iter_chunks(texts, Texts.of_bytes(texts).offsets, chunk_bytes)
            )

    return apply_kernel.asNondeterministic()(text.cast("binary"))


def unused_column_name(df: DataFrame, name: str = "result") -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column of the same name."""
    struct_col = unused_column_name(df)
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_text_results(
    docs: DataFrame, text: Column, results: DataFrame, name: str
) -> DataFrame:
    """Left-join `results` (a text's `content_key` and one value) onto `docs` as column `name`.

    Texts without a result get null. The results are broadcast if their measured size is small.
    Otherwise a sort-merge join is used, and AQE handles the skew from heavily duplicated texts.
    """
    key_col = unused_column_name(docs, "key")
    value_col = unused_column_name(docs, "value")
    lookup = as_lookup(results.toDF(key_col, value_col))
    joined = docs.withColumn(key_col, content_key(text)).join(lookup, key_col, "left")
    return joined.withColumn(name, F.col(value_col)).drop(key_col, value_col)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to `size` distinct rows with the lowest hashes, regardless of partitioning."""
    hash_col = unused_column_name(df)
    hashed = df.withColumn(hash_col, F.xxhash64("*"))
    max_hash = (
        hashed.select(hash_col)
        .distinct()
        .orderBy(hash_col)
        .limit(size)
        .agg(F.max(hash_col))
        .first()[0]
    )
    return (
        hashed.filter(F.col(hash_col) <= F.lit(max_hash))
        .dropDuplicates([hash_col])
        .drop(hash_col)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
