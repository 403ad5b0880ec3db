"""Helpers for Python UDFs with both large inputs and large outputs.

Spark keeps sending input while a Python worker writes its output. If the worker blocks on a large
write while unread input fills its socket, the connection can deadlock and hang the task. These
helpers avoid that by buffering the output until all input has been read.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_BUFFER_BYTES = 16 << 20

Step = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def buffer_results(results: Iterable) -> Iterator:
    """Consume all results before yielding any, spilling large outputs to a temporary file."""
    with SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        for result in results:
            pickle.dump(result, buffer, pickle.HIGHEST_PROTOCOL)
        end_offset = buffer.tell()
        buffer.seek(0)
        while buffer.tell() < end_offset:
            yield pickle.load(buffer)


def map_batches(df: DataFrame, func: Step, schema: str) -> DataFrame:
    """Apply `func` with `mapInArrow`, buffering each task's output."""
    return df.mapInArrow(lambda batches: buffer_results(func(batches)), schema)


def _split_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets, counts = np.unique(
            batch["part"], return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, counts)


def map_parts(
    df: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Repartition by the integer `part` column and apply `func` to each part as one Arrow table."""

    def apply_per_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _split_by_part(batches), lambda batch: batch["part"][0].as_py()
        ):
            yield from func(pa.Table.from_batches(group)).to_batches()

    partitioned_df = df.repartitionById(num_partitions, "part").sortWithinPartitions(
        "part"
    )
    return map_batches(partitioned_df, apply_per_part, schema)
