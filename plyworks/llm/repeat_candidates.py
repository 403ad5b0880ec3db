"""Find the spans of a corpus that may contain a repeated window, without shuffling any text.

Every window lies in one fingerprinted span, and identical windows have identical fingerprints, so a
span with a unique fingerprint contains no repeats. All other spans are candidates that still need
to be verified.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plyworks.llm import segments
from plyworks.llm.arrays import Texts, lengths_to_offsets, mix64
from plyworks.llm.segments import (
    FINGERPRINT_DTYPE,
    LOCATION_DTYPE,
    SPAN_SCHEMA,
    merge_spans,
)
from plyworks.llm.workers import map_batches, map_parts

_SHUFFLE_BLOCK_SCHEMA = "part int, is_shared boolean, marks binary"


def estimate_fingerprint_bytes(text_bytes: int, window_length: int) -> float:
    """Estimate the size in bytes of the fingerprints for `text_bytes` bytes of text."""
    return (
        text_bytes
        * FINGERPRINT_DTYPE.itemsize
        * 3
        / (segments.count_anchor_offsets(window_length) + 1)
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], window_length: int, chunk_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprints of the texts in chunks of about `chunk_bytes` bytes."""
    buffer = bytearray()
    for batch in batches:
        texts = Texts.of_bytes(batch["text"])
        locations = segments.to_structured_array(batch, LOCATION_DTYPE)
        for fingerprints in segments.fingerprints(texts, locations, window_length):
            buffer += fingerprints.tobytes()
            if len(buffer) >= chunk_bytes:
                yield np.frombuffer(buffer, FINGERPRINT_DTYPE)
                buffer = bytearray()
    yield np.frombuffer(buffer, FINGERPRINT_DTYPE)


def _find_distinct_and_shared(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of one fingerprint per key and of all those with a duplicate key."""
    order = np.argsort(fingerprints["key"])
    keys = fingerprints["key"][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return order[is_first], order[~(is_first & np.roll(is_first, -1))]


def _pack_shuffle_blocks(
    fingerprints: np.ndarray, keys: np.ndarray, num_partitions: int, is_shared: bool
) -> pa.RecordBatch:
    """Partition the fingerprints by `keys` and pack each non-empty partition into one row."""
    partition_ids = (keys % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )
    counts = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(counts).astype(np.int32)
    data = fingerprints.take(np.argsort(partition_ids, kind="stable")).view(np.uint8)
    packed = Texts(
        data, lengths_to_offsets(counts[nonempty_ids]) * FINGERPRINT_DTYPE.itemsize
    ).to_arrow()
    columns = {"part": nonempty_ids, "is_shared": np.full(len(nonempty_ids), is_shared)}
    return pa.record_batch(columns | {"marks": packed.cast(pa.binary())})


def _shared_spans(parcels: pa.Table) -> pa.Table:
    packed = Texts.of_bytes(parcels["marks"].combine_chunks())
    fingerprints = packed.units.view(FINGERPRINT_DTYPE)
    is_shared = np.repeat(
        parcels["is_shared"].to_numpy(), packed.lengths // FINGERPRINT_DTYPE.itemsize
    )
    is_shared[_find_distinct_and_shared(fingerprints)[1]] = True
    return pa.table(segments.spans_to_record_batch(fingerprints.compress(is_shared)))


def candidate_spans(
    texts: DataFrame,
    window_length: int,
    num_partitions: int,
    num_tasks: int,
    task_bytes: int,
) -> DataFrame:
    """Return spans such that every occurrence of a repeated window is fully contained in one.

    `texts` has the `LOCATION_DTYPE` columns and a binary `text` column. A key that a task sees
    twice is already known to be shared and is shuffled by key only once, so frequently repeated
    passages do not cause partition skew.
    """

    def build_shuffle_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints in _fingerprint_batches(batches, window_length, task_bytes):
            distinct, shared = (
                fingerprints.take(np.sort(indexes))
                for indexes in _find_distinct_and_shared(fingerprints)
            )
            yield _pack_shuffle_blocks(distinct, distinct["key"], num_partitions, False)
            shared = merge_spans(shared)
            salts = (shared["low"] + shared["start"]).view(np.uint64)
            yield _pack_shuffle_blocks(shared, mix64(salts), num_partitions, True)

    return map_parts(
        map_batches(texts, build_shuffle_blocks, _SHUFFLE_BLOCK_SCHEMA),
        num_tasks,
        _shared_spans,
        SPAN_SCHEMA,
    )
