"""Exact substring deduplication across a corpus, using a distributed suffix array.

A fingerprinting pass first finds candidate passages that may contain a repeat. These are split into
segments and shuffled so that identical windows land in the same partition. Each task sorts the
suffixes at its segments' anchors and finds repeats from the longest common prefix (LCP) array.
Hashes are only used to prune unique content and to partition segments; matches are byte-exact.

Data skew from frequent passages is mitigated in two ways. Segments are deduplicated map-side, so
only one copy is shuffled. Keys that are still skewed are deferred to another pass, which splits
their segments more finely.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm import segments
from plyworks.llm.arrays import Texts, lengths_to_offsets, mix64, iter_slices
from plyworks.llm.frames import (
    join_text_results,
    iter_chunks,
    content_key,
    shuffle_partitions,
    unused_column_name,
    text_or_empty,
)
from plyworks.llm.repeat_candidates import candidate_spans, estimate_fingerprint_bytes
from plyworks.llm.segments import (
    LOCATION_DTYPE,
    SPAN_DTYPE,
    SPAN_SCHEMA,
    Segments,
    merge_spans,
    to_structured_array,
)
from plyworks.llm.workers import buffer_results, map_batches, map_parts
from plyworks.operators.lineage import materialize, observe_metrics

# Rows with non-null text are pending segments; rows with null text are repeated spans.
_PIECE_SCHEMA = "high long, low long, start int, size int, anchor int, text binary"
_SHUFFLE_BLOCK_SCHEMA = "part int, kind int, count long, places binary, text binary"
_TO_SORT, _CROWDED, _REPEATED = range(3)

_CELLS_PER_PART = 16
_MIN_PARTITION_BYTES = 1 << 18
_WINDOW_SHRINK_FACTOR = 6
_RESEGMENT_BYTES = 1 << 19

# Logical partitions are smaller than a typical shuffle partition. Above this many per shuffle
# partition, each task sorts several of them sequentially.
_TASKS_PER_PARTITION = 8


def _rebatch_segments(batches: Iterable[Segments], size: int) -> Iterator[Segments]:
    """Combine segments into batches of approximately `size` bytes."""
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.texts.nbytes
        while buffered_bytes < size and (batch := next(batches, None)):
            buffered.append(batch)
            buffered_bytes += batch.texts.nbytes
        texts, locations, keys = zip(*buffered)
        combined = Segments(
            pa.concat_arrays(texts), np.concatenate(locations), np.concatenate(keys)
        )
        del buffered, texts
        yield combined


def _pack_segments(
    kind: int, parts: np.ndarray, places: np.ndarray, texts: pa.Array | None
) -> pa.RecordBatch:
    """Serialize segments into one compressed shuffle block per partition.

    Segments overlap, so uncompressed rows would be three times the size of the corpus.
    """
    order = np.argsort(parts, kind="stable")
    codec = pa.Codec("zstd")
    part_ids, counts = np.unique(parts, return_counts=True)
    bounds, data, offsets = (
        lengths_to_offsets(counts),
        b"",
        np.zeros(len(parts) + 1, np.int64),
    )
    if texts is not None:
        data, offsets = Texts.of_bytes(texts.take(order))

    def compress_slices(data, bounds: np.ndarray) -> pa.Array:
        chunks = iter_slices(memoryview(data), bounds[:-1], bounds[1:])
        return pa.array(
            [codec.compress(chunk, asbytes=True) for chunk in chunks], pa.binary()
        )

    columns = {
        "part": part_ids.astype(np.int32),
        "kind": np.full(len(part_ids), kind, np.int32),
    }
    columns |= {
        "count": counts,
        "places": compress_slices(
            places[order].tobytes(), bounds * LOCATION_DTYPE.itemsize
        ),
    }
    return pa.record_batch(columns | {"text": compress_slices(data, offsets[bounds])})


def _unpack_segments(blocks: pa.Table, kind: int) -> tuple[Texts, np.ndarray]:
    codec = pa.Codec("zstd")
    locations = [np.zeros(0, LOCATION_DTYPE)]
    data = bytearray()
    for block in blocks.filter(blocks["kind"].to_numpy() == kind).to_pylist():
        num_bytes = block["count"] * LOCATION_DTYPE.itemsize
        locations.append(
            np.frombuffer(codec.decompress(block["places"], num_bytes), LOCATION_DTYPE)
        )
        if kind != _REPEATED:
            data += codec.decompress(
                block["text"], locations[-1]["size"].sum(), asbytes=True
            )
    locations = np.concatenate(locations)
    return (
        Texts(np.frombuffer(data, np.uint8), lengths_to_offsets(locations["size"])),
        locations,
    )


def _build_piece_table(places: np.ndarray, texts: pa.Array) -> pa.Table:
    columns = {name: places[name] for name in LOCATION_DTYPE.names}
    return pa.table(columns | {"text": texts.cast(pa.binary())})


def _deduplicate_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, their first indices, and a mask of all duplicated inputs."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return encoded.dictionary, first_indices, counts[codes] > 1


@dataclass(frozen=True)
class _ShufflePass:
    """A single segment shuffle. Keys map to hash buckets (cells), and buckets to partitions."""

    length: int
    band: int
    is_first: bool
    parts: int
    task_bytes: int
    crowded_cells: tuple[int, ...] = ()

    def _cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Segments]:
        for batch in batches:
            for chunk in iter_chunks(
                batch, Texts.of_bytes(batch["text"]).offsets, _RESEGMENT_BYTES
            ):
                texts = Texts.of_bytes(chunk["text"])
                locations = to_structured_array(chunk, LOCATION_DTYPE)
                if self.is_first:
                    yield from segments.segment_texts(texts, locations, self.length)
                else:
                    yield from segments.refine_segments(
                        texts, locations, self.length, self.band
                    )

    def _distinct(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[Segments, np.ndarray]]:
        """Yield deduplicated segments keyed by bucket, along with the spans of the duplicates."""
        for texts, locations, keys in _rebatch_segments(
            self._cut(batches), self.task_bytes
        ):
            texts, first_indices, is_duplicate = _deduplicate_texts(texts)
            buckets = (
                keys[first_indices] % np.uint64(self.parts * _CELLS_PER_PART)
            ).astype(np.int64)
            yield Segments(texts, locations[first_indices], buckets), merge_spans(
                locations[is_duplicate]
            )

    def weigh(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the number of bytes that `send` would shuffle to each bucket."""
        for (_, locations, buckets), _ in self._distinct(batches):
            bucket_ids, inverse = np.unique(buckets, return_inverse=True)
            bucket_bytes = np.bincount(inverse, locations["size"]).astype(np.int64)
            yield pa.record_batch({"cell": bucket_ids, "load": bucket_bytes})

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield shuffle blocks, evenly distributing data that needs no sorting in this pass."""

        def assign_salted_partitions(places: np.ndarray) -> np.ndarray:
            salts = (places["low"] + places["start"]).view(np.uint64)
            return mix64(salts) % np.uint64(self.parts)

        for (texts, locations, buckets), spans in self._distinct(batches):
            is_skewed = np.isin(buckets, self.crowded_cells)
            yield _pack_segments(
                _REPEATED, assign_salted_partitions(spans), spans, None
            )
            yield _pack_segments(
                _CROWDED,
                assign_salted_partitions(locations[is_skewed]),
                locations[is_skewed],
                texts.filter(is_skewed),
            )
            if is_skewed.any():
                texts = texts.filter(~is_skewed)
                locations = locations[~is_skewed]
                buckets = buckets[~is_skewed]
            yield _pack_segments(_TO_SORT, buckets % self.parts, locations, texts)

    def settle(self, blocks: pa.Table) -> pa.Table:
        """Return a partition's repeated spans and the segments deferred to the next pass."""
        texts, locations = _unpack_segments(blocks, _TO_SORT)
        texts, first_indices, is_duplicate = _deduplicate_texts(texts.to_arrow())
        matched_spans = segments.repeated_spans(
            Texts.of_bytes(texts), locations[first_indices], self.length
        )
        duplicate_spans = (
            locations[is_duplicate],
            _unpack_segments(blocks, _REPEATED)[1],
        )
        spans = merge_spans(np.concatenate([matched_spans, *duplicate_spans]))
        texts, locations = _unpack_segments(blocks, _CROWDED)
        tables = _build_piece_table(spans, pa.nulls(len(spans))), _build_piece_table(
            locations, texts.to_arrow()
        )
        return pa.concat_tables(tables)


def _plan_partitions(
    rows: DataFrame, size: float, task_bytes: int
) -> tuple[float, int, int]:
    """Return the partition size, partition count and task count for shuffling `size` bytes."""
    partition_bytes = min(
        max(size / shuffle_partitions(rows), _MIN_PARTITION_BYTES), task_bytes
    )
    num_partitions = max(math.ceil(size / partition_bytes), 1)
    return (
        partition_bytes,
        num_partitions,
        min(num_partitions, _TASKS_PER_PARTITION * shuffle_partitions(rows)),
    )


def _sort_deterministically(pieces: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task finds the same duplicates for any input order."""
    return pieces.sortWithinPartitions("high", "low", "start")


def _run_pass(
    pieces: DataFrame, size: int, shape: _ShufflePass
) -> tuple[DataFrame, int]:
    """Run one pass over `size` bytes of segments; return its result and the bytes deferred."""
    partition_bytes, num_partitions, num_tasks = _plan_partitions(
        pieces, size, shape.task_bytes
    )
    shape = replace(shape, parts=num_partitions)
    if shape.band > 1:
        # The collect is bounded: there are always fewer skewed buckets than partitions.
        bucket_sizes = (
            map_batches(pieces, shape.weigh, "cell long, load long")
            .groupBy("cell")
            .sum("load")
        )
        skewed_buckets = bucket_sizes.filter(
            F.col("sum(load)") > partition_bytes
        ).collect()
        shape = replace(
            shape, crowded_cells=tuple(row["cell"] for row in skewed_buckets)
        )
    blocks = map_batches(pieces, shape.send, _SHUFFLE_BLOCK_SCHEMA)
    result = map_parts(blocks, num_tasks, shape.settle, _PIECE_SCHEMA)
    result, observation = observe_metrics(result, bytes=F.sum(F.octet_length("text")))
    return materialize(result), observation.get["bytes"] or 0


def _merge_span_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield segments.spans_to_record_batch(
            merge_spans(to_structured_array(batch, SPAN_DTYPE))
        )


def _maximal_runs(spans: DataFrame) -> DataFrame:
    """Return each text's key and its spans merged into disjoint intervals.

    Adjacent spans are first merged within each batch, leaving few to aggregate. Starts and ends are
    then sorted independently, and a gap occurs wherever a start exceeds the previous end.
    """
    sorted_spans = spans.repartition("high").sortWithinPartitions("high", "start")
    spans = map_batches(sorted_spans, _merge_span_batches, SPAN_SCHEMA)
    bounds = F.collect_set(
        F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    )
    bounds_by_text = spans.groupBy(F.struct("high", "low").alias("key")).agg(
        F.sort_array(bounds["start"]).alias("starts"),
        F.sort_array(bounds["end"]).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    return bounds_by_text.select(
        "key", F.arrays_zip(starts.alias("start"), ends.alias("end"))
    )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per run, containing that run's bytes."""
    for batch in batches:
        texts, runs = Texts.of_bytes(batch["text"]), batch["runs"]
        row_indices = runs.value_parent_indices().to_numpy()
        starts, ends = (bound.to_numpy() for bound in runs.flatten().flatten())
        locations = to_structured_array(batch, LOCATION_DTYPE).take(row_indices)
        text_offsets = texts.offsets[row_indices]
        locations["start"], locations["size"] = starts, ends - starts
        data = b"".join(
            iter_slices(
                memoryview(texts.units), text_offsets + starts, text_offsets + ends
            )
        )
        passages = Texts(
            np.frombuffer(data, np.uint8), lengths_to_offsets(locations["size"])
        )
        yield from _build_piece_table(locations, passages.to_arrow()).to_batches()


def _candidates(
    docs: DataFrame, text: Column, length: int, task_bytes: int
) -> DataFrame:
    """Return passages that may contain a repeat, each with the `count` of rows containing it."""
    total_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    _, num_partitions, num_tasks = _plan_partitions(
        docs, estimate_fingerprint_bytes(total_bytes, length), task_bytes
    )
    key = content_key(text)
    zero_cols = (F.lit(0).alias(name) for name in ("start", "size", "anchor"))
    piece_cols = [key[name].alias(name) for name in ("high", "low")]
    piece_cols += [*zero_cols, text.cast("binary").alias("text")]

    spans = candidate_spans(
        _sort_deterministically(docs.select(*piece_cols)),
        length,
        num_partitions,
        num_tasks,
        task_bytes,
    )
    runs_col = unused_column_name(docs, "runs")
    candidate_docs = join_text_results(
        docs, text, _maximal_runs(spans), runs_col
    ).filter(F.col(runs_col).isNotNull())
    candidate_docs = candidate_docs.select(*piece_cols, F.col(runs_col).alias("runs"))
    passages = map_batches(candidate_docs, _extract_passages, _PIECE_SCHEMA)
    return passages.groupBy(*passages.columns).count()


def _find_repeated_spans(
    docs: DataFrame, text: Column, length: int, task_bytes: int
) -> DataFrame:
    """Return spans (high, low, start, size) that together cover all repeated substrings."""
    candidates, observation = observe_metrics(
        _candidates(docs, text, length, task_bytes), bytes=F.sum("size")
    )
    candidates = materialize(candidates)
    band = segments.count_anchor_offsets(length)
    span_dfs = []
    shuffle_bytes = (observation.get["bytes"] or 0) * (
        1 + 2 * (length - 1) / (band + 1)
    )
    pending = _sort_deterministically(candidates.drop("count"))
    while shuffle_bytes:
        result, deferred_bytes = _run_pass(
            pending,
            shuffle_bytes,
            _ShufflePass(length, band, not span_dfs, 1, task_bytes),
        )
        span_dfs.append(result.filter(F.col("text").isNull()).select(*SPAN_DTYPE.names))
        pending = result.filter(F.col("text").isNotNull())
        band = math.ceil(band / _WINDOW_SHRINK_FACTOR)
        shuffle_bytes = deferred_bytes * _WINDOW_SHRINK_FACTOR
    duplicate_spans = candidates.filter(F.col("count") > 1).select(*SPAN_DTYPE.names)
    return reduce(DataFrame.union, span_dfs, duplicate_spans)


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    texts = Texts.of_bytes(rows.field("text"))
    runs = rows.field("runs")
    row_indices = runs.value_parent_indices().to_numpy()
    starts, ends = (
        texts.offsets[row_indices] + bound.to_numpy()
        for bound in runs.flatten().flatten()
    )
    gaps = np.append(0, ends), np.append(starts, len(texts.units))
    retained_bytes = np.frombuffer(
        b"".join(iter_slices(memoryview(texts.units), *gaps)), np.uint8
    )
    retained_lengths = texts.lengths - np.bincount(
        row_indices, ends - starts, texts.size
    ).astype(np.int64)
    return (
        Texts(retained_bytes, lengths_to_offsets(retained_lengths))
        .to_arrow()
        .cast(pa.binary())
    )


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, text: str = "text", task_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Adds `removed`, the maximal runs as (start, end) byte offsets, and `kept`, the remaining bytes.
    `kept` is binary because a removal can split a multi-byte character. Existing columns with these
    names are overwritten and all others are preserved. Each task holds about `task_bytes` of
    segments in memory at a time.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the
    same document, but never cross document boundaries. Each row is a separate document regardless
    of its id, so duplicate rows count as repeats of each other. Null text is treated as empty, long
    texts are not truncated, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("The length must be positive.")

    @F.arrow_udf("binary")
    def remove_spans_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from buffer_results(
            _remove_spans(chunk)
            for batch in batches
            for chunk in iter_chunks(
                batch, Texts.of_bytes(batch.field("text")).offsets, _RESEGMENT_BYTES
            )
        )

    full_text = text_or_empty(text)
    runs_col = unused_column_name(docs, "runs")
    runs = _maximal_runs(_find_repeated_spans(docs, full_text, length, task_bytes))
    removed_runs = F.coalesce(runs_col, F.array())
    is_unchanged = F.col(runs_col).isNull()
    # Avoid serializing texts to the Python worker when they have nothing to remove.
    udf_input = F.when(is_unchanged, "").otherwise(full_text).cast("binary")
    udf_output = remove_spans_udf(
        F.struct(udf_input.alias("text"), removed_runs.alias("runs"))
    )
    retained_text = F.when(is_unchanged, full_text.cast("binary")).otherwise(udf_output)
    docs_with_runs = join_text_results(docs, full_text, runs, runs_col)
    return docs_with_runs.withColumns(
        {"removed": removed_runs, "kept": retained_text}
    ).drop(runs_col)
