"""Split texts into segments so that identical byte windows get the same shuffle key.

Each window is anchored at its minimiser, the leftmost k-mer with the lowest hash (Roberts et al.,
2004). The minimiser depends only on the window's bytes, so identical windows have the same anchor
at the same offset. A segment is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plyworks.llm.arrays import (
    Texts,
    expand_ranges,
    ngram_hashes,
    mix64,
    slice_hashes,
    iter_slices,
)
from plyworks.llm.suffix_sort import sort_suffixes

# A span is a text's key plus a byte range in that text. A segment location adds the anchor offset.
SPAN_SCHEMA = "high long, low long, start int, size int"
SPAN_DTYPE = np.dtype(
    [("high", "<i8"), ("low", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
LOCATION_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("anchor", "<i4")])
FINGERPRINT_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("key", "<u8")])

_ANCHOR_BYTES = 16
_WINDOWS_PER_BATCH = 64_000


class Segments(NamedTuple):
    """A batch of segments: their bytes, locations and shuffle keys."""

    texts: pa.Array
    places: np.ndarray
    keys: np.ndarray


def count_anchor_offsets(window_length: int) -> int:
    """Return the number of possible anchor offsets in a window of the given length."""
    return window_length - min(_ANCHOR_BYTES, (window_length + 1) // 2) + 1


def _core_hashes(
    data: np.ndarray,
    starts: np.ndarray,
    locations: np.ndarray,
    window_length: int,
    band_width: int,
) -> np.ndarray:
    """Hash each segment's core: the bytes around the anchor common to all windows in its band."""
    band_ids = locations["anchor"] // band_width
    core_starts = starts + locations["anchor"] - band_ids * band_width
    return mix64(
        slice_hashes(data, core_starts, window_length - band_width + 1)
        + band_ids.astype(np.uint64)
    )


def _build_segments(
    data: np.ndarray,
    starts: np.ndarray,
    locations: np.ndarray,
    window_length: int,
    band_width: int,
) -> Segments:
    """Slice out and key the segments. Each segment's anchor offsets must lie within one band."""
    slices = iter_slices(data.tobytes(), starts, starts + locations["size"])
    texts = pa.array(list(slices), pa.large_binary())
    return Segments(
        texts,
        locations,
        _core_hashes(data, starts, locations, window_length, band_width),
    )


def _minimisers(data: np.ndarray, window_length: int) -> np.ndarray:
    """Return the position of each window's minimiser."""
    band_width = count_anchor_offsets(window_length)
    # Pack each hash and its position into one integer. Prefer 32 bits, which is twice as fast.
    dtype, position_bits = (
        (np.uint32, 16)
        if _WINDOWS_PER_BATCH + band_width <= 1 << 16
        else (np.uint64, 32)
    )
    hashes = (
        ngram_hashes(data, window_length - band_width + 1) >> (32 - position_bits)
    ).astype(dtype, copy=False)
    minima = hashes << position_bits | np.arange(len(hashes), dtype=dtype)
    covered = 1
    while covered < band_width:
        step = min(covered, band_width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & ((1 << position_bits) - 1)


def _iter_anchored_segments(
    texts: Texts, locations: np.ndarray, window_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of bytes, each with the start offsets and locations of its segments."""
    for batch_start in range(
        0, len(texts.units) - window_length + 1, _WINDOWS_PER_BATCH
    ):
        data = texts.units[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_length - 1
        ]
        anchors = _minimisers(data, window_length)

        first_text, last_text = texts.owners([batch_start, batch_start + len(data) - 1])
        text_offsets = texts.offsets[first_text : last_text + 2] - batch_start
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[
            np.concatenate([text_offsets, text_offsets - window_length + 1]).clip(
                0, len(anchors)
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = boundaries[1:] + window_length - 1
        text_indexes = texts.owners(batch_start + starts)
        in_bounds = batch_start + ends <= texts.offsets[text_indexes + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        text_indexes = text_indexes[in_bounds]

        segment_locations = locations.take(text_indexes)
        segment_locations["start"] += batch_start + starts - texts.offsets[text_indexes]
        segment_locations["size"], segment_locations["anchor"] = (
            ends - starts,
            anchors[starts].astype(np.int64) - starts,
        )
        yield data, starts, segment_locations


def _split_by_band(
    starts: np.ndarray, locations: np.ndarray, window_length: int, band_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments by their windows' anchor offset bands; return the new starts and locations."""
    max_offsets = locations["anchor"].astype(np.int64)
    min_offsets = max_offsets - (locations["size"] - window_length)
    band_counts = max_offsets // band_width - min_offsets // band_width + 1
    parents = np.repeat(np.arange(len(locations)), band_counts)
    band_ids = expand_ranges(min_offsets // band_width, band_counts)
    band_max = np.minimum(max_offsets[parents], (band_ids + 1) * band_width - 1)
    band_min = np.maximum(min_offsets[parents], band_ids * band_width)
    shifts = max_offsets[parents] - band_max

    split_locations = locations.take(parents)
    split_locations["start"] += shifts
    split_locations["size"], split_locations["anchor"] = (
        window_length + band_max - band_min,
        band_max,
    )
    return starts[parents] + shifts, split_locations


def segment_texts(
    texts: Texts, locations: np.ndarray, window_length: int
) -> Iterator[Segments]:
    """Yield segments that contain every window of the texts exactly once."""
    for data, starts, segment_locations in _iter_anchored_segments(
        texts, locations, window_length
    ):
        yield _build_segments(
            data,
            starts,
            segment_locations,
            window_length,
            count_anchor_offsets(window_length),
        )


def refine_segments(
    texts: Texts, locations: np.ndarray, window_length: int, band_width: int
) -> Iterator[Segments]:
    """Split segments into narrower bands, whose longer cores give more selective keys."""
    yield _build_segments(
        texts.units,
        *_split_by_band(texts.offsets, locations, window_length, band_width),
        window_length,
        band_width,
    )


def fingerprints(
    texts: Texts, locations: np.ndarray, window_length: int
) -> Iterator[np.ndarray]:
    """Yield keyed spans that contain every window exactly once. Identical windows share a key.

    Anchor offsets are split into two bands, so a key hashes more than half of each window.
    """
    band_width = (count_anchor_offsets(window_length) + 1) // 2
    for data, *unsplit_segments in _iter_anchored_segments(
        texts, locations, window_length
    ):
        starts, split_locations = _split_by_band(
            *unsplit_segments, window_length, band_width
        )
        records = np.empty(len(split_locations), FINGERPRINT_DTYPE)
        records["key"] = _core_hashes(
            data, starts, split_locations, window_length, band_width
        )
        for name in SPAN_DTYPE.names:
            records[name] = split_locations[name]
        yield records


def to_structured_array(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Copy the columns named in `dtype` into a NumPy structured array."""
    records = np.empty(len(batch), dtype)
    for name in dtype.names:
        records[name] = batch[name]
    return records


def spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    """Convert spans to a record batch matching `SPAN_SCHEMA`."""
    return pa.record_batch({name: spans[name] for name in SPAN_DTYPE.names})


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["low"], spans["high"]))]
    is_new_text = (np.diff(spans["high"]) != 0) | (np.diff(spans["low"]) != 0)
    starts = (np.cumsum(np.concatenate([[0], is_new_text])) << 32) + spans["start"]
    max_ends = np.maximum.accumulate(starts + spans["size"])
    is_new_span = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    merged = spans[is_new_span]
    merged["size"] = max_ends[np.roll(is_new_span, -1)] - starts[is_new_span]
    return merged


def _prefix_classes(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return class ids that are equal iff the suffixes share their first `prefix_length` bytes."""
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(lcp < prefix_length)
    return classes


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def repeated_spans(
    texts: Texts, locations: np.ndarray, window_length: int
) -> np.ndarray:
    """Return the spans covered by windows that occur in at least two of the given segments.

    Sorts the suffixes starting at the anchors, and the reversed bytes preceding them. Two windows
    with anchor offset d are identical if they match for d bytes backwards and for the rest of their
    length forwards. The two longest common prefix (LCP) arrays answer this for every d.
    """
    band_width = count_anchor_offsets(window_length)
    data = texts.units.tobytes()
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    anchors = starts + locations["anchor"]
    order, forward_lcp = sort_suffixes(data, anchors, ends)
    matches_previous = forward_lcp > window_length - band_width
    has_match = matches_previous | np.roll(matches_previous, -1)
    order = order[has_match]
    forward_lcp = forward_lcp[has_match]
    locations = locations[order]
    starts = starts[order]
    anchors = anchors[order]
    ends = ends[order]
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, len(data) - starts
    )

    max_offsets = np.full(len(order), -1)
    min_offsets = np.full(len(order), band_width)
    for offset in range(band_width):
        rows = np.flatnonzero(
            (starts <= anchors - offset) & (anchors - offset + window_length <= ends)
        )
        forward_classes = np.cumsum(forward_lcp < window_length - offset)
        backward_classes = _prefix_classes(backward_order, backward_lcp, offset)
        rows = rows[
            _is_duplicated(forward_classes[rows] << 32 | backward_classes[rows])
        ]
        max_offsets[rows], min_offsets[rows] = offset, np.minimum(
            min_offsets[rows], offset
        )

    # All windows in a segment cover its anchor, so the repeated ones form one contiguous span.
    locations["start"] += locations["anchor"] - max_offsets
    locations["size"] = window_length + max_offsets - min_offsets
    return locations[max_offsets >= 0]
