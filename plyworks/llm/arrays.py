"""Flat-array text utilities for vectorised processing of document batches."""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

SPACE = ord(" ")

_UNSET = np.iinfo(np.uint32).max


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for every start and count."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Iterate over `data[start:end]` for every pair of bounds."""
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of every n-gram of `width` units by repeatedly doubling the window."""
    hashes = (units + np.uint32(1)) * np.uint32(0x9E3779B1)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        left = hashes[:-step]
        hashes = (left ^ (left >> 15)) * np.uint32(0x85EBCA6B) + hashes[step:]
        window_size += step
    return hashes


def slice_hashes(units: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit multilinear hash of the `width` bytes at each start offset."""
    words = np.zeros((len(starts), (width + 3) // 4), "<u4")
    words.view(np.uint8)[:, :width] = sliding_window_view(units, width)[starts]
    return words @ mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64))


def prefix_sort_keys(
    padded_data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each slice's prefix (up to seven bytes) and its length into an order-preserving integer.

    The data must extend at least eight bytes past the last slice.
    """
    words = np.ndarray(len(padded_data) - 7, dtype=">u8", buffer=padded_data, strides=1)
    prefix_lengths = np.minimum(ends - starts, 7).astype(np.uint64)
    unused_bits = 56 - 8 * prefix_lengths
    return words[starts] >> 8 >> unused_bits << unused_bits << 8 | prefix_lengths


class Texts(NamedTuple):
    """Concatenated texts as bytes or code points; text i is `units[offsets[i]:offsets[i + 1]]`."""

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Texts":
        """Create a zero-copy view of the bytes of a string or binary array without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        units = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(units, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> "Texts":
        """Decode a UTF-8 binary array to code points, replacing invalid sequences with U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        units = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        return cls(units, lengths_to_offsets([len(text) for text in decoded]))

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text, in units."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array. The units must be bytes."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.units)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def separated(self, separator: int, count: int = 1) -> "Texts":
        """Append `count` copies of `separator` to each text."""
        units = np.insert(self.units, np.repeat(self.offsets[1:], count), separator)
        return Texts(units, self.offsets + count * np.arange(self.size + 1))

    def single_spaced(self) -> "Texts":
        """Normalise spacing to exactly one space after each word and none elsewhere."""
        units, offsets = self.separated(SPACE)
        is_extra = units == SPACE
        is_extra[1:] &= is_extra[:-1].copy()
        return Texts(
            units[~is_extra],
            offsets - np.searchsorted(np.flatnonzero(is_extra), offsets),
        )

    def words(self) -> tuple["Texts", np.ndarray]:
        """Split on ASCII whitespace; return the space-terminated words and each text's word count."""
        is_control_space = (self.units >= 0x09) & (self.units <= 0x0D)
        normalised = self.units.copy()
        normalised[is_control_space] = SPACE
        units, offsets = Texts(normalised, self.offsets).single_spaced()
        word_offsets = np.concatenate([[0], np.flatnonzero(units == SPACE) + 1])
        return Texts(units, word_offsets), np.diff(
            np.searchsorted(word_offsets, offsets)
        )


class CharacterLookupTable:
    """Applies a per-character function to arrays of code points, caching each character's result."""

    def __init__(self, func: Callable[[str], int]):
        self._rule = func
        self._values = np.full(sys.maxunicode + 1, _UNSET, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.max(initial=0) < _UNSET:
            return values
        for code_point in np.unique(code_points[values == _UNSET]).tolist():
            self._values[code_point] = self._rule(chr(code_point))
        return self._values.take(code_points)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, list_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists by `list_indices`, which must be non-decreasing."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping, in a forest where roots are their own parents."""
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents
