"""Minimal perfect hashing of 128-bit keys with cascading bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into a bit array. Keys without a collision set their bit, and
colliding keys move to the next level. A key's slot is its rank: the number of preceding set bits.
"""

from typing import NamedTuple

import numpy as np

from plyworks.llm.arrays import lengths_to_offsets, mix64

_WORD_BITS = 64
_BITS_PER_KEY = 2


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """Level sizes, all levels packed into 64-bit words, and the set-bit count before each word."""

    level_sizes: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Map n distinct keys, each a row of two uint64 values, to slots 0 to n - 1."""
        levels = []
        while len(keys):
            size = (_BITS_PER_KEY * len(keys) // _WORD_BITS + 1) * _WORD_BITS
            positions = _positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            is_placed = levels[-1][positions]
            if not is_placed.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct.")
            keys = keys[~is_placed]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        words = np.packbits(bits, bitorder="little").view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
        return cls(np.array([len(level) for level in levels], np.int64), words, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to another key's slot, or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            if not len(pending):
                break
            word_idx, bit_idx = np.divmod(
                level_offset + _positions(keys[pending], level, size), _WORD_BITS
            )
            words = self.words[word_idx]
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = words & bit_mask != 0
            slots[pending[is_set]] = (
                self.ranks[word_idx] + np.bitwise_count(words & bit_mask - 1)
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots
