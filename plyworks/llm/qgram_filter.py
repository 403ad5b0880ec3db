"""Approximate passage matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of m characters that occurs with at most k edits keeps at least
m + 1 - q(k + 1) of its q-grams, and these lie on k + 1 neighbouring diagonals. Shared q-grams are
counted in overlapping bands of diagonals, and only bands that reach this threshold are aligned.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plyworks.llm.arrays import (
    SPACE,
    CharacterLookupTable,
    Texts,
    expand_ranges,
    ngram_hashes,
    lengths_to_offsets,
)

# Separators for reference texts and documents. They never match a letter or each other.
_PASSAGE_GAP, _DOCUMENT_GAP = 0, 1

_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_PER_BATCH = 1 << 12


class MatchTolerance(NamedTuple):
    """Fuzzy matching thresholds, with lengths measured in characters after `normalise`.

    Each reference text is split into passages of `passage_chars` starting every `stride`
    characters, with the last passage aligned to the end of the text. A shorter text is a single
    passage, and texts under `min_chars` are skipped as too common. The edit budget is `error_rate`
    times the passage length, rounded down and capped so that at least one q-gram stays intact.
    """

    passage_chars: int = 64
    stride: int = 8
    min_chars: int = 24
    error_rate: float = 0.08
    q: int = 9

    def budget(self, length):
        """Return the maximum edit distance allowed for a passage of `length` characters."""
        return np.minimum(
            np.floor(length * self.error_rate).astype(np.int64), length // self.q - 1
        )


def fold_character(character: str) -> int:
    """Case-fold letters, keep digits and marks, and map all other characters to a space."""
    if unicodedata.category(character)[0] not in "LMN":
        return SPACE
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def normalise(texts: pa.Array, fold_table: CharacterLookupTable) -> Texts:
    """Normalise each text to case-folded words, each followed by a single space."""
    code_points = Texts.of_code_points(texts)
    return Texts(fold_table(code_points.units), code_points.offsets).single_spaced()


def banded_distances(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Align each column of `patterns` with any substring of the same column of `regions`.

    The band width is the difference in length plus one. Returns the minimum edit distance of an
    alignment ending on each diagonal, per column.
    """
    band_width = len(regions) - len(patterns) + 1
    distances = np.zeros((band_width, patterns.shape[1]), np.int16)
    for row, characters in enumerate(patterns):
        deletion_costs = distances[1:] + 1
        distances += regions[row : row + band_width] != characters
        np.minimum(distances[:-1], deletion_costs, out=distances[:-1])
        shift = 1
        while shift < band_width:
            np.minimum(
                distances[shift:], distances[:-shift] + shift, out=distances[shift:]
            )
            shift *= 2
    return distances


class PassageIndex:
    """Inverted q-gram index over the passages of a set of reference texts."""

    def __init__(self, references: pa.Array, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._fold = CharacterLookupTable(fold_character)
        self._most_edits = int(tolerance.budget(tolerance.passage_chars))
        self._band_step = 1 << (2 * self._most_edits).bit_length()
        texts = normalise(references, self._fold)
        lengths = texts.lengths - 1
        lengths[lengths < max(tolerance.min_chars, tolerance.q)] = 0
        self._known, offsets = texts.separated(_PASSAGE_GAP, tolerance.passage_chars)

        passage_lengths = np.minimum(lengths, tolerance.passage_chars)
        counts = np.where(
            lengths, -((passage_lengths - lengths) // tolerance.stride) + 1, 0
        )
        self._sources = np.repeat(np.arange(texts.size), counts)
        self._passage_counts = counts
        relative_starts = (
            expand_ranges(np.zeros_like(counts), counts) * tolerance.stride
        )
        self._starts = offsets[self._sources] + np.minimum(
            relative_starts, (lengths - passage_lengths)[self._sources]
        )
        self._ends = self._starts + passage_lengths[self._sources]
        min_hits = (
            passage_lengths + 1 - tolerance.q * (tolerance.budget(passage_lengths) + 1)
        )
        self._needed = np.repeat(min_hits.astype(np.int16), np.diff(offsets))

        # Keep the load factor low. Hash collisions only inflate counts, so they only cost time.
        positions = expand_ranges(
            offsets[:-1], np.maximum(lengths - tolerance.q + 1, 0)
        )
        self._shift = 32 - min(len(positions).bit_length() + 4, 23)
        slots = ngram_hashes(self._known, tolerance.q)[positions] >> self._shift
        slot_sizes = np.bincount(slots, minlength=1 << 32 - self._shift)
        self._is_used = slot_sizes > 0
        self._slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)
        self._positions = positions[np.argsort(slots, kind="stable")]

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text positions, reference positions) of shared q-grams in overlapping batches."""
        slots = ngram_hashes(text, self._tolerance.q) >> self._shift
        text_positions = np.flatnonzero(self._is_used.take(slots))
        slot_starts = self._slot_starts[slots[text_positions]]
        counts = self._slot_starts[slots[text_positions] + 1] - slot_starts
        cumulative_hits, start = np.cumsum(counts), 0
        overlap = self._tolerance.passage_chars + self._most_edits
        while start < len(text_positions):
            end = max(
                int(
                    np.searchsorted(
                        cumulative_hits, cumulative_hits[start] + _HITS_AT_ONCE
                    )
                ),
                start + overlap,
            )
            batch = slice(start, end + overlap)
            ref_positions = self._positions[
                expand_ranges(slot_starts[batch], counts[batch])
            ]
            yield np.repeat(text_positions[batch], counts[batch]), ref_positions
            start = end

    def _candidates(
        self, text_positions: np.ndarray, ref_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return passages that meet the q-gram threshold in a band, and its first diagonal."""
        step = self._band_step
        origin = len(self._known) + self._band_step
        bands, offsets = np.divmod(text_positions - ref_positions + origin, step)
        hits = bands << 32 | ref_positions
        hits = np.sort(
            np.concatenate([hits, hits[offsets < self._most_edits] - (1 << 32)])
        )

        last_hit_idx = np.arange(len(hits)) + self._needed[hits & 0xFFFFFFFF] - 1
        extents = hits.take(last_hit_idx, mode="clip") - hits + self._tolerance.q
        meets_threshold = (last_hit_idx < len(hits)) & (
            extents <= self._tolerance.passage_chars
        )
        bands, starts = np.divmod(hits[meets_threshold], 1 << 32)
        first_passages = np.searchsorted(self._ends, starts + extents[meets_threshold])
        counts = np.maximum(
            np.searchsorted(self._starts, starts, side="right") - first_passages, 0
        )
        candidates = np.unique(expand_ranges(bands << 32 | first_passages, counts))
        bands, passages = np.divmod(candidates, 1 << 32)
        return passages, bands * step - origin

    def _verified(
        self, texts: Texts, passages: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield rows of (document, passage, edit distance) for candidates within their budget."""
        passage_lengths = (self._ends - self._starts)[passages]
        for length in np.unique(passage_lengths).tolist():
            same_length_idx = np.flatnonzero(passage_lengths == length)
            region_length = length + self._band_step + self._most_edits - 1
            for batch in np.array_split(
                same_length_idx, len(same_length_idx) // _ALIGNMENTS_PER_BATCH + 1
            ):
                starts = self._starts[passages[batch]]
                region_starts = starts + diagonals[batch]
                # Out-of-range indices at either end are clipped to the trailing separator.
                region_idx = (region_starts + np.arange(region_length)[:, None]).clip(
                    -1, len(texts.units) - 1
                )
                regions = texts.units[region_idx]
                distances = banded_distances(
                    self._known[starts + np.arange(length)[:, None]], regions
                )
                diagonal, column = np.nonzero(
                    distances <= self._tolerance.budget(length)
                )
                doc_idx = texts.owners(region_starts[column] + diagonal + length // 2)
                yield np.column_stack(
                    [doc_idx, passages[batch][column], distances[diagonal, column]]
                )

    def search(self, documents: pa.Array) -> np.ndarray:
        """Return sorted rows (document, reference, matched passages, total passages, min edits)."""
        gap = self._band_step + 2 * self._most_edits + 1
        texts = normalise(documents, self._fold).separated(_DOCUMENT_GAP, gap)
        rows = [np.zeros((0, 3), np.int64)]
        for hits in self._hits(texts.units):
            verified = self._verified(texts, *self._candidates(*hits))
            rows += (np.unique(batch, axis=0) for batch in verified)
        doc_idx, passages, distances = np.unique(np.concatenate(rows), axis=0).T
        is_first = np.diff(doc_idx << 32 | passages, prepend=-1) > 0
        doc_idx = doc_idx[is_first]
        distances = distances[is_first]
        ref_idx = self._sources[passages[is_first]]
        _, group_starts, match_counts = np.unique(
            doc_idx << 32 | ref_idx, return_index=True, return_counts=True
        )
        doc_idx = doc_idx[group_starts]
        ref_idx = ref_idx[group_starts]
        passage_counts = self._passage_counts[ref_idx]
        return np.column_stack(
            [
                doc_idx,
                ref_idx,
                match_counts,
                passage_counts,
                np.minimum.reduceat(distances, group_starts),
            ]
        )
