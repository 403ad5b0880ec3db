"""Match a lexicon against texts that may contain obfuscated words."""

import unicodedata
from collections.abc import Iterable, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from plyworks.llm.arrays import SPACE, CharacterLookupTable, Texts

# Substitutes for each Latin letter: Cyrillic and Greek homoglyphs, and leetspeak digits.
# "1" can stand for "i" or "l", so all three normalize to "i".
HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "вВβΒ8",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "іІιΙıӏlL1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# These symbols count as letters only inside a word. In "idiot!!" they are punctuation.
_IN_WORD_SUBSTITUTIONS = {"@": "a", "$": "s", "€": "e", "!": "i"}

_INVISIBLE = 0

# A term ending in this wildcard matches any word with that prefix.
WILDCARD = "*"


def _normalize_character(character: str) -> int:
    if character in _IN_WORD_SUBSTITUTIONS:
        return ord(character)
    if unicodedata.category(character) in ("Cf", "Mn"):
        return _INVISIBLE
    if character not in _HOMOGLYPH_TO_LETTER:
        character = unicodedata.normalize("NFKC", character)[0]
    character = _HOMOGLYPH_TO_LETTER.get(character, character).lower()[0]
    character = _HOMOGLYPH_TO_LETTER.get(character, character)
    return ord(character) if unicodedata.category(character)[0] in "LMN" else SPACE


class TextNormalizer:
    """Normalizes texts to plain lowercase words, each followed by a single space."""

    def __init__(self):
        self._table = CharacterLookupTable(_normalize_character)

    def __call__(self, texts: pa.Array) -> Texts:
        code_points = Texts.of_code_points(texts).separated(SPACE)
        units = self._table(code_points.units)
        invisible_indices = np.flatnonzero(units == _INVISIBLE)
        units = np.delete(units, invisible_indices)
        offsets = code_points.offsets - np.searchsorted(
            invisible_indices, code_points.offsets
        )

        symbol_indices = np.flatnonzero(
            np.isin(units, list(map(ord, _IN_WORD_SUBSTITUTIONS)), kind="sort")
        )
        run_ends = symbol_indices[np.diff(symbol_indices, append=-1) != 1]
        is_letter = (
            units[run_ends[np.searchsorted(run_ends, symbol_indices)] + 1] != SPACE
        )
        units[symbol_indices[~is_letter]] = SPACE
        for symbol, letter in _IN_WORD_SUBSTITUTIONS.items():
            units[symbol_indices[units[symbol_indices] == ord(symbol)]] = ord(letter)
        return Texts(units, offsets).single_spaced()

    def strings(self, texts: pa.Array) -> list[str]:
        """Return the normalized texts as a list of strings."""
        units, offsets = self(texts)
        joined = units.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in zip(offsets, offsets[1:])]


class TermMatcher:
    """An Aho-Corasick matcher for terms, with exception phrases in which matches are ignored."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        self._fold = TextNormalizer()
        self._term_count = len(terms)
        entries = [*terms, *exceptions]
        normalized = self._fold.strings(pa.array(entries, pa.binary()))
        patterns = [
            f" {words.rstrip() if entry.endswith(WILDCARD) else words}"
            for entry, words in zip(entries, normalized)
        ]
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index and term index, and each text's word count.

        Matches inside an exception phrase are excluded.
        """
        words = self._fold(texts)
        n_words = np.diff(
            np.searchsorted(np.flatnonzero(words.units == SPACE), words.offsets)
        )
        # The newline separator prevents a phrase from matching across two texts.
        delimited = words.separated(ord("\n")).separated(SPACE)
        joined = " " + delimited.units.tobytes().decode("utf-32-le")
        matches = self._automaton.iter(joined) if len(self._automaton) else ()
        ends, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        starts = ends + 1 - self._lengths[pattern_ids]
        is_term = pattern_ids < self._term_count

        order = np.lexsort((is_term, starts))
        max_exception_end = np.maximum.accumulate(np.where(is_term, -1, ends)[order])
        valid_matches = order[ends[order] > max_exception_end]
        return (
            delimited.owners(starts[valid_matches]),
            pattern_ids[valid_matches],
            n_words,
        )
