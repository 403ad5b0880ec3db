"""Exact character, word and line counts used as inputs to the text quality rules."""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from plyworks.llm.arrays import CharacterLookupTable, Texts, to_struct_array
from plyworks.llm.frames import map_texts

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_letters": "letters and combining marks",
    "n_cased": "letters that have an upper and a lower case",
    "n_capitals": "upper-case letters",
    "n_exclamations": "exclamation and question marks",
    "n_bare_words": "words that end in neither an ASCII digit nor ASCII punctuation",
    "n_short_words": "bare words of at most three bytes, which stand in for function words",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words equal to the word before",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

_REPEAT_WINDOW = 8
_CLASSES = _BLANK, _SYMBOL, _EXCLAMATION, _CAPITAL, _SMALL, _CASELESS, _OTHER = range(7)


def _character_class(character: str) -> int:
    for chars, char_class in (
        (" \t\n\v\f\r", _BLANK),
        ("#*$%&|<>", _SYMBOL),
        ("!?", _EXCLAMATION),
    ):
        if character in chars:
            return char_class
    category = unicodedata.category(character)
    if category[0] not in "LM":
        return _OTHER
    return {"Lu": _CAPITAL, "Ll": _SMALL}.get(category, _CASELESS)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Map each distinct value to a dense integer code."""
    return values.dictionary_encode().indices.to_numpy()


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(first.astype(np.int64) << 32 | second))


def _count_distinct(
    codes: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the distinct codes in each text, assuming no code is shared between texts."""
    row_by_code = np.zeros(codes.max(initial=-1) + 1, np.int64)
    row_by_code[codes] = row_indices
    return np.bincount(row_by_code, minlength=num_rows)


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window.

    Codes are specific to each text, so a window that crosses a text boundary is always unique.
    """
    starts, width = np.arange(len(codes)), 1
    is_covered = np.zeros(len(codes), bool)
    while True:
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        if width == _REPEAT_WINDOW:
            break
        # A window can repeat only if every half-width window inside it also repeats.
        is_contiguous = starts[width:] == starts[:-width] + width
        codes = _encode_pairs(
            codes[:-width][is_contiguous], codes[width:][is_contiguous]
        )
        starts = starts[:-width][is_contiguous]
        width = 2 * width
    for offset in range(width):
        is_covered[starts + offset] = True
    return is_covered


def _character_signals(
    chunk: pa.Array, classes: CharacterLookupTable
) -> dict[str, np.ndarray]:
    texts = Texts.of_code_points(chunk)
    bins = np.repeat(np.arange(texts.size) * len(_CLASSES), texts.lengths) + classes(
        texts.units
    )
    counts = (
        np.bincount(bins, minlength=texts.size * len(_CLASSES))
        .reshape(texts.size, -1)
        .T
    )
    return {
        "word_chars": texts.lengths - counts[_BLANK],
        "n_symbols": counts[_SYMBOL],
        "n_letters": counts[_CAPITAL] + counts[_SMALL] + counts[_CASELESS],
        "n_cased": counts[_CAPITAL] + counts[_SMALL],
        "n_capitals": counts[_CAPITAL],
        "n_exclamations": counts[_EXCLAMATION],
    }


def _word_signals(chunk: pa.Array) -> dict[str, np.ndarray]:
    words, n_words = Texts.of_bytes(chunk).words()
    row_indices = np.repeat(np.arange(len(chunk)), n_words)
    count_per_row = partial(np.bincount, minlength=len(chunk))
    codes = _encode_pairs(row_indices, _dictionary_encode(words.to_arrow()))
    last_byte = words.units[words.offsets[1:] - 2]
    is_bare = (last_byte >= 0x80) | ((last_byte | 0x20) >= ord("a")) & (
        (last_byte | 0x20) <= ord("z")
    )
    top_word_counts = np.zeros(len(chunk), np.int64)
    np.maximum.at(top_word_counts, row_indices, np.bincount(codes)[codes])
    return {
        "n_words": n_words,
        "n_bare_words": count_per_row(row_indices[is_bare]),
        "n_short_words": count_per_row(row_indices[is_bare & (words.lengths - 1 <= 3)]),
        "n_distinct_words": _count_distinct(codes, row_indices, len(chunk)),
        "n_top_word": top_word_counts,
        "n_stutters": count_per_row(row_indices[1:][codes[1:] == codes[:-1]]),
        "n_repeat_words": count_per_row(row_indices[_in_repeated_window(codes)]),
    }


def _line_signals(chunk: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(chunk, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = _encode_pairs(
        row_indices, _dictionary_encode(lines.flatten().filter(has_word))
    )
    n_lines = np.bincount(row_indices, minlength=len(chunk))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct(codes, row_indices, len(chunk)),
    }


def _compute_signals(classes: CharacterLookupTable, chunk: pa.Array) -> pa.Array:
    signals = (
        _character_signals(chunk, classes) | _word_signals(chunk) | _line_signals(chunk)
    )
    return to_struct_array(**{name: signals[name] for name in SIGNALS})


def text_signals(text: Column) -> Column:
    """Return a struct column of all `SIGNALS` for the full text, which must not be null."""
    result_type = ", ".join(f"{name} long" for name in SIGNALS)
    return map_texts(
        text,
        lambda: partial(_compute_signals, CharacterLookupTable(_character_class)),
        result_type,
    )
