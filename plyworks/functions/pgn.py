"""Column expressions that parse tags and movetext from a single game's PGN."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.chess import RESULT_TOKENS
from plyworks.functions.numbers import number_or_zero, try_parse

GAME_START = "[Event "
RESULT_PATTERN = "|".join(re.escape(token) for token in RESULT_TOKENS)

_TAG_LINE = r'(?md)^\[(\w+ "[^"\n]*)"'
_FIRST_MOVE = "\n1."
_DATE_AND_TIME = r"(?!0000)\d{4}\.\d\d\.\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_game(pgn: Column) -> Column:
    """Check whether the text starts with an Event tag; false for null, blank or non-PGN text."""
    return pgn.isNotNull() & pgn.startswith(GAME_START)


def tag(pgn: Column, name: str) -> Column:
    """Extract the value of the first tag with exactly this name; '' if there is none."""
    # A literal newline lets the regex engine skip ahead; `^` would be tested at every position.
    line_start = r"\A" if name == "Event" else r"\n"
    return F.regexp_extract(pgn, rf'{line_start}\[{re.escape(name)} "([^"\n]*)"', 1)


def number_tag(pgn: Column, name: str) -> Column:
    """Parse a numeric tag such as a rating or rating change; 0 if missing or malformed."""
    return number_or_zero(tag(pgn, name))


def tag_lines(pgn: Column) -> Column:
    """Extract all tags in order, including duplicates. Parse with `tag_name` and `tag_value`."""
    return F.regexp_extract_all(pgn, F.lit(_TAG_LINE), 1)


def tag_name(tag_line: Column) -> Column:
    """Extract the name from an element of `tag_lines`."""
    return F.substring_index(tag_line, " ", 1)


def tag_value(tag_line: Column) -> Column:
    """Extract the value from an element of `tag_lines`."""
    return F.substring_index(tag_line, '"', -1)


def game_id(pgn: Column) -> Column:
    """Extract the last path segment of the URL in the Site tag."""
    return F.substring_index(tag(pgn, "Site"), "/", -1)


def played_at(pgn: Column) -> Column:
    """Parse the UTCDate and UTCTime tags into a timestamp; null unless both are valid."""
    raw_timestamp = F.concat_ws(" ", tag(pgn, "UTCDate"), tag(pgn, "UTCTime"))
    iso = F.translate(try_parse(raw_timestamp, _DATE_AND_TIME, "string"), ".", "-")
    return F.concat(iso, F.lit("Z")).try_cast("timestamp")


def movetext(pgn: Column) -> Column:
    """Extract the raw text from the first line starting with `1.` onwards; '' if there is none."""
    moves = F.substr(pgn, F.instr(pgn, _FIRST_MOVE) + 1)
    return F.when(pgn.contains(_FIRST_MOVE), moves).otherwise("")


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    # Patterns that rarely match are faster than one that rewrites every space.
    trimmed = F.trim(F.regexp_replace(text, r"[\t-\r]", " "))
    return F.when(
        trimmed.contains("  "), F.regexp_replace(trimmed, "  +", " ")
    ).otherwise(trimmed)


def ends_with_result(pgn: Column) -> Column:
    """Check whether the game ends with a result token, which a truncated game lacks."""
    # Skip to the last non-whitespace character so the lookbehind runs only once.
    return pgn.rlike(rf"(?s)\A(?>.*\S)(?<=\s(?:{RESULT_PATTERN}))")
