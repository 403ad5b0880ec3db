"""Column expressions that parse plies (half-moves) and their annotations from movetext.

Every function accepts both raw, line-wrapped movetext and single-line movetext.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.chess import BLACK, WHITE
from plyworks.functions.numbers import PGN_NUMBER
from plyworks.functions.pgn import RESULT_PATTERN

# Patterns for the parts of an annotated ply, e.g. `12... Nf6 { [%eval -0.35] [%clk 0:09:55] }`.
LABEL = r"\d{1,9}\.+"
EVAL = r"-?\d{1,9}(?:\.\d+)?"
CLOCK = r"\d{1,4}:\d{1,4}:\d{1,4}"
_ANNOTATED_PLY = rf"{LABEL}\s+\S+\s+\{{\s+\[%eval\s+{EVAL}\]\s+\[%clk\s+{CLOCK}\]\s+\}}"

# In binary floating point 2.3 - 0.3 is less than 2, so thresholds are compared as decimals.
EXACT_EVAL = "decimal(37, 27)"

# Each match resumes where the previous one ended (\G) and skips whitespace, comments, labels
# and results, so a word inside a comment is never matched as a ply. Repeated groups are
# possessive, which keeps Java's regex engine from recursing on long inputs.
_COMMENT = r"\{[^}]*\}?"
_NON_PLY_TOKEN = rf"{_COMMENT}|(?:\d+\.+|{RESULT_PATTERN})(?![^\s{{])"
_SKIP_TO_NEXT_PLY = rf"\G\s*+(?:(?:{_NON_PLY_TOKEN})\s*)*+"
_PLY_WITH_COMMENT = rf"{_SKIP_TO_NEXT_PLY}([^\s{{]+(?:\s*{_COMMENT})?)"
_BARE_MOVE = rf"{_SKIP_TO_NEXT_PLY}(?=[^\s{{])((?:[?!]*+[^\s{{?!]+)*+)[?!]*"


def label_number(label: Column) -> Column:
    """Parse the move number from text that starts with a label such as `12.` or `12...`."""
    return F.substring_index(label, ".", 1).cast("int")


def is_black_label(label: Column) -> Column:
    """Check whether the leading label has multiple dots (Black) rather than one (White)."""
    return F.substr(label, F.instr(label, ".") + 1, F.lit(1)) == "."


def label_color(label: Column) -> Column:
    """Return the color indicated by the leading label."""
    return F.when(is_black_label(label), BLACK).otherwise(WHITE)


def clock_seconds(clock: Column) -> Column:
    """Convert an `H:MM:SS` clock to seconds."""
    hours = F.substring_index(clock, ":", 1).cast("int")
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).cast("int")
    seconds = F.substring_index(clock, ":", -1).cast("int")
    return (hours * 60 + minutes) * 60 + seconds


def _contains_eval(movetext: Column) -> Column:
    """Check for `[%eval` as a cheap prefilter, so unanalysed games skip the full ply regex."""
    return movetext.rlike(r"\[%eval")


def has_annotated_ply(movetext: Column) -> Column:
    """Check whether any ply has a numeric evaluation followed by a clock."""
    return _contains_eval(movetext) & movetext.rlike(_ANNOTATED_PLY)


def annotated_ply_texts(movetext: Column) -> Column:
    """Extract the text of each annotated ply, in order."""
    matches = F.regexp_extract_all(movetext, F.lit(_ANNOTATED_PLY), 0)
    return F.when(_contains_eval(movetext), matches).otherwise(F.array())


def annotated_ply_fields(ply: Column) -> dict[str, Column]:
    """Parse an element of `annotated_ply_texts` into columns, keyed by name.

    eval is in pawns from White's perspective, and clock_s is the time remaining after the move.
    The format has already been validated, so numbers are extracted by delimiter alone.
    """

    def extract_number(
        prefix: str, nth_from_end: int, suffix: str, data_type: str = "int"
    ) -> Column:
        rest = F.substring_index(ply, prefix, -nth_from_end)
        return F.substring_index(rest, suffix, 1).cast(data_type)

    hours = extract_number("%clk", 1, ":")
    minutes = extract_number(":", 2, ":")
    seconds = extract_number(":", 1, "]")
    return {
        "move_number": label_number(ply),
        "color": label_color(ply),
        "san": F.regexp_extract(ply, r"\s(\S+)", 1),
        "eval": extract_number("%eval", 1, "]", "double"),
        "clock_s": (hours * 60 + minutes) * 60 + seconds,
    }


def mate_score_count(movetext: Column) -> Column:
    """Count the evaluations that are mate scores rather than pawn values."""
    return F.regexp_count(movetext, F.lit(r"\[%eval\s+#"))


def bare_moves(movetext: Column) -> Column:
    """Extract every ply, annotated or not, with trailing `?` and `!` stripped."""
    return F.regexp_extract_all(movetext, F.lit(_BARE_MOVE), 1)


def plies_with_comments(movetext: Column) -> Column:
    """Extract every ply along with the comment directly following it, if any."""
    return F.regexp_extract_all(movetext, F.lit(_PLY_WITH_COMMENT), 1)


def ply_move_text(ply_with_comment: Column) -> Column:
    """Extract the raw move from an element of `plies_with_comments`."""
    return F.regexp_extract(ply_with_comment, r"\A[^\s{]+", 0)


def _extract_comment_value(
    ply_with_comment: Column, command: str, pattern: str
) -> Column:
    """Extract `pattern`'s capture group from the comment's first `[%command ...]`; null if no match."""
    comment = F.substr(ply_with_comment, F.instr(ply_with_comment, "{"))
    return F.nullif(
        F.regexp_extract(comment, rf"\[%{command}\s+(?:{pattern}\])?", 1), F.lit("")
    )


def comment_eval(ply_with_comment: Column, data_type: str = "double") -> Column:
    """Parse a comment's evaluation in pawns, allowing a leading `+`."""
    return _extract_comment_value(
        ply_with_comment, "eval", rf"({PGN_NUMBER}(?:\.\d+)?)"
    ).cast(data_type)


def comment_mate(ply_with_comment: Column) -> Column:
    """Parse N from a comment's mate score `#N`; negative when Black mates."""
    mate = _extract_comment_value(ply_with_comment, "eval", f"#({PGN_NUMBER})").cast(
        "int"
    )
    return F.when(ply_with_comment.contains("#"), mate)


def comment_clock(ply_with_comment: Column) -> Column:
    """Extract a comment's clock as a string, dropping fractional seconds."""
    return _extract_comment_value(ply_with_comment, "clk", rf"({CLOCK})(?:\.\d+)?")
