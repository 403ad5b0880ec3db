"""Chess constants and column expressions for colors, results, ratings and time controls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.numbers import floor_div, number_or_zero

WHITE = "White"
BLACK = "Black"
COLORS = (WHITE, BLACK)

# PGN result tokens.
WHITE_WINS = "1-0"
BLACK_WINS = "0-1"
DRAW = "1/2-1/2"
UNFINISHED = "*"
FINISHED = (WHITE_WINS, BLACK_WINS, DRAW)
RESULT_TOKENS = (*FINISHED, UNFINISHED)

# The time control of a game played without clocks.
UNTIMED = "-"

# Base times, in seconds, of the named speed classes.
RAPID_BASE_S = (600, 900)
CLASSICAL_BASE_S = (1800,)

# Minimum evaluation loss, in pawns, for a move to count as a blunder.
BLUNDER_PAWNS = 2

LAST_OPENING_MOVE = 12
LAST_MIDDLEGAME_MOVE = 40


def by_color(color: Column, white_value: Column, black_value: Column) -> Column:
    """Select a value by color; null unless the color is exactly White or Black."""
    return F.when(color == WHITE, white_value).when(color == BLACK, black_value)


def color_of_ply(ply_no: Column) -> Column:
    """Return White for odd 1-based ply numbers and Black for even ones."""
    return F.when(ply_no % 2 != 0, WHITE).otherwise(BLACK)


def game_phase(move_number: Column) -> Column:
    """Classify a move as `opening`, `middlegame` or `endgame` by move number only."""
    return (
        F.when(move_number <= LAST_OPENING_MOVE, "opening")
        .when(move_number <= LAST_MIDDLEGAME_MOVE, "middlegame")
        .otherwise("endgame")
    )


def rating_bucket(rating: Column, width: int = 100) -> Column:
    """Return a rating's bucket index, e.g. 15 for 1549 at the default width."""
    return floor_div(rating, width).cast("int")


def base_seconds(time_control: Column) -> Column:
    """Parse the base time from a time control such as `600+5`; 0 if untimed or malformed."""
    return number_or_zero(F.substring_index(time_control, "+", 1))


def increment_seconds(time_control: Column) -> Column:
    """Parse the increment from a time control such as `600+5`; 0 if missing or malformed."""
    return number_or_zero(F.regexp_extract(time_control, r"\+([^+]*)", 1))


def speed_class(base_s: Column) -> Column:
    """Classify a base time as `Rapid` or `Classical`; '' for any other value."""
    return (
        F.when(base_s.isin(*RAPID_BASE_S), "Rapid")
        .when(base_s.isin(*CLASSICAL_BASE_S), "Classical")
        .otherwise("")
    )


def has_won(result: Column, color: Column) -> Column:
    """Check whether a color won. Never null: draws, unfinished games and invalid results are false."""
    return F.coalesce(
        by_color(color, result == WHITE_WINS, result == BLACK_WINS), F.lit(False)
    )


def white_score(result: Column) -> Column:
    """Return White's score (1, 0.5 or 0); null for an unfinished game."""
    return (
        F.when(result == WHITE_WINS, 1.0)
        .when(result == DRAW, 0.5)
        .when(result == BLACK_WINS, 0.0)
    )


def score(result: Column, color: Column) -> Column:
    """Return the given color's score (1, 0.5 or 0); null for an unfinished game."""
    white_points = white_score(result)
    return by_color(color, white_points, 1 - white_points)


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score of a player rated `rating_diff` above the opponent."""
    return 1 / (1 + F.pow(F.lit(10.0), -rating_diff / 400))


def to_player_perspective(evaluation: Column, color: Column) -> Column:
    """Convert an evaluation or evaluation delta from White's perspective to the given color's."""
    return by_color(color, evaluation, -evaluation)


def move_loss(eval_gain: Column, color: Column) -> Column:
    """Return the player's evaluation loss in pawns; 0 if the move held or improved the position."""
    return F.greatest(
        F.lit(0.0), -to_player_perspective(eval_gain.cast("double"), color)
    )
