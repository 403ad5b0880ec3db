"""Per-player views of games and moves. A side is one row per game and player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import BLACK, COLORS, FINISHED, WHITE, by_color, score
from plyworks.functions.presence import is_non_empty, all_not_null

# Maps each side column to its source game columns for White and for Black.
_SIDE_COLUMNS = {
    "player": ("white", "black"),
    "opponent": ("black", "white"),
    "rating": ("white_elo", "black_elo"),
    "opponent_rating": ("black_elo", "white_elo"),
    "elo_bucket": ("white_bucket", "black_bucket"),
    "rating_diff": ("white_rating_diff", "black_rating_diff"),
}

RATINGS = _SIDE_COLUMNS["rating"]
RATING_DIFFS = _SIDE_COLUMNS["rating_diff"]

# Chronological sort key for a player's rated sides, with deterministic tie-breakers.
SIDE_ORDER = ("played_at", "game_id", "is_black")


def _with_side_columns(df: DataFrame) -> DataFrame:
    available_cols = set(df.columns)
    return df.withColumns(
        {
            name: by_color(F.col("color"), F.col(white_col), F.col(black_col))
            for name, (white_col, black_col) in _SIDE_COLUMNS.items()
            if {white_col, black_col} <= available_cols
        }
    )


def game_sides(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one per `color`, in a single scan.

    Adds `player`, `opponent`, `rating`, `opponent_rating`, `elo_bucket` and `rating_diff` when
    their source columns are present.
    """
    return _with_side_columns(games.withColumn("color", F.explode(F.lit(list(COLORS)))))


def named_sides(games: DataFrame) -> DataFrame:
    """Return the sides with a non-empty player name."""
    return game_sides(games).filter(is_non_empty("player"))


def with_mover(moves: DataFrame) -> DataFrame:
    """Filter to moves with a valid color and add the moving `player` and their `rating`."""
    return _with_side_columns(moves.filter(F.col("color").isin(*COLORS)))


def with_named_mover(moves: DataFrame) -> DataFrame:
    """Apply `with_mover` and keep only moves with a non-empty player name."""
    return with_mover(moves).filter(is_non_empty("player"))


def distinct_games(headers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate games. Only `game_id` and the given columns are read and shuffled."""
    return headers.select("game_id", *columns).distinct()


def distinct_finished_games(headers: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated finished games between two different, named players."""
    has_two_players = (
        is_non_empty("white")
        & is_non_empty("black")
        & (F.col("white") != F.col("black"))
    )
    finished = headers.filter(has_two_players & F.col("result").isin(*FINISHED))
    return distinct_games(finished, "white", "black", "result", *columns)


def with_pair(games: DataFrame) -> DataFrame:
    """Add a color-independent pair key, `player_a` and `player_b`, sorted by name.

    `a_color` and `a_score` refer to `player_a`.
    """
    a_color = F.when(F.col("white") < F.col("black"), WHITE).otherwise(BLACK)
    return games.withColumns(
        {
            "player_a": F.least("white", "black"),
            "player_b": F.greatest("white", "black"),
            "a_color": a_color,
            "a_score": score(F.col("result"), a_color),
        }
    )


def rated_sides(games: DataFrame) -> DataFrame:
    """Return named sides with a timestamp and a rating, adding the post-game `new_rating`.

    A null rating change is treated as 0.
    """
    return (
        named_sides(games.filter(all_not_null("played_at")))
        .filter(all_not_null("rating"))
        .fillna(0, ["rating_diff"])
        .withColumn("new_rating", F.col("rating").cast("long") + F.col("rating_diff"))
        .withColumn("is_black", F.col("color") == BLACK)
    )


def distinct_rated_sides(headers: DataFrame) -> DataFrame:
    """Deduplicate games, then apply `rated_sides`."""
    columns = ("played_at", "white", "black", *RATINGS, *RATING_DIFFS)
    return rated_sides(distinct_games(headers, *columns))
