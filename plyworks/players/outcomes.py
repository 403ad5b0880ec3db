"""Time control, opening and outcome statistics from deduplicated game headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions import chess
from plyworks.functions.numbers import floor_to, floored_mean
from plyworks.functions.presence import all_not_null
from plyworks.operators.groups import share_within, top_per_group, with_overall_share
from plyworks.players.sides import (
    RATINGS,
    distinct_finished_games,
    distinct_games,
    game_sides,
    with_pair,
)

TIME_FORFEIT = "Time forfeit"


def _rated_results(headers: DataFrame, *columns: str) -> DataFrame:
    """Return distinct finished games where both ratings are non-null, adding `white_score`."""
    finished = headers.filter(all_not_null(*RATINGS)).filter(
        F.col("result").isin(*chess.FINISHED)
    )
    games = distinct_games(finished, "result", *RATINGS, *columns)
    return games.withColumn("white_score", chess.white_score(F.col("result")))


def time_control_mix(headers: DataFrame) -> DataFrame:
    """Compute the speed class, share of games and time forfeit rate per raw time control."""
    time_control = F.col("time_control")
    forfeit_count = F.count_if(F.col("termination") == TIME_FORFEIT)
    time_control_stats = (
        distinct_games(headers, "time_control", "termination")
        .fillna("", ["time_control"])
        .groupBy(time_control)
        .agg(
            F.count("*").alias("games"),
            (forfeit_count / F.count("*")).alias("forfeit_rate"),
        )
    )
    return with_overall_share(time_control_stats, "games").select(
        time_control,
        chess.base_seconds(time_control).alias("base_s"),
        chess.increment_seconds(time_control).alias("increment_s"),
        chess.speed_class(chess.base_seconds(time_control)).alias("speed"),
        "games",
        "share",
        "forfeit_rate",
    )


def outcome_cube(headers: DataFrame) -> DataFrame:
    """Compute win and draw rates by rating bucket, color and speed. Null marks a subtotal."""
    result = F.col("result")
    games = (
        distinct_games(headers, "result", "time_control", *RATINGS)
        .fillna(0, RATINGS)
        .withColumn(
            "speed", chess.speed_class(chess.base_seconds(F.col("time_control")))
        )
    )
    # Pre-aggregate at the finest grain, since the cube expands each input row eight times.
    base_counts = (
        game_sides(games)
        .groupBy(
            chess.rating_bucket(F.col("rating")).alias("elo_bucket"), "color", "speed"
        )
        .agg(
            F.count("*").alias("total_games"),
            F.count_if(chess.has_won(result, F.col("color"))).alias("wins"),
            F.count_if(result == chess.DRAW).alias("draws"),
        )
    )
    return (
        base_counts.cube("elo_bucket", "color", "speed")
        .agg(*(F.sum(name).alias(name) for name in ("total_games", "wins", "draws")))
        .withColumn("win_rate", F.col("wins") / F.col("total_games"))
        .withColumn("draw_rate", F.col("draws") / F.col("total_games"))
    )


def rating_gap_calibration(headers: DataFrame, bin_width: int = 50) -> DataFrame:
    """Compute White's actual score, expected score and mean squared error per rating gap bin."""
    rating_gap = F.col("white_elo").cast("long") - F.col("black_elo")
    return (
        _rated_results(headers)
        .withColumn("expected", chess.expected_score(rating_gap))
        .groupBy(floor_to(rating_gap, bin_width).alias("gap_from"))
        .agg(
            F.count("*").alias("games"),
            F.avg("white_score").alias("actual_score"),
            F.avg("expected").alias("expected_score"),
            F.avg((F.col("white_score") - F.col("expected")) ** 2).alias(
                "squared_error"
            ),
        )
    )


def top_openings(headers: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most played ECO codes per rating bucket, with White's mean score in each."""
    games_with_eco = headers.filter(~F.col("eco").isin("", "?"))
    mean_bucket = floored_mean(
        *(chess.rating_bucket(F.col(rating)) for rating in RATINGS)
    )
    openings = (
        _rated_results(games_with_eco, "eco")
        .groupBy(mean_bucket.cast("int").alias("mean_bucket"), "eco")
        .agg(F.count("*").alias("games"), F.avg("white_score").alias("white_score"))
        .withColumn("share", share_within("games", "mean_bucket"))
    )
    return top_per_group(
        openings, ["mean_bucket"], [F.desc("games"), "eco"], top_n
    ).select("mean_bucket", "place", "eco", "games", "share", "white_score")


def head_to_head(headers: DataFrame) -> DataFrame:
    """Compute each pair's head-to-head record. `player_a` is the name that sorts first."""
    a_score = F.col("a_score")
    return (
        with_pair(distinct_finished_games(headers, "played_at"))
        .groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(a_score == 1).alias("a_wins"),
            F.count_if(a_score == 0.5).alias("draws"),
            F.count_if(a_score == 0).alias("b_wins"),
            F.count_if(F.col("a_color") == chess.WHITE).alias("a_as_white"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )
