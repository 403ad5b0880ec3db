"""Reports on evaluation loss by time pressure, player and game phase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import chess
from plyworks.functions.numbers import bucket_lower_bound, floor_div, is_finite
from plyworks.functions.presence import is_non_empty, all_not_null
from plyworks.operators.distributions import distribution, with_rank
from plyworks.operators.groups import top_per_group
from plyworks.operators.sequences import adjacent_values
from plyworks.players.sides import with_mover, with_named_mover

# Bucket boundaries, in seconds, for remaining time and thinking time. The first bucket starts at 0.
CLOCK_BANDS_S = (10, 30, 60, 180, 600)
THINKING_BANDS_S = (2, 5, 10, 20, 40, 80)


def with_loss(moves: DataFrame) -> DataFrame:
    """Filter to moves with a finite `eval_gain` and add `loss` (in pawns) and `is_blunder`."""
    return (
        moves.filter(is_finite(F.col("eval_gain")))
        .withColumn("loss", chess.move_loss(F.col("eval_gain"), F.col("color")))
        .withColumn("is_blunder", F.col("loss") >= chess.BLUNDER_PAWNS)
    )


def _aggregate_errors(moves: DataFrame, *keys: Column) -> DataFrame:
    return (
        with_loss(with_mover(moves).filter(all_not_null("rating")))
        .groupBy(chess.rating_bucket(F.col("rating")).alias("elo_bucket"), *keys)
        .agg(
            F.count("*").alias("moves"),
            F.count_if("is_blunder").alias("blunders"),
            (F.count_if("is_blunder") / F.count("*")).alias("blunder_rate"),
            F.avg("loss").alias("mean_loss"),
        )
    )


def time_pressure_errors(
    moves: DataFrame, bounds_s: Sequence[int] = CLOCK_BANDS_S
) -> DataFrame:
    """Compute blunder rate and mean loss by the mover's rating bucket and remaining-time bucket."""
    bucket = bucket_lower_bound(F.col("clock_s"), bounds_s).alias("clock_from_s")
    return _aggregate_errors(moves.filter(all_not_null("clock_s")), bucket)


def thinking_time_payoff(
    moves: DataFrame, bounds_s: Sequence[int] = THINKING_BANDS_S
) -> DataFrame:
    """Compute blunder rate and mean loss by rating bucket, game phase and thinking-time bucket.

    Phases are reported separately because opening moves are both fast and accurate. Negative times
    are excluded: they mean that the player was given extra time, not that the move was fast.
    """
    timed_moves = moves.filter(all_not_null("move_number") & (F.col("thinking_s") >= 0))
    bucket = bucket_lower_bound(F.col("thinking_s"), bounds_s).alias("thinking_from_s")
    return _aggregate_errors(
        timed_moves, chess.game_phase(F.col("move_number")).alias("phase"), bucket
    )


def player_accuracy(moves: DataFrame) -> DataFrame:
    """Each player's losses and median thinking time, ranked by blunder rate within their level."""
    scored_moves = with_loss(
        with_named_mover(moves).filter(all_not_null("rating", "thinking_s"))
    )
    sum_cols = {
        "buckets": chess.rating_bucket(F.col("rating")),
        "loss": F.col("loss"),
        "blunders": F.col("is_blunder").cast("int"),
    }
    move_count = F.col("n")
    players = distribution(
        scored_moves, ["player"], "thinking_s", [50], sum_cols
    ).select(
        "player",
        F.floor(F.col("buckets") / move_count).alias("mean_bucket"),
        move_count.alias("moves"),
        (F.col("loss") / move_count).alias("mean_loss"),
        (F.col("blunders") / move_count).alias("blunder_rate"),
        F.col("p50").alias("median_thinking_s"),
    )
    return with_rank(
        players,
        ["mean_bucket"],
        F.col("blunder_rate"),
        slice_width=1e-4,
        name="peer_rank",
    )


def turning_points(moves: DataFrame) -> DataFrame:
    """Find the ply in each game with the largest evaluation loss relative to the preceding ply.

    Ties go to the earliest ply. Plies with conflicting evaluations or no predecessor are skipped.
    """
    ply_no, color = F.col("ply_no"), F.col("color")
    evaluated_moves = (
        with_mover(moves.filter(all_not_null("move_number")))
        .filter(is_non_empty("game_id") & is_finite(F.col("eval")))
        .withColumn(
            "ply_no",
            F.col("move_number").cast("long") * 2 - (color == chess.WHITE).cast("int"),
        )
    )
    eval_drop = F.col("before").cast("double") - F.col("after").cast("double")
    losses = (
        adjacent_values(evaluated_moves, ["game_id"], "ply_no", "eval")
        .withColumn("color", chess.color_of_ply(ply_no))
        .withColumn("loss", chess.to_player_perspective(eval_drop, color))
        .filter(F.col("loss") > 0)
    )
    return top_per_group(
        losses, ["game_id"], [F.desc("loss"), ply_no], places=1
    ).select(
        "game_id",
        floor_div(ply_no + 1, 2).cast("int").alias("move_number"),
        color,
        F.col("before").alias("eval_before"),
        F.col("after").alias("eval_after"),
        "loss",
    )


def advantage_conversion(moves: DataFrame, winning_pawns: float = 3.0) -> DataFrame:
    """Aggregate game outcomes by rating bucket for players who reached a winning position."""
    evaluation = F.col("eval")
    color = F.col("color")
    result = F.col("result")
    winning_chances = (
        with_mover(moves)
        .filter(all_not_null("rating", "move_number"))
        .filter(is_non_empty("game_id") & result.isin(*chess.FINISHED))
        .filter(
            is_finite(evaluation)
            & (chess.to_player_perspective(evaluation, color) >= winning_pawns)
        )
        .groupBy("game_id", color, "rating", result)
        .agg(F.min("move_number").alias("first_move"))
    )
    points = chess.score(result, color)
    return winning_chances.groupBy(
        chess.rating_bucket(F.col("rating")).alias("elo_bucket")
    ).agg(
        F.count("*").alias("chances"),
        F.count_if(points == 1).alias("wins"),
        F.count_if(points == 0.5).alias("draws"),
        F.count_if(points == 0).alias("losses"),
        (F.count_if(points == 1) / F.count("*")).alias("conversion_rate"),
        F.avg("first_move").alias("mean_first_move"),
    )
