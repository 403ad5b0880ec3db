"""Screening for engine use and match fixing.

A player who copies an engine's moves has a lower evaluation loss than similarly rated players, and
spends about as long on easy moves as on hard ones. Either signal alone is common, so an account is
flagged only when it shows both. A flag calls for manual review and is not proof of cheating.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import expected_score, score
from plyworks.functions.numbers import is_finite
from plyworks.functions.presence import all_not_null
from plyworks.models.training import log_seconds
from plyworks.moves.mistakes import with_loss
from plyworks.operators.lineage import materialize
from plyworks.players.sides import (
    RATINGS,
    distinct_finished_games,
    game_sides,
    with_named_mover,
)

# Exclude opening moves (often memorized) and decided positions (where accuracy means little).
LAST_BOOK_MOVE = 8
DECIDED_PAWNS = 4.0

# Cap the loss per move so that a single blunder cannot outweigh many accurate moves.
MAX_COUNTED_LOSS = 3.0

# Offset added to a metric before the log transform, so that 0 maps to an extreme but finite value.
_NEGLIGIBLE_MEASURE = 0.05

# Lower bound on per-game variance: no result is certain, however large the rating gap.
MIN_GAME_VARIANCE = 0.01


def _compute_play_metrics(moves: DataFrame, min_moves: int) -> DataFrame:
    """Compute each player's mean loss and thinking-time spread in undecided, non-book positions."""
    eval_before = F.col("eval") - F.col("eval_gain")
    eligible_moves = (
        with_loss(with_named_mover(moves).filter(all_not_null("rating")))
        .filter((F.col("move_number") > LAST_BOOK_MOVE) & (F.col("thinking_s") >= 0))
        .filter(is_finite(F.col("eval")) & (F.abs(eval_before) < DECIDED_PAWNS))
    )
    game_stats = eligible_moves.groupBy(
        "player", "game_id", "base_s", "increment_s"
    ).agg(
        F.count("*").alias("moves"),
        F.avg("rating").alias("rating"),
        F.avg(F.least("loss", F.lit(MAX_COUNTED_LOSS))).alias("loss"),
        F.var_pop(log_seconds(F.col("thinking_s"))).alias("time_variance"),
    )

    def move_weighted_avg(metric: str) -> Column:
        return F.sum(F.col("moves") * F.col(metric)) / F.sum("moves")

    # Pool the within-game variance so that playing several time controls does not inflate it.
    pooled_variance = F.try_divide(
        F.sum(F.col("moves") * F.col("time_variance")), F.sum(F.col("moves") - 1)
    )
    return (
        game_stats.groupBy("player")
        .agg(
            F.sum("moves").alias("moves"),
            move_weighted_avg("rating").alias("rating"),
            move_weighted_avg("loss").alias("mean_loss"),
            F.sqrt(pooled_variance).alias("time_spread"),
        )
        .filter((F.col("moves") >= min_moves) & F.col("time_spread").isNotNull())
    )


def _z_score_below_peers(players: DataFrame, metric: str) -> Column:
    """Return how many standard deviations a player's metric is below its regression on rating.

    Metrics are compared on a log scale, since strong players differ less in absolute terms.
    """
    log_metric = F.log(F.col(metric) + _NEGLIGIBLE_MEASURE)
    slope, mean, mean_rating, variance, r_squared = players.agg(
        F.regr_slope(log_metric, "rating"),
        F.avg(log_metric),
        F.avg("rating"),
        F.var_pop(log_metric),
        F.regr_r2(log_metric, "rating"),
    ).first()
    expected = F.lit(mean) + (slope or 0.0) * (F.col("rating") - mean_rating)
    residual_stddev = math.sqrt(max(1 - (r_squared or 0.0), 0.0) * (variance or 0.0))
    return F.coalesce(
        F.try_divide(expected - log_metric, F.lit(residual_stddev)), F.lit(0.0)
    )


def _actual_vs_expected_scores(headers: DataFrame, *keys: str) -> DataFrame:
    """Compute actual and expected points per key, and the z-score of the gap (`results_z`)."""
    expected = expected_score(F.col("rating").cast("long") - F.col("opponent_rating"))
    points = F.sum(score(F.col("result"), F.col("color")))
    variance = F.sum(F.greatest(expected * (1 - expected), F.lit(MIN_GAME_VARIANCE)))
    return (
        game_sides(
            distinct_finished_games(headers.filter(all_not_null(*RATINGS)), *RATINGS)
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("games"),
            points.alias("points"),
            F.sum(expected).alias("expected_points"),
            ((points - F.sum(expected)) / F.sqrt(variance)).alias("results_z"),
        )
    )


def lopsided_pairs(
    headers: DataFrame, min_games: int = 5, min_z: float = 3.0
) -> DataFrame:
    """Find players who score implausibly well against one opponent, a sign of rating boosting.

    With many pairs, some reach the threshold by chance, so use `results_z` to prioritize review.
    """
    pairs = _actual_vs_expected_scores(headers, "player", "opponent")
    return pairs.filter((F.col("games") >= min_games) & (F.col("results_z") >= min_z))


def engine_use_suspects(
    moves: DataFrame,
    headers: DataFrame,
    min_moves: int = 30,
    min_suspicion: float = 4.0,
) -> DataFrame:
    """Return engine-use scores and a `flagged` column for each player with enough eligible moves.

    `accuracy_z` and `evenness_z` compare the player with similarly rated players. `suspicion`
    combines them into one z-score for prioritizing review. A player is flagged if it reaches
    `min_suspicion` and both components are at least 1. `results_z` is informational only, because
    a cheater whose rating has caught up no longer wins more than expected.
    """
    players = materialize(_compute_play_metrics(moves, min_moves))
    z_scores = {
        "accuracy_z": _z_score_below_peers(players, "mean_loss"),
        "evenness_z": _z_score_below_peers(players, "time_spread"),
    }
    return (
        players.withColumns(z_scores)
        .join(
            _actual_vs_expected_scores(headers, "player").drop(
                "points", "expected_points"
            ),
            "player",
            "left",
        )
        .fillna(0, ["games"])
        .withColumn(
            "suspicion", (F.col("accuracy_z") + F.col("evenness_z")) / math.sqrt(2)
        )
        .withColumn(
            "flagged", (F.col("suspicion") >= min_suspicion) & (F.least(*z_scores) >= 1)
        )
    )
