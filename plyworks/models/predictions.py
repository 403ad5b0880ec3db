"""Models trained on 75% of the games and scored on the held-out 25%."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import (
    BLUNDER_PAWNS,
    COLORS,
    FINISHED,
    LAST_OPENING_MOVE,
    WHITE_WINS,
    move_loss,
    to_player_perspective,
)
from plyworks.functions.numbers import clip, finite_or_null, is_finite
from plyworks.functions.presence import all_not_null
from plyworks.models.training import fit_linear, log_seconds, split_by_game
from plyworks.operators.lineage import materialize

# Linear spline knots (move numbers), since thinking time rises and falls over a game.
_MOVE_KNOTS = (2, 5, 10, 15, 25, 40)

# Players budget their clock as if about this many moves remained.
_MOVES_TO_PLAN_FOR = 30

# A player with less than this fraction of the base time left is in time trouble.
_TIME_TROUBLE_SHARE = 0.1


def _quantize(value: Column, step: float, limit: float) -> Column:
    """Clip to [-limit, limit] and round to the nearest multiple of `step`. Nulls become 0."""
    clipped = F.least(
        F.greatest(F.coalesce(value, F.lit(0)), F.lit(-limit)), F.lit(limit)
    )
    return F.rint(clipped / step) * step


def win_probability(moves: DataFrame, max_regret: float | None = 0.04) -> DataFrame:
    """Predict White's win probability at each move of the held-out games by logistic regression.

    An advantage has diminishing returns and matters more late in a game; time trouble counts
    against the mover. Features are quantized, so any number of moves aggregates in one pass to a
    bounded table of weighted samples for the solver to iterate over.

    Ratings are misleading in an upset, and one game may account for much of a table. Predictions
    are therefore clipped around an evaluation-only baseline, so that their squared error exceeds
    the baseline's by at most `max_regret` for any result. Pass None to disable clipping, which is
    more accurate on average.
    """
    rating_lead = F.col("white_elo").cast("long") - F.col("black_elo")
    in_time_trouble = (F.col("clock_s") < F.col("base_s") * _TIME_TROUBLE_SHARE).cast(
        "int"
    )
    model_cols = {
        "advantage": _quantize(F.asinh(F.col("eval") / 2), step=0.05, limit=4),
        "rating_lead": _quantize(rating_lead / 400, step=0.1, limit=2),
        "progress": _quantize(F.col("move_number") / 60, step=0.2, limit=1),
        "time_trouble": F.coalesce(
            to_player_perspective(in_time_trouble, F.col("color")), F.lit(0)
        ),
        "white_won": (F.col("result") == WHITE_WINS).cast("int"),
    }
    valid_moves = moves.filter(
        F.col("result").isin(*FINISHED) & is_finite(F.col("eval"))
    )
    train_df, test_df = split_by_game(valid_moves.withColumns(model_cols))

    advantage, lead, progress, time_trouble, _ = map(F.col, model_cols)
    log_odds = fit_linear(
        LogisticRegression(
            labelCol="white_won", weightCol="count", regParam=1e-4, tol=1e-4
        ),
        materialize(train_df.groupBy(*model_cols).count()),
        [advantage, advantage * progress, lead, time_trouble],
    )
    probability = 1 / (1 + F.exp(-log_odds))
    if max_regret is not None:
        baseline_log_odds = fit_linear(
            LogisticRegression(labelCol="white_won", weightCol="count", tol=1e-10),
            materialize(train_df.groupBy("eval", "white_won").count()),
            [F.col("eval").cast("double")],
        )
        baseline = 1 / (1 + F.exp(-baseline_log_odds))
        margin = (math.sqrt(1 + max_regret) - 1) * F.least(baseline, 1 - baseline)
        probability = F.least(
            F.greatest(probability, baseline - margin), baseline + margin
        )
    scored_df = test_df.withColumn("probability", probability)
    return scored_df.select(
        "game_id", "move_number", "color", "white_won", "probability"
    )


def thinking_time(moves: DataFrame) -> DataFrame:
    """Predict the thinking time of each held-out move from features known before the move.

    Times are skewed, so the model is fitted on a log scale. This approximates the median instead
    of a mean dominated by a few outliers. As in `win_probability`, the moves are first aggregated
    into weighted samples.
    """
    clock_before = (
        F.col("clock_s").cast("long") + F.col("thinking_s") - F.col("increment_s")
    )
    feature_cols = {
        "clock": _quantize(log_seconds(clock_before), step=0.05, limit=10),
        "increment": _quantize(log_seconds(F.col("increment_s")), step=0.2, limit=6),
        "base": _quantize(log_seconds(F.col("base_s")), step=0.2, limit=10),
        "move": clip(F.col("move_number"), 1, max(_MOVE_KNOTS)),
    }
    valid_moves = moves.filter(
        all_not_null("thinking_s", "clock_s", "increment_s", "move_number")
    )
    train_df, test_df = split_by_game(valid_moves.withColumns(feature_cols))
    weighted_samples = train_df.groupBy(*feature_cols).agg(
        F.avg(log_seconds(F.col("thinking_s"))).alias("label"),
        F.count("*").alias("moves"),
    )

    clock, increment, base, move = map(F.col, feature_cols)
    time_per_move = F.log(F.exp(clock) / _MOVES_TO_PLAN_FOR + F.exp(increment))
    first_move_terms = (
        (move == 1).cast("int") * feature for feature in (clock, increment)
    )
    spline_terms = (F.least(move, F.lit(knot)) for knot in _MOVE_KNOTS)
    log_time = fit_linear(
        LinearRegression(weightCol="moves", solver="normal", regParam=1e-4),
        materialize(weighted_samples),
        [clock, increment, base, time_per_move, *first_move_terms, *spline_terms],
    )
    predicted = F.expm1(clip(log_time, 0.0, 20.0)).alias("predicted_s")
    return test_df.select("game_id", "move_number", "color", "thinking_s", predicted)


def _play_style_aggregates() -> dict[str, Column]:
    """Return aggregates that describe how a game was played without identifying the players."""
    gain = finite_or_null(F.col("eval_gain"))
    color = F.col("color")
    loss = F.when(gain.isNotNull() & color.isin(*COLORS), move_loss(gain, color))
    log_time = F.when(F.col("thinking_s").isNotNull(), log_seconds(F.col("thinking_s")))
    return {
        "swing": F.avg(F.log(F.abs(gain) + 0.05)),
        "small_swing": F.avg(clip(F.abs(gain), 0.0, 0.5)),
        "capped_loss": F.avg(clip(loss, 0.0, 3.0)),
        "blunder_rate": F.avg((loss >= BLUNDER_PAWNS).cast("int")),
        "doubtful_rate": F.avg(F.col("san").contains("?").cast("int")),
        "time": F.avg(log_time),
        "time_spread": F.stddev_pop(log_time),
        "opening_time": F.avg(
            F.when(F.col("move_number") <= LAST_OPENING_MOVE, log_time)
        ),
        "pace": F.avg(clip(F.try_divide("thinking_s", "base_s"), 0.0, 0.2)),
        "base": log_seconds(F.max("base_s")),
        "increment": log_seconds(F.max("increment_s")),
        "length": F.log(F.count("*")),
    }


def rating_from_play(moves: DataFrame) -> DataFrame:
    """Predict the mean player rating of each held-out game from its accuracy and time usage."""
    feature_aggs = _play_style_aggregates()
    games = materialize(
        moves.filter(all_not_null("white_elo", "black_elo"))
        .groupBy("game_id")
        .agg(
            F.count("*").alias("moves"),
            F.avg(F.col("white_elo") / 2 + F.col("black_elo") / 2).alias("mean_rating"),
            *(aggregate.alias(name) for name, aggregate in feature_aggs.items()),
        )
    )
    train_df, test_df = split_by_game(games)
    feature_means = train_df.agg(
        *(F.avg(name).alias(name) for name in feature_aggs)
    ).first()
    features = [
        F.coalesce(name, F.lit(feature_means[name] or 0.0)) for name in feature_aggs
    ]

    ridge = LinearRegression(labelCol="mean_rating", solver="normal", regParam=4.0)
    predicted = fit_linear(ridge, train_df, features).alias("predicted_rating")
    return test_df.select("game_id", "moves", "mean_rating", predicted)
