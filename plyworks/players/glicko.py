"""Recompute player ratings from scratch with the Glicko system (Glickman, 1999)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import expected_score
from plyworks.functions.presence import all_not_null
from plyworks.functions.utc import utc_date
from plyworks.operators.lineage import LoopState, materialize
from plyworks.players.graph import pairings
from plyworks.players.sides import distinct_finished_games

INITIAL_RATING = 1500.0
INITIAL_DEVIATION = 350.0

# Variance added to a rating for each month since the player was last active.
MONTHLY_VARIANCE = 2500.0

_Q = math.log(10) / 400


def _update_monthly_ratings(
    state: LoopState, pairs: DataFrame, month: int
) -> DataFrame:
    """Apply one month's Glicko update, evaluating every game against start-of-month values."""
    player, rating = F.col("player"), F.col("rating")
    inflated = F.sqrt(
        F.col("deviation") ** 2 + MONTHLY_VARIANCE * (month - F.col("last_month"))
    )
    deviation = F.least(inflated, F.lit(INITIAL_DEVIATION))

    opponents = state.lookup(
        player.alias("opponent"),
        rating.alias("opponent_rating"),
        (1 / F.sqrt(1 + 3 * (_Q * deviation / math.pi) ** 2)).alias("weight"),
    )
    weight, games = F.col("weight"), F.col("games")
    expected = expected_score(weight * (rating - F.col("opponent_rating")))
    monthly_stats = (
        pairs.join(state.lookup(player, rating), "player")
        .join(opponents, "opponent")
        .groupBy(player)
        .agg(
            F.sum(games).alias("new_games"),
            F.sum(games * (_Q * weight) ** 2 * expected * (1 - expected)).alias(
                "information"
            ),
            F.sum(weight * (F.col("points") - games * expected)).alias("surprise"),
        )
    )

    # Inactive players have null monthly stats, hence a null variance, and keep their prior values.
    variance = 1 / (1 / deviation**2 + F.col("information"))
    return state.rows.join(monthly_stats, "player", "left").select(
        player,
        F.coalesce(games + F.col("new_games"), games).alias("games"),
        F.coalesce(rating + _Q * variance * F.col("surprise"), rating).alias("rating"),
        F.coalesce(F.sqrt(variance), "deviation").alias("deviation"),
        F.nvl2("new_games", F.lit(month), "last_month").alias("last_month"),
    )


def rating_replay(headers: DataFrame) -> DataFrame:
    """Compute each player's final rating and deviation, using UTC months as rating periods."""
    day = utc_date(F.col("played_at"))
    games = distinct_finished_games(
        headers.filter(all_not_null("played_at")), "played_at"
    )
    games_with_month = games.withColumn("month", F.year(day) * 12 + F.month(day))
    pairs = materialize(pairings(games_with_month, "month"), partition_by="month")

    initial_values = {
        "games": F.lit(0).cast("long"),
        "rating": F.lit(INITIAL_RATING),
        "deviation": F.lit(INITIAL_DEVIATION),
        "last_month": F.lit(None).cast("int"),
    }
    state = LoopState(pairs.select("player").distinct().withColumns(initial_values))
    for (month,) in sorted(pairs.select("month").distinct().collect()):
        state.replace(
            _update_monthly_ratings(state, pairs.filter(F.col("month") == month), month)
        )
    return state.rows.drop("last_month")
