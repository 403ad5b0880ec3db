"""Poisson bootstrap confidence intervals for win rates.

A player's games are correlated, so resampling is done by player rather than by game.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import has_won
from plyworks.players.sides import named_sides

# A Poisson(1) weight exceeds this about once in 10 ** 11 draws.
_MAX_WEIGHT = 13


def _poisson_weight(random_long: Column) -> Column:
    """Draw a Poisson(1) weight by inverting the CDF, checking the most likely weights first."""
    cdf = accumulate(1 / (math.e * math.factorial(n)) for n in range(_MAX_WEIGHT))
    cases = (F.when(random_long < int((p - 0.5) * 2**64), n) for n, p in enumerate(cdf))
    return F.coalesce(*cases, F.lit(_MAX_WEIGHT))


def win_rate_intervals(
    games: DataFrame, resamples: int = 1000, confidence: float = 0.95, seed: int = 1
) -> DataFrame:
    """Return the win rate of named players per rating bucket, with a percentile interval.

    Each weight is derived from a hash of the seed, player name and resample number, so the result
    is independent of partitioning. Players are partially aggregated map-side before the shuffle.
    """
    is_win = has_won(F.col("result"), F.col("color"))
    player_stats = (
        named_sides(games)
        .groupBy("elo_bucket", "player")
        .agg(F.count("*").alias("games"), F.count_if(is_win).alias("wins"))
        .withColumn("player", F.xxhash64(F.lit(seed), "player"))
    )
    # Resample 0 is the original, unweighted data.
    is_original = F.col("resample") == 0
    resample_totals = (
        player_stats.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
        )
        .withColumn("draw", F.xxhash64("player", "resample"))
        .withColumn(
            "weight", F.when(is_original, 1).otherwise(_poisson_weight(F.col("draw")))
        )
        .groupBy("elo_bucket", "resample")
        .agg(
            F.sum("weight").alias("players"),
            *(
                F.sum(F.col("weight") * F.col(name)).alias(name)
                for name in ("games", "wins")
            ),
        )
    )
    win_rate = F.try_divide("wins", "games")
    tail_prob = (1 - confidence) / 2
    observed = {
        "players": F.col("players"),
        "total_games": F.col("games"),
        "win_rate": win_rate,
    }
    return resample_totals.groupBy("elo_bucket").agg(
        *(
            F.max(F.when(is_original, value)).alias(name)
            for name, value in observed.items()
        ),
        F.percentile(F.when(~is_original, win_rate), tail_prob).alias("low_rate"),
        F.percentile(F.when(~is_original, win_rate), 1 - tail_prob).alias("high_rate"),
    )
