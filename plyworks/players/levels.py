"""Win rates and rating progress by rating bucket.

Inputs must have rating bucket columns: either parsed games, or stored headers passed through
`with_buckets`. Games are not deduplicated, and the empty name is treated as a regular player.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import has_won, rating_bucket
from plyworks.operators.distributions import distribution
from plyworks.players.sides import RATING_DIFFS, RATINGS, game_sides


def with_buckets(headers: DataFrame) -> DataFrame:
    """Normalize stored headers to match parsed games: fill nulls with '' or 0 and add buckets."""
    filled = headers.fillna("", ["white", "black"]).fillna(0, [*RATINGS, *RATING_DIFFS])
    return filled.withColumns(
        {
            f"{color}_bucket": rating_bucket(F.col(f"{color}_elo"))
            for color in ("white", "black")
        }
    )


def player_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per player, with a 1/0 `win` flag."""
    win = has_won(F.col("result"), F.col("color")).cast("int").alias("win")
    return game_sides(games).select(
        "game_id", "color", "player", "elo_bucket", "rating_diff", win
    )


def win_totals(games: DataFrame, weight: Column) -> DataFrame:
    """Count sides and wins per bucket, weighted by `weight`. A weight of -1 retracts a game."""
    is_win = has_won(F.col("result"), F.col("color"))
    return (
        game_sides(games)
        .groupBy("elo_bucket")
        .agg(
            F.sum(weight).alias("total_games"),
            F.sum(F.when(is_win, weight).otherwise(0)).alias("total_wins"),
        )
    )


def with_win_rate(totals: DataFrame) -> DataFrame:
    """Add a `win_rate` column to the output of `win_totals`."""
    return totals.withColumn("win_rate", F.col("total_wins") / F.col("total_games"))


def win_rate_by_rating(games: DataFrame) -> DataFrame:
    """Compute the win rate per rating bucket. Draws and unfinished games count as non-wins."""
    return with_win_rate(win_totals(games, F.lit(1)))


def player_summary(games: DataFrame) -> DataFrame:
    """Compute each player's game count, floored mean rating bucket and total rating change."""
    return (
        game_sides(games)
        .groupBy("player")
        .agg(
            F.count("*").alias("games"),
            F.floor(F.avg("elo_bucket")).alias("mean_bucket"),
            F.sum("rating_diff").alias("total_rating_diff"),
        )
    )


def rating_progress(games: DataFrame) -> DataFrame:
    """Compute the mean, stddev and exact p5/p95 of players' total rating changes per bucket."""
    players = player_summary(games)
    return distribution(players, ["mean_bucket"], "total_rating_diff", [95, 5]).select(
        "mean_bucket",
        F.col("n").alias("players"),
        F.col("mean").alias("mean_diff"),
        F.col("stddev").alias("stddev_diff"),
        F.col("p95").alias("p95_diff"),
        F.col("p5").alias("p05_diff"),
    )
