"""Similarity search and clustering of players by time usage."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.clustering import kmeans
from plyworks.functions.presence import all_not_null
from plyworks.moves.mistakes import with_loss
from plyworks.operators.lineage import materialize
from plyworks.operators.neighbours import nearest_neighbours
from plyworks.players.sides import with_named_mover

# Minimum sample size needed to characterize a player.
MIN_MOVES = 50

# Bucket boundaries of the thinking-time histogram, in seconds.
BAND_LIMITS_S = (1, 2, 4, 8, 16, 32, 64)

STYLE_FEATURES = ("pace", "pace_spread", "mean_loss")


def time_profiles(moves: DataFrame, min_moves: int = MIN_MOVES) -> DataFrame:
    """Per player, the `profile`: the fraction of their moves in each band of thinking time."""
    total = F.count("*")
    cum_counts = [
        F.lit(0),
        *(F.count_if(F.col("thinking_s") < s) for s in BAND_LIMITS_S),
        total,
    ]
    fractions = ((upper - lower) / total for lower, upper in pairwise(cum_counts))
    return (
        with_named_mover(moves.filter(all_not_null("thinking_s")))
        .groupBy("player")
        .agg(total.alias("moves"), F.array(*fractions).alias("profile"))
        .filter(F.col("moves") >= min_moves)
    )


def similar_players(moves: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each player's exact nearest neighbours by time profile."""
    profiles = time_profiles(moves).select("player", "profile").toDF("name", "vector")
    return nearest_neighbours(profiles, num_neighbours).withColumnRenamed(
        "name", "player"
    )


def style_clusters(
    moves: DataFrame, num_clusters: int = 5, min_moves: int = MIN_MOVES
) -> DataFrame:
    """Cluster players by pace (thinking time / base time), its standard deviation and mean loss."""
    pace = F.col("thinking_s") / F.col("base_s")
    timed_moves = moves.filter(all_not_null("thinking_s")).filter(F.col("base_s") > 0)
    players = materialize(
        with_loss(with_named_mover(timed_moves))
        .groupBy("player")
        .agg(
            F.count("*").alias("moves"),
            F.avg(pace).alias("pace"),
            F.stddev_samp(pace).alias("pace_spread"),
            F.avg("loss").alias("mean_loss"),
        )
        .filter(F.col("moves") >= max(min_moves, 2))
    )
    clustered_df = kmeans.fit(players, num_clusters, STYLE_FEATURES).label(players)
    return clustered_df.select(
        *players.columns, F.col("cluster_no").cast("int").alias("style_no")
    )
