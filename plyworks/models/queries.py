"""Model queries over the `move_rows` and `game_headers` tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.models import fair_play, predictions, styles
from plyworks.sources.tables import load_table


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "move_rows")


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict White's win probability at each move of the held-out games."""
    return predictions.win_probability(_moves(spark, data_dir))


def thinking_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the thinking time of each held-out move from features known before the move."""
    return predictions.thinking_time(_moves(spark, data_dir))


def rating_from_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean player rating of each held-out game from how it was played."""
    return predictions.rating_from_play(_moves(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's five nearest neighbours by how they spread their thinking time."""
    return styles.similar_players(_moves(spark, data_dir))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five styles by pace, pace variability and evaluation loss."""
    return styles.style_clusters(_moves(spark, data_dir))


def engine_use_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose accuracy and even thinking times are implausible for their rating."""
    headers = load_table(spark, data_dir, "game_headers")
    return fair_play.engine_use_suspects(_moves(spark, data_dir), headers)


def lopsided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs whose results are too one-sided for their ratings, a sign of boosting."""
    return fair_play.lopsided_pairs(load_table(spark, data_dir, "game_headers"))
