"""Report queries over the `game_headers` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.archive.cohorts import rating_bucket_conditions, in_cohort
from plyworks.players import (
    activity,
    bootstrap,
    glicko,
    graph,
    levels,
    outcomes,
    standings,
    timelines,
)
from plyworks.players.sides import RATING_DIFFS, RATINGS, distinct_games
from plyworks.sources.folders import new_scratch_path
from plyworks.sources.tables import load_table, write_table


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "game_headers")


def player_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per stored game, one from each player's perspective."""
    return levels.player_sides(levels.with_buckets(_load_headers(spark, data_dir)))


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean rating bucket and total rating change in evenly matched games."""
    games = levels.with_buckets(_load_headers(spark, data_dir))
    return levels.player_summary(games.filter(in_cohort(rating_bucket_conditions())))


def win_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's win rate in evenly matched games, with a 95% confidence interval."""
    columns = ("white", "black", "result", *RATINGS, *RATING_DIFFS)
    games = levels.with_buckets(
        distinct_games(_load_headers(spark, data_dir), *columns)
    )
    return bootstrap.win_rate_intervals(
        games.filter(in_cohort(rating_bucket_conditions()))
    )


def time_control_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of games and the time forfeit rate for each time control."""
    return outcomes.time_control_mix(_load_headers(spark, data_dir))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and draw rates for every combination of rating bucket, color and speed."""
    return outcomes.outcome_cube(_load_headers(spark, data_dir))


def rating_gap_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare White's actual score with the score expected from the rating gap."""
    return outcomes.rating_gap_calibration(_load_headers(spark, data_dir))


def top_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played openings per rating bucket."""
    return outcomes.top_openings(_load_headers(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of players who have played each other."""
    return outcomes.head_to_head(_load_headers(spark, data_dir))


def daily_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily ratings, with the rolling 30-day change."""
    return timelines.daily_rating_history(_load_headers(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest winning and losing streaks and current winning streak."""
    return timelines.win_streaks(_load_headers(spark, data_dir))


def playing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's sessions, with the total rating change per session."""
    return timelines.playing_sessions(_load_headers(spark, data_dir))


def rating_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings inconsistent with the previous game, a sign of missing or misdated games."""
    return timelines.rating_chain_breaks(_load_headers(spark, data_dir))


def form_after_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether players underperform their rating after a loss, and for how long."""
    return timelines.form_after_result(_load_headers(spark, data_dir))


def top_climbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the largest rating gain per month and rating bucket."""
    return standings.top_climbers(_load_headers(spark, data_dir))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by their latest rating as of each month end."""
    return standings.monthly_leaderboard(_load_headers(spark, data_dir))


def bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month player transitions between rating buckets or to inactivity."""
    return standings.bucket_migration(_load_headers(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of new players."""
    return standings.player_retention(_load_headers(spark, data_dir))


def active_players_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily player sketches and use them to estimate daily, monthly and total players."""
    sketches = activity.daily_sketches(_load_headers(spark, data_dir))
    stored_sketches = write_table(
        sketches, output_dir or new_scratch_path(spark, "daily-players")
    )
    return activity.active_players(stored_sketches)


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into connected components. Ratings are not comparable across components."""
    return graph.rating_pools(_load_headers(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank over edges directed from loser to winner."""
    return graph.win_graph_rank(_load_headers(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's strength from results alone, using a Bradley-Terry model."""
    return graph.player_strength(_load_headers(spark, data_dir))


def rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all ratings month by month with the Glicko system."""
    return glicko.rating_replay(_load_headers(spark, data_dir))
