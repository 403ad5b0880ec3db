"""Queries over the move tables in a data directory (`move_rows`, `move_csv_lines`, `ply_feed`)."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.functions.presence import all_not_null
from plyworks.moves import derive, inspection, legacy_csv, mistakes, sampling, thinking
from plyworks.operators.lineage import materialize
from plyworks.sources.csv_files import write_csv
from plyworks.sources.folders import ScratchFolder, new_scratch_path
from plyworks.sources.tables import load_table, load_text_table


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "move_rows")


def ply_time_and_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thinking time and evaluation change of each ply in the live feed."""
    return derive.time_and_gain_from_feed(load_table(spark, data_dir, "ply_feed"))


def move_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported move CSV into a typed table, quarantining malformed lines."""
    lines = load_text_table(spark, data_dir, "move_csv_lines")
    valid_df, _ = legacy_csv.load_moves(
        lines, output_dir or new_scratch_path(spark, "loaded-moves")
    )
    return valid_df


def move_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of exported move CSV and report values that force a wider type."""
    return legacy_csv.infer_types(load_text_table(spark, data_dir, "move_csv_lines"))


def legacy_move_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the move table in the legacy 17-field CSV format and read the output back."""
    export_dir = output_dir or new_scratch_path(spark, "older-moves")
    legacy_csv.write_export(_moves(spark, data_dir), export_dir)
    return legacy_csv.read_export_fields(spark, export_dir, multiline=True).fillna("")


def legacy_stats_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an old export's thinking times in the older layout, and hold today's against them."""
    stats_dir = output_dir or new_scratch_path(spark, "older-stats")
    with ScratchFolder(spark) as scratch:
        lines = load_text_table(spark, data_dir, "move_csv_lines")
        legacy_moves, _ = legacy_csv.load_moves(lines, scratch.path)
        timed_moves = legacy_moves.filter(
            all_not_null(*thinking.SITUATION_KEYS, "thinking_s")
        )
        thinking.write_stats(timed_moves, stats_dir, older_format=True)
    baseline = thinking.read_stats(spark, stats_dir, older_format=True)
    return thinking.compare_to_baseline(_moves(spark, data_dir), baseline)


def move_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a random 0.1% sample of the moves as CSV for plotting, and return the sample."""
    sample_df = materialize(
        sampling.sample_rows(_moves(spark, data_dir)).hint("rebalance")
    )
    write_csv(sample_df, output_dir or new_scratch_path(spark, "move-sample"))
    return sample_df


def game_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves of a deterministic 10% sample of the games."""
    return sampling.sample_games(_moves(spark, data_dir))


def move_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, clashing moves and thinking times that do not add up to the clock."""
    return inspection.audit(_moves(spark, data_dir))


def move_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the move table: its size and each column's missing values, cardinality and range."""
    return inspection.profile(_moves(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rating, evaluation, clock, move number and thinking time move together."""
    return inspection.correlations(_moves(spark, data_dir))


def thinking_time_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the thinking-time statistics as CSV, and give the curves of 15-minute games."""
    stats_dir = output_dir or new_scratch_path(spark, "thinking-stats")
    thinking.write_stats(_moves(spark, data_dir), stats_dir)
    return thinking.thinking_time_series(thinking.read_stats(spark, stats_dir))


def thinking_time_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact thinking-time percentiles per 200-point rating band, base time and move number."""
    return thinking.thinking_time_by_rating(_moves(spark, data_dir))


def thinking_time_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate thinking time and evaluation change by piece, capture and check."""
    return thinking.thinking_time_by_piece(_moves(spark, data_dir))


def thinking_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves whose thinking time is far from the norm for their situation."""
    return thinking.thinking_outliers(_moves(spark, data_dir))


def opening_time_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down thinking time by game phase for each opening code."""
    headers = load_table(spark, data_dir, "game_headers")
    return thinking.opening_time_use(_moves(spark, data_dir), headers)


def time_pressure_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blunder rate by remaining clock time and rating bucket."""
    return mistakes.time_pressure_errors(_moves(spark, data_dir))


def thinking_time_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how mistakes vary with thinking time, per rating bucket and game phase."""
    return mistakes.thinking_time_payoff(_moves(spark, data_dir))


def clock_lead_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute White's mean score by clock lead, among positions with a similar evaluation."""
    return thinking.clock_lead_value(_moves(spark, data_dir))


def player_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's move quality and time use relative to similarly rated players."""
    return mistakes.player_accuracy(_moves(spark, data_dir))


def game_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move with the largest loss for the moving player in each game."""
    return mistakes.turning_points(_moves(spark, data_dir))


def advantage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often players at each rating level convert a winning position into a win."""
    return mistakes.advantage_conversion(_moves(spark, data_dir))
