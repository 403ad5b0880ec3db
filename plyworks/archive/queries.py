"""Reports on the raw archive tables (`pgn_records` and `pgn_lines`) in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.archive import cohorts, openings, plies, quality, sequences
from plyworks.archive.games import assemble_records, parse_games, normalize_movetext
from plyworks.sources.folders import new_scratch_path
from plyworks.sources.tables import load_table, load_text_table


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_games(load_text_table(spark, data_dir, "pgn_records"))


def lines_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse games from an archive stored as one row per text line."""
    records = assemble_records(load_table(spark, data_dir, "pgn_lines"))
    return normalize_movetext(parse_games(records)).drop(
        "eco",
        "termination",
        "white_bucket",
        "black_bucket",
        "base_s",
        "increment_s",
        "speed",
    )


def pgn_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return one row per validation error."""
    records = load_text_table(spark, data_dir, "pgn_records")
    _, invalid = quality.quarantine_records(
        records, output_dir or new_scratch_path(spark, "records")
    )
    return invalid.select("record_id", F.explode("faults").alias("fault"))


def tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags in each archive to detect schema drift before parsing."""
    return quality.tag_census(load_text_table(spark, data_dir, "pgn_records"))


def move_cohort_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each game with the first rule that excludes it from move analysis, if any."""
    reason = cohorts.rejection_reason(cohorts.move_cohort())
    return _games(spark, data_dir).select(
        "record_id", "game_id", reason.alias("drop_reason")
    )


def player_cohort_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evenly matched games used by the player reports, with rating buckets."""
    cohort_games = cohorts.select_cohort(
        _games(spark, data_dir), cohorts.player_cohort()
    )
    return cohort_games.select(
        "record_id",
        "game_id",
        "white",
        "black",
        "result",
        "white_bucket",
        "black_bucket",
        "white_rating_diff",
        "black_rating_diff",
    )


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games excluded by each rule, comparing the move and player cohorts."""
    return cohorts.cohort_overlap(_games(spark, data_dir))


def annotated_plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ply annotated with a numeric evaluation and a clock."""
    return plies.annotated_plies(_games(spark, data_dir))


def all_plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ply, including those with no evaluation or with a mate score."""
    return plies.all_plies(_games(spark, data_dir))


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of games and plies usable for move analysis, per base time."""
    return plies.annotation_coverage(_games(spark, data_dir))


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an opening tree from the lines of up to ten plies that were played more than once."""
    return sequences.opening_tree(_games(spark, data_dir))


def opening_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten opening lines most often followed by a blunder, per rating bucket."""
    return openings.opening_traps(_games(spark, data_dir))


def first_move_out_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each game leaves the book, and how thinking time and evaluation loss change."""
    return openings.book_exits(_games(spark, data_dir))


def replayed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with identical move sequences, a sign of prearranged results."""
    return sequences.replayed_games(_games(spark, data_dir))


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent three-ply sequences anywhere in a game, with approximate counts."""
    return sequences.frequent_sequences(_games(spark, data_dir))
