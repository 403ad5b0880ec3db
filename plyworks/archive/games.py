"""Parse raw PGN text into the typed games table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import chess, pgn
from plyworks.operators.lineage import as_lookup
from plyworks.sources import schemas


def parse_games(records: DataFrame) -> DataFrame:
    """Parse the `pgn` column into one typed row per game, passing other columns through.

    Records that are not games are dropped, and malformed input never fails the job: a missing tag
    becomes '', an unparseable number 0 and an invalid date null. Each field is a separate
    expression, so column pruning skips the fields that a query does not use. The movetext is left
    unchanged; see `normalize_movetext`.
    """
    text = F.col("pgn")
    passthrough_cols = [column for column in records.columns if column != "pgn"]
    parsed_fields = {
        "game_id": pgn.game_id(text),
        "played_at": pgn.played_at(text),
        "white": pgn.tag(text, "White"),
        "black": pgn.tag(text, "Black"),
        "result": pgn.tag(text, "Result"),
        "white_elo": pgn.number_tag(text, "WhiteElo"),
        "black_elo": pgn.number_tag(text, "BlackElo"),
        "white_rating_diff": pgn.number_tag(text, "WhiteRatingDiff"),
        "black_rating_diff": pgn.number_tag(text, "BlackRatingDiff"),
        "time_control": pgn.tag(text, "TimeControl"),
        "eco": pgn.tag(text, "ECO"),
        "termination": pgn.tag(text, "Termination"),
        "movetext": pgn.movetext(text),
    }
    derived_fields = {
        "white_bucket": chess.rating_bucket(F.col("white_elo")),
        "black_bucket": chess.rating_bucket(F.col("black_elo")),
        "base_s": chess.base_seconds(F.col("time_control")),
        "increment_s": chess.increment_seconds(F.col("time_control")),
    }
    return (
        records.filter(pgn.is_game(text))
        .withColumns(parsed_fields)
        .withColumns(derived_fields)
        .withColumn("speed", chess.speed_class(F.col("base_s")))
        .select(*passthrough_cols, *schemas.column_names(schemas.GAMES))
    )


def normalize_movetext(games: DataFrame) -> DataFrame:
    """Collapse whitespace in the movetext so that stored games do not depend on line wrapping."""
    return games.withColumn("movetext", pgn.collapse_whitespace(F.col("movetext")))


def list_archive_names(records: DataFrame) -> list[str]:
    """Return the distinct archive names, sorted. There is one archive per month."""
    return sorted(
        name for (name,) in records.select("archive_name").distinct().collect()
    )


def assemble_records(lines: DataFrame, block_bits: int = 14) -> DataFrame:
    """Group (file_name, line_no, line_text) into (file_name, first_line_no, line_count, pgn).

    A game spans from an `[Event ` line to the next one or to the end of the file. Lines before a
    file's first game are ignored.

    To avoid sorting whole files, lines are partitioned into blocks of 2 ** `block_bits` line
    numbers. A first pass finds the game that continues into each block from an earlier one. That
    game's lines are assigned to the block where it started, so the text is shuffled only once and
    without skew.
    """
    line_no = F.col("line_no")
    start_line_no = F.when(pgn.is_game(F.col("line_text")), line_no)
    blocks = lines.withColumn("block", F.shiftright(line_no, block_bits))

    preceding_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    block_boundaries = (
        blocks.groupBy("file_name", "block")
        .agg(
            F.min(start_line_no).alias("first_start"),
            F.max(start_line_no).alias("last_start"),
        )
        .withColumn("open_game", F.max("last_start").over(preceding_window))
        .drop("last_start")
    )

    start_block = F.when(line_no >= F.col("first_start"), F.col("block")).otherwise(
        F.shiftright("open_game", block_bits)
    )
    running_window = Window.partitionBy("file_name", "home").orderBy(line_no)
    sorted_lines = F.sort_array(F.collect_list(F.struct(line_no, "line_text")))
    return (
        blocks.join(as_lookup(block_boundaries), ["file_name", "block"])
        .withColumn("home", start_block)
        .filter(F.col("home").isNotNull())
        .withColumn("first_line_no", F.max(start_line_no).over(running_window))
        .groupBy("file_name", "home", "first_line_no")
        .agg(
            F.count("*").alias("line_count"),
            F.array_join(sorted_lines["line_text"], "\n").alias("pgn"),
        )
        .drop("home")
    )
