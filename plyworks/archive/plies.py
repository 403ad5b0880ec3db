"""Ply-level tables for all games in an archive, regardless of speed or rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions import plies
from plyworks.functions.chess import color_of_ply


def annotated_plies(games: DataFrame) -> DataFrame:
    """Return one row per ply annotated with exactly a numeric evaluation followed by a clock."""
    exploded = F.posexplode(plies.annotated_ply_texts(F.col("movetext"))).alias(
        "index", "ply"
    )
    fields = plies.annotated_ply_fields(F.col("ply"))
    return games.select("record_id", "game_id", exploded).select(
        "record_id",
        (F.col("index") + 1).alias("match_no"),
        "game_id",
        *(value.alias(name) for name, value in fields.items()),
    )


def all_plies(games: DataFrame) -> DataFrame:
    """Return one row per ply, with the evaluation, mate score and clock from its comment, if any.

    Parsing is lenient: move number labels are ignored, colors alternate by position, and a comment
    may contain its commands in any order and mixed with other text.
    """
    ply = F.col("ply")
    exploded = F.posexplode(plies.plies_with_comments(F.col("movetext"))).alias(
        "index", "ply"
    )
    parsed_plies = games.select("record_id", exploded).select(
        "record_id",
        (F.col("index") + 1).alias("ply_no"),
        plies.ply_move_text(ply).alias("word"),
        plies.comment_eval(ply).alias("eval"),
        plies.comment_mate(ply).alias("mate_in"),
        plies.comment_clock(ply).alias("clock_text"),
    )
    bare_move = F.rtrim("word", F.lit("?!"))
    return parsed_plies.select(
        "record_id",
        "ply_no",
        color_of_ply(F.col("ply_no")).alias("color"),
        bare_move.alias("bare_move"),
        F.substr("word", F.length(bare_move) + 1).alias("glyph"),
        "eval",
        "mate_in",
        plies.clock_seconds(F.col("clock_text")).alias("clock_s"),
    )


def annotation_coverage(games: DataFrame) -> DataFrame:
    """Count the games and plies that are usable for move analysis, per base time."""
    movetext = F.col("movetext")
    ply_counts = games.filter(movetext != "").select(
        "base_s",
        F.size(plies.bare_moves(movetext)).alias("plies"),
        F.size(plies.annotated_ply_texts(movetext)).alias("annotated_plies"),
        plies.mate_score_count(movetext).alias("mate_scores"),
    )
    return (
        ply_counts.groupBy("base_s")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("annotated_plies") > 0).alias("annotated_games"),
            *(
                F.sum(name).alias(name)
                for name in ("plies", "annotated_plies", "mate_scores")
            ),
        )
        .withColumn("coverage", F.try_divide("annotated_plies", "plies"))
    )
