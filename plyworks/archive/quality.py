"""Data quality checks to run on raw records before loading an archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import pgn
from plyworks.functions.chess import RESULT_TOKENS, UNTIMED
from plyworks.functions.numbers import PGN_NUMBER, matches_pattern
from plyworks.sources.tables import write_table


def record_validation_errors(text: Column) -> Column:
    """Return an array of all validation errors for a PGN text; empty if it is valid."""

    def has_invalid_player_tag(suffix: str, pattern: str) -> Column:
        white, black = (pgn.tag(text, color + suffix) for color in ("White", "Black"))
        return ~matches_pattern(white, pattern) | ~matches_pattern(black, pattern)

    time_control = pgn.tag(text, "TimeControl")
    # Wrap the tag names in a single-element array so they are computed once but can be used twice.
    wrapped_names = F.array(F.transform(pgn.tag_lines(text), pgn.tag_name))
    has_duplicate_tag = F.exists(
        wrapped_names, lambda names: F.size(F.array_distinct(names)) < F.size(names)
    )
    checks = {
        "no_id": pgn.game_id(text) == "",
        "no_player": has_invalid_player_tag("", "(?s).+"),
        "bad_rating": has_invalid_player_tag("Elo", PGN_NUMBER),
        "bad_rating_diff": has_invalid_player_tag("RatingDiff", f"(?:{PGN_NUMBER})?"),
        "bad_result": ~pgn.tag(text, "Result").isin(*RESULT_TOKENS),
        "bad_time_control": ~matches_pattern(
            time_control, UNTIMED + r"|\d{1,9}\+\d{1,9}"
        ),
        "repeated_tag": has_duplicate_tag,
        "cut_off": ~pgn.ends_with_result(text),
    }
    errors = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return F.when(pgn.is_game(text), errors).otherwise(F.array(F.lit("not_a_game")))


def quarantine_records(
    records: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid records to separate partitions and return (accepted, quarantined).

    Quarantined records list their validation errors in `faults`. A single write produces both
    `status=accepted` and `status=quarantined`, so every record is validated once and lands in
    exactly one partition.
    """
    status = F.when(F.size("faults") == 0, "accepted").otherwise("quarantined")
    validated = records.withColumn(
        "faults", record_validation_errors(F.col("pgn"))
    ).withColumn("status", status)
    stored = write_table(validated, output_dir, partition_by="status")
    return (
        stored.filter(F.col("status") == "accepted").select(*records.columns),
        stored.filter(F.col("status") == "quarantined").drop("status"),
    )


def tag_census(records: DataFrame) -> DataFrame:
    """Profile the PGN tags in each archive, including their coverage and most frequent value.

    If a game repeats a tag, only the first value is counted.
    """
    text, tag_name = F.col("pgn"), F.col("tag_name")
    # Append a null sentinel tag to each game so that games are counted in the same pass.
    tags = (
        records.filter(pgn.is_game(text))
        .select("archive_name", pgn.tag_lines(text).alias("lines"))
        .withColumn("names", F.transform("lines", pgn.tag_name))
        .select("*", F.posexplode(F.array_append("lines", None)).alias("index", "line"))
        .withColumn("tag_name", F.get("names", "index"))
    )
    position = F.col("index") + 1
    is_duplicate = F.array_position("names", tag_name) < position
    prior_count = F.col("index") - F.size(
        F.array_remove(F.slice("names", 1, "index"), tag_name)
    )
    value_counts = (
        tags.withColumn("use_no", F.when(is_duplicate, prior_count + 1).otherwise(1))
        .groupBy("archive_name", tag_name, pgn.tag_value(F.col("line")).alias("value"))
        .agg(
            F.count_if(F.col("use_no") == 1).alias("games"),
            F.count_if(F.col("use_no") == 2).alias("repeated_in"),
        )
    )
    tag_stats = value_counts.groupBy("archive_name", tag_name).agg(
        F.sum("games").alias("games"),
        F.sum("repeated_in").alias("repeated_in"),
        F.count_if(F.col("games") > 0).alias("distinct_values"),
        F.min(F.struct(-F.col("games"), "value"))["value"].alias("top_value"),
    )
    archive_game_count = F.max("games").over(Window.partitionBy("archive_name"))
    return tag_stats.select(
        "archive_name",
        tag_name,
        "games",
        (F.col("games") / archive_game_count).alias("coverage"),
        "repeated_in",
        "distinct_values",
        "top_value",
    ).filter(tag_name.isNotNull())
