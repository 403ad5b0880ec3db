"""Derive thinking time and evaluation change from whole games or individual plies.

Both are computed relative to the previous valid ply of the same color:

* thinking_s is the previous clock (the base time if there is none) plus one increment, minus the
  current clock. Time spent on skipped plies is attributed to the next valid one. Negative values
  are kept; they occur, for example, when an opponent gives extra time.
* eval_gain is the current evaluation minus the previous one (0 if there is none), from White's
  perspective for both colors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.archive.cohorts import Cohort, move_cohort, select_cohort
from plyworks.functions import chess, plies
from plyworks.functions.numbers import matches_pattern
from plyworks.operators.sequences import distinct_with_previous
from plyworks.sources import schemas

MOVE_COLUMNS = schemas.column_names(schemas.MOVES)


def _thinking_s() -> Column:
    return (
        F.coalesce("previous.clock_s", "base_s")
        + F.col("increment_s")
        - F.col("clock_s")
    )


def _eval_gain() -> Column:
    return F.col("eval") - F.coalesce("previous.eval", F.lit(0.0))


def _plies_by_color(movetext: Column) -> Column:
    """Return annotated plies, White's first, so each follows the previous ply of its color."""

    def parse_ply(text: Column, index: Column) -> Column:
        fields = plies.annotated_ply_fields(text)
        return F.struct(
            plies.is_black_label(text).alias("is_black"),
            (index + 1).alias("match_no"),
            fields["eval"].alias("eval"),
            fields["clock_s"].alias("clock_s"),
            text.alias("text"),
        )

    return F.sort_array(F.transform(plies.annotated_ply_texts(movetext), parse_ply))


def move_table(
    games: DataFrame, *leading_cols: str, cohort: Cohort | None = None
) -> DataFrame:
    """Return one row per annotated ply of each game in `cohort` (default: the move cohort).

    `leading_cols` names extra columns to prepend: any column of `games`, or `match_no`, the ply's
    position among its game's annotated plies.

    Each ply's predecessor is looked up in the game's own array of plies. This avoids a shuffle,
    supports streaming DataFrames and keeps games with duplicate ids separate.
    """
    previous_ply = F.get("plies", F.col("index") - 1)
    fields = plies.annotated_ply_fields(F.col("ply.text")) | {
        **{name: F.col(f"ply.{name}") for name in ("match_no", "eval", "clock_s")},
        "previous": F.when(
            previous_ply["is_black"] == F.col("ply.is_black"), previous_ply
        ),
    }
    # Use an outer explode: an inner one makes Spark parse the plies again to filter on array size.
    return (
        select_cohort(games, move_cohort() if cohort is None else cohort)
        .withColumn("plies", _plies_by_color(F.col("movetext")))
        .select("*", F.posexplode_outer("plies").alias("index", "ply"))
        .filter(F.col("index").isNotNull())
        .withColumns(fields)
        .withColumns(
            {"thinking_s": _thinking_s(), "eval_gain": _eval_gain().cast("float")}
        )
        .withColumn("eval", F.col("eval").cast("float"))
        .select(*leading_cols, *MOVE_COLUMNS)
    )


def time_and_gain_from_feed(feed: DataFrame) -> DataFrame:
    """Compute `thinking_s` and `eval_gain` from one row per ply, in any order and with gaps.

    Rows are deduplicated, and plies without a well-formed label, evaluation and clock are skipped.
    """
    label = F.col("move_label")
    evaluation = F.col("eval_text")
    clock = F.col("clock_text")
    valid_plies = (
        feed.filter(matches_pattern(label, plies.LABEL))
        .filter(
            matches_pattern(evaluation, plies.EVAL)
            & matches_pattern(clock, plies.CLOCK)
        )
        .select(
            "game_id",
            "ply_no",
            plies.label_number(label).alias("move_number"),
            plies.label_color(label).alias("color"),
            plies.clock_seconds(clock).alias("clock_s"),
            evaluation.cast("double").alias("eval"),
            chess.base_seconds(F.col("time_control")).alias("base_s"),
            chess.increment_seconds(F.col("time_control")).alias("increment_s"),
        )
    )
    return distinct_with_previous(valid_plies, ["game_id", "color"], "ply_no").select(
        "game_id",
        "ply_no",
        "move_number",
        "color",
        "clock_s",
        _thinking_s().alias("thinking_s"),
        "eval",
        _eval_gain().alias("eval_gain"),
    )
