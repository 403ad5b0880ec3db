"""Cohort filters that select the games used in an analysis.

A cohort is an ordered mapping from a rejection reason to the condition that a game must
satisfy. Add an entry to the mapping to narrow a cohort further.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import UNTIMED
from plyworks.functions.numbers import floored_mean
from plyworks.functions.plies import has_annotated_ply
from plyworks.operators.groups import share_within

Cohort = dict[str, Column]


def _rating_gap(white_col: str, black_col: str) -> Column:
    return F.abs(F.col(white_col).cast("long") - F.col(black_col))


def _mean_rating(white_col: str, black_col: str) -> Column:
    return floored_mean(F.col(white_col), F.col(black_col))


def move_cohort(
    max_gap: int = 200,
    rating_range: tuple[int, int] = (1000, 2000),
    min_base_s: int = 600,
) -> Cohort:
    """Build the cohort of slow, annotated games between evenly matched club players.

    These are the games in which thinking time is meaningful.
    """
    return {
        "no_movetext": F.col("movetext") != "",
        "untimed": F.col("time_control") != UNTIMED,
        "rating_gap": _rating_gap("white_elo", "black_elo") <= max_gap,
        "rating_band": _mean_rating("white_elo", "black_elo").between(*rating_range),
        "too_fast": F.col("base_s") >= min_base_s,
        "unannotated": has_annotated_ply(F.col("movetext")),
    }


def rating_bucket_conditions(
    max_gap: int = 2, bucket_range: tuple[int, int] = (8, 22)
) -> Cohort:
    """Build conditions requiring similar rating buckets with a mean in the common range."""
    return {
        "bucket_gap": _rating_gap("white_bucket", "black_bucket") <= max_gap,
        "bucket_band": _mean_rating("white_bucket", "black_bucket").between(
            *bucket_range
        ),
    }


def player_cohort(max_gap: int = 2, bucket_range: tuple[int, int] = (8, 22)) -> Cohort:
    """Build the cohort of evenly matched games of any speed with non-empty movetext."""
    return {
        "no_movetext": F.col("movetext") != "",
        **rating_bucket_conditions(max_gap, bucket_range),
    }


def in_cohort(cohort: Cohort) -> Column:
    """Return a boolean column that is true when a game satisfies every cohort condition."""
    return reduce(and_, cohort.values(), F.lit(True))


def select_cohort(games: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the games that satisfy every cohort condition.

    Spark would push a plain filter below `parse_games` and re-parse a tag for every reference to
    it. Exploding an array of zero or one elements blocks predicate pushdown, so each tag is parsed
    once, which halves the runtime.
    """
    match_array = F.array_repeat(F.lit(True), in_cohort(cohort).cast("int"))
    return games.withColumn("is_kept", F.explode(match_array)).drop("is_kept")


def rejection_reason(cohort: Cohort) -> Column:
    """Return the reason for the first condition that a game fails, or null if it fails none."""
    return F.coalesce(
        *(F.when(~condition, reason) for reason, condition in cohort.items())
    )


def cohort_overlap(games: DataFrame) -> DataFrame:
    """Count games per archive for each combination of move and player cohort outcomes."""
    outcomes = games.select(
        "archive_name",
        F.coalesce(rejection_reason(move_cohort()), F.lit("kept")).alias(
            "move_verdict"
        ),
        F.coalesce(rejection_reason(player_cohort()), F.lit("kept")).alias(
            "player_verdict"
        ),
    )
    return (
        outcomes.groupBy(*outcomes.columns)
        .agg(F.count("*").alias("games"))
        .withColumn("share", share_within("games", "archive_name"))
    )
