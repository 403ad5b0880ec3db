"""Player rankings, rating bucket transitions and retention by UTC calendar month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.chess import rating_bucket
from plyworks.functions.presence import all_not_null
from plyworks.functions.utc import utc_month
from plyworks.operators.distributions import with_rank
from plyworks.operators.groups import share_within, top_per_group
from plyworks.players.sides import (
    SIDE_ORDER,
    distinct_rated_sides,
    named_sides,
    rated_sides,
)


def player_months(headers: DataFrame) -> DataFrame:
    """Aggregate game count, total rating change and mean bucket per player and active month."""
    return (
        distinct_rated_sides(headers)
        .groupBy("player", utc_month(F.col("played_at")).alias("month_start"))
        .agg(
            F.count("*").alias("games"),
            F.sum("rating_diff").alias("total_rating_diff"),
            F.floor(F.avg(rating_bucket(F.col("rating")))).alias("mean_bucket"),
        )
    )


def top_climbers(headers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the players with the largest rating gain per month and rating bucket."""
    group_cols = ["month_start", "mean_bucket"]
    climbers = player_months(headers).filter(F.col("total_rating_diff") > 0)
    return top_per_group(
        climbers, group_cols, [F.desc("total_rating_diff"), "player"], top_n
    ).select(*group_cols, "place", "player", "games", "total_rating_diff")


def bucket_migration(headers: DataFrame) -> DataFrame:
    """Count month-over-month rating bucket transitions. A null `to_bucket` means inactive."""
    month_window = Window.partitionBy("player").orderBy("month_start")
    is_active_next_month = F.lead("month_start").over(month_window) == F.add_months(
        "month_start", 1
    )
    transitions = player_months(headers).select(
        "month_start",
        F.col("mean_bucket").alias("from_bucket"),
        F.when(is_active_next_month, F.lead("mean_bucket").over(month_window)).alias(
            "to_bucket"
        ),
    )
    return (
        transitions.groupBy(*transitions.columns)
        .agg(F.count("*").alias("players"))
        .withColumn("share", share_within("players", "month_start", "from_bucket"))
    )


def monthly_leaderboard(headers: DataFrame) -> DataFrame:
    """Rank all players by their latest rating as of the end of each month that has games.

    Ratings are forward-filled through months in which a player did not play, with `active` false.
    """
    # Duplicate games cannot change which side is the latest, so deduplication is unnecessary.
    sides = rated_sides(headers).withColumn("played_in", utc_month(F.col("played_at")))
    months = (
        sides.select("played_in").distinct().agg(F.collect_list("played_in")).scalar()
    )

    month_window = Window.partitionBy("player").orderBy("played_in")
    month_end_ratings = (
        sides.groupBy("player", "played_in")
        .agg(F.max_by("new_rating", F.struct(*SIDE_ORDER)).alias("rating"))
        .withColumns(
            {"replaced_in": F.lead("played_in").over(month_window), "months": months}
        )
    )
    effective_months = F.filter(
        "months",
        lambda month: (month >= F.col("played_in"))
        & F.coalesce(month < F.col("replaced_in"), F.lit(True)),
    )
    leaderboard = month_end_ratings.withColumn(
        "month_start", F.explode(effective_months)
    ).select(
        "month_start",
        "player",
        "rating",
        (F.col("month_start") == F.col("played_in")).alias("active"),
    )
    return with_rank(
        leaderboard, ["month_start"], -F.col("rating"), slice_width=2**16, name="place"
    )


def player_retention(headers: DataFrame) -> DataFrame:
    """Compute retention by first-month cohort: the players active 0, 1, 2... months later."""
    active_months = (
        named_sides(headers.filter(all_not_null("played_at")))
        .select("player", utc_month(F.col("played_at")).alias("month_start"))
        .distinct()
        .withColumn(
            "first_month", F.min("month_start").over(Window.partitionBy("player"))
        )
    )
    months_later = F.months_between("month_start", "first_month").cast("int")
    cohort_size = F.max("players").over(Window.partitionBy("first_month"))
    return (
        active_months.groupBy("first_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("players"))
        .withColumn("share", F.col("players") / cohort_size)
    )
