"""Time series analysis of each player's games.

The data can be heavily skewed toward one account, typically a bot, so no job here sorts all of a
player's games in one task. Each either pre-aggregates by day or hour, or splits them into blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.chess import expected_score, has_won, score
from plyworks.functions.numbers import bucket_lower_bound, floor_div
from plyworks.functions.presence import is_non_empty, all_not_null
from plyworks.functions.utc import DAY_S, HOUR_S, gap_exceeds, utc_date
from plyworks.operators.sequences import (
    BLOCK,
    with_balanced_blocks,
    run_number,
    with_previous,
)
from plyworks.players.sides import (
    RATING_DIFFS,
    RATINGS,
    SIDE_ORDER,
    distinct_finished_games,
    distinct_games,
    distinct_rated_sides,
    game_sides,
    named_sides,
)

TREND_DAYS = 30

# Bucket lower bounds for the gap between consecutive game starts. The first, 0, is implicit.
PAUSE_BANDS_S = (HOUR_S // 4, HOUR_S, DAY_S)


def daily_rating_history(headers: DataFrame) -> DataFrame:
    """Compute open/high/low/close ratings and the rolling 30-day change per player and UTC day."""
    sort_key = F.struct(*SIDE_ORDER)
    daily_ratings = (
        distinct_rated_sides(headers)
        .groupBy("player", utc_date(F.col("played_at")).alias("play_date"))
        .agg(
            F.count("*").alias("games"),
            F.min_by("rating", sort_key).cast("long").alias("open_rating"),
            F.max("new_rating").alias("high_rating"),
            F.min("new_rating").alias("low_rating"),
            F.max_by("new_rating", sort_key).alias("close_rating"),
            F.sum("rating_diff").alias("day_diff"),
        )
    )
    day_window = Window.partitionBy("player").orderBy(F.unix_date("play_date"))
    rolling_diff = F.sum("day_diff").over(day_window.rangeBetween(1 - TREND_DAYS, 0))
    return daily_ratings.withColumn(f"diff_{TREND_DAYS}d", rolling_diff).drop(
        "day_diff"
    )


def playing_sessions(headers: DataFrame, max_gap_s: int = HOUR_S) -> DataFrame:
    """Sessionize each player's games, grouping those that start at most `max_gap_s` apart.

    Games in the same time slot of that length always share a session, so they are pre-aggregated
    per slot and only the slots are sorted.
    """
    games = distinct_games(
        headers.filter(all_not_null("played_at")),
        "played_at",
        "white",
        "black",
        "result",
        *RATING_DIFFS,
    )
    slots = (
        named_sides(games.fillna(0, RATING_DIFFS))
        .groupBy(
            "player", floor_div(F.unix_seconds("played_at"), max_gap_s).alias("slot")
        )
        .agg(
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
            F.count("*").alias("games"),
            F.count_if(has_won(F.col("result"), F.col("color"))).alias("wins"),
            F.sum("rating_diff").alias("total_rating_diff"),
        )
    )
    slot_window = Window.partitionBy("player").orderBy("slot")
    previous_game_at = F.lag("last_played_at").over(slot_window)
    is_new_session = gap_exceeds(F.col("first_played_at"), previous_game_at, max_gap_s)
    return (
        slots.withColumn("session_no", run_number(~is_new_session, slot_window))
        .groupBy("player", "session_no")
        .agg(
            F.min("first_played_at").alias("first_played_at"),
            F.max("last_played_at").alias("last_played_at"),
            *(
                F.sum(name).alias(name)
                for name in ("games", "wins", "total_rating_diff")
            ),
        )
    )


def rating_chain_breaks(headers: DataFrame) -> DataFrame:
    """Return the sides whose rating differs from the player's rating after their previous game."""
    sides = distinct_rated_sides(headers).select(
        "player", *SIDE_ORDER, "color", "rating", "new_rating"
    )
    blocks = with_balanced_blocks(sides, ["player", *SIDE_ORDER])
    rating_jump = F.col("rating") - F.col("previous.new_rating")
    mismatches = with_previous(
        blocks, ["player"], SIDE_ORDER, ["game_id", "new_rating"], rating_jump != 0
    )
    return mismatches.select(
        "game_id",
        "color",
        "player",
        F.col("previous.game_id").alias("previous_game_id"),
        "rating",
        F.col("previous.new_rating").alias("expected_rating"),
        rating_jump.alias("jump"),
    )


def form_after_result(headers: DataFrame) -> DataFrame:
    """Aggregate scores by the result of the player's previous game and the time since it.

    `surplus` is the mean of actual minus expected score. A negative value after losses that decays
    with time indicates tilt. The previous game is the player's most recent one of any kind; if it
    was unfinished or self-play, the game that follows it is excluded.
    """
    order_cols = ["played_at", "game_id", "color"]
    columns = ("played_at", "white", "black", "result", *RATINGS)
    is_not_self_play = ~F.col("player").eqNullSafe(F.col("opponent"))
    rating_gap = F.col("rating").cast("long") - F.col("opponent_rating")
    sides = named_sides(
        distinct_games(headers.filter(all_not_null("played_at")), *columns)
    ).select(
        "player",
        *order_cols,
        F.when(is_not_self_play, score(F.col("result"), F.col("color"))).alias("score"),
        F.when(is_non_empty("opponent"), expected_score(rating_gap)).alias("expected"),
    )
    blocks = with_balanced_blocks(sides, ["player", *order_cols])
    gap_s = F.unix_seconds("played_at") - F.unix_seconds("previous.played_at")
    return (
        with_previous(blocks, ["player"], order_cols, ["played_at", "score"])
        .filter(all_not_null("previous.score", "score", "expected"))
        .groupBy(
            F.col("previous.score").alias("previous_score"),
            bucket_lower_bound(gap_s, PAUSE_BANDS_S).alias("pause_from_s"),
        )
        .agg(
            F.count("*").alias("games"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col("score") - F.col("expected")).alias("surplus"),
        )
    )


def _summarise_block_runs(sides: DataFrame) -> DataFrame:
    """Reduce each block of a player's games to at most five runs of equal scores.

    The first and last runs are kept because they may continue in an adjacent block. Interior runs
    are collapsed to the longest run per score, with `games` holding their combined game count.
    """
    points, run_no = F.col("score"), F.col("run_no")
    block_window = Window.partitionBy("player", BLOCK)
    game_window = block_window.orderBy("played_at", "game_id")
    runs = (
        with_balanced_blocks(sides, ["player", "played_at", "game_id"])
        .withColumn(
            "run_no", run_number(points == F.lag(points).over(game_window), game_window)
        )
        .withColumn("last_run_no", F.max(run_no).over(block_window))
        .groupBy("player", BLOCK, points, run_no, "last_run_no")
        .agg(F.count("*").alias("length"), F.min("played_at").alias("started_at"))
    )
    boundary_run_no = F.when((run_no == 1) | (run_no == F.col("last_run_no")), run_no)
    return runs.groupBy("player", BLOCK, points, boundary_run_no).agg(
        F.min(run_no).alias("run_no"),
        F.sum("length").alias("games"),
        F.max("length").alias("length"),
        F.min(F.struct(-F.col("length"), "started_at"))["started_at"].alias(
            "started_at"
        ),
    )


def win_streaks(headers: DataFrame) -> DataFrame:
    """Compute each player's longest winning and losing streaks and current winning streak."""
    points = F.col("score")
    sides = game_sides(
        distinct_finished_games(headers.filter(all_not_null("played_at")), "played_at")
    ).select(
        "player",
        "played_at",
        "game_id",
        score(F.col("result"), F.col("color")).alias("score"),
    )
    run_window = Window.partitionBy("player").orderBy(BLOCK, "run_no")
    is_block_start = F.col(BLOCK) != F.lag(BLOCK).over(run_window)
    continues_streak = is_block_start & (points == F.lag(points).over(run_window))
    streaks = (
        _summarise_block_runs(sides)
        .withColumn("streak_no", run_number(continues_streak, run_window))
        .groupBy("player", "streak_no")
        .agg(
            F.sum("games").alias("games"),
            F.sum(F.when(points == 1, F.col("length")).otherwise(0)).alias("wins"),
            F.sum(F.when(points == 0, F.col("length")).otherwise(0)).alias("losses"),
            F.min(F.when(points == 1, F.col("started_at"))).alias("wins_from"),
        )
    )
    return streaks.groupBy("player").agg(
        F.sum("games").alias("games"),
        F.max("wins").alias("longest_wins"),
        F.max("losses").alias("longest_losses"),
        F.min(F.struct(-F.col("wins"), "wins_from"))["wins_from"].alias(
            "best_run_from"
        ),
        F.max_by("wins", "streak_no").alias("current_wins"),
    )
