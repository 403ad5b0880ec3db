"""How players spend their time. Negative thinking times and repeated rows count as they are."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.chess import (
    BLACK,
    COLORS,
    FINISHED,
    game_phase,
    to_player_perspective,
    white_score,
)
from plyworks.functions.numbers import clip, finite_or_null, floor_to
from plyworks.functions.presence import unique_value_or_null, is_non_empty, all_not_null
from plyworks.operators.distributions import distribution
from plyworks.operators.groups import share_within
from plyworks.operators.lineage import as_lookup
from plyworks.players.sides import distinct_games, with_mover
from plyworks.sources import schemas
from plyworks.sources.csv_files import read_csv, write_csv

# Grouping keys for moves with comparable thinking times. Different increments are pooled.
SITUATION_KEYS = ["move_number", "color", "base_s"]

# Maps each piece to the characters its moves start with in standard algebraic notation (SAN).
PIECE_LETTERS = {
    "king": "K",
    "queen": "Q",
    "rook": "R",
    "bishop": "B",
    "knight": "N",
    "castle": "O",
    "pawn": "abcdefgh",
}

# Maps statistics columns to their header names in the legacy CSV format.
LEGACY_STATS_HEADER = {
    "move_number": "MoveNumber",
    "color": "MoveColor",
    "base_s": "StartingTime",
    "mean_s": "AverageThinkingTime",
    "p90_s": "90thPercentileThinkingTime",
    "p10_s": "10thPercentileThinkingTime",
    "stddev_s": "StdDevThinkingTime",
}


def thinking_time_stats(moves: DataFrame) -> DataFrame:
    """Compute count, mean, exact p90 and p10, and stddev per move number, color and base time."""
    return distribution(moves, SITUATION_KEYS, "thinking_s", [90, 10]).select(
        *SITUATION_KEYS,
        F.col("n").alias("moves"),
        *(F.col(name).alias(f"{name}_s") for name in ("mean", "p90", "p10", "stddev")),
    )


def write_stats(moves: DataFrame, path: str, older_format: bool = False) -> None:
    """Write `thinking_time_stats` as CSV, sorted by `SITUATION_KEYS`."""
    stats = thinking_time_stats(moves).orderBy(*SITUATION_KEYS)
    if older_format:
        stats = stats.select(*LEGACY_STATS_HEADER).toDF(*LEGACY_STATS_HEADER.values())
    write_csv(stats, path)


def read_stats(spark: SparkSession, path: str, older_format: bool = False) -> DataFrame:
    """Read the output of `write_stats` with its schema. The legacy format has no `moves` count."""
    if not older_format:
        return read_csv(spark, path, schemas.THINKING_STATS, multiline=True)
    types = dict(map(str.split, schemas.THINKING_STATS.split(",")))
    schema = ", ".join(
        f"`{name}` {types[column]}" for column, name in LEGACY_STATS_HEADER.items()
    )
    return read_csv(spark, path, schema, multiline=True).toDF(*LEGACY_STATS_HEADER)


def compare_to_baseline(moves: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare current thinking times with the p10-p90 band of each group in the baseline.

    Moves are pre-aggregated by distinct thinking time before the join to avoid hot keys.
    """
    renames = {name: f"old_{name}" for name in ("mean_s", "p90_s", "p10_s", "stddev_s")}
    time_counts = (
        moves.filter(all_not_null("thinking_s"))
        .groupBy(*SITUATION_KEYS, "thinking_s")
        .count()
    )
    time = F.col("thinking_s")
    count = F.coalesce("count", F.lit(0))
    return (
        baseline.withColumnsRenamed(renames)
        .join(time_counts, list(SITUATION_KEYS), "left")
        .groupBy(*SITUATION_KEYS, *renames.values())
        .agg(
            F.sum(count).alias("moves"),
            F.try_divide(F.sum(time.cast("double") * count), F.sum(count)).alias(
                "mean_s"
            ),
            F.sum(F.when(time < F.col("old_p10_s"), count).otherwise(0)).alias(
                "below_band"
            ),
            F.sum(F.when(time > F.col("old_p90_s"), count).otherwise(0)).alias(
                "above_band"
            ),
        )
    )


def thinking_time_series(
    stats: DataFrame,
    base_s: int = 900,
    max_move: int = 80,
    colors: Sequence[str] = COLORS,
) -> DataFrame:
    """Return the mean, p10, p90 and stddev series per color for plotting one base time."""
    in_plot_range = (F.col("base_s") == base_s) & (F.col("move_number") <= max_move)
    return (
        stats.filter(in_plot_range & F.col("color").isin(*colors))
        .select("color", "move_number", "mean_s", "p10_s", "p90_s", "stddev_s")
        .orderBy("color", "move_number")
    )


def thinking_time_by_rating(moves: DataFrame, band_width: int = 200) -> DataFrame:
    """Compute exact percentiles, min and max by White's rating band, base time and move number."""
    keys = ["rating_band", "base_s", "move_number"]
    banded_moves = moves.filter(
        all_not_null("white_elo", "base_s", "move_number", "thinking_s")
    ).withColumn(
        "rating_band", floor_to(F.col("white_elo"), band_width).try_cast("int")
    )
    return distribution(banded_moves, keys, "thinking_s", [10, 50, 90]).select(
        *keys,
        F.col("n").alias("moves"),
        *(
            F.col(name).alias(f"{name}_s")
            for name in ("mean", "min", "p10", "p50", "p90", "max")
        ),
    )


def thinking_time_by_piece(moves: DataFrame) -> DataFrame:
    """Mean thinking time and gain for the mover, by piece moved, capture and check."""
    san = F.col("san")
    first_char = F.substring(san, 1, 1)
    piece = F.coalesce(
        *(
            F.when(first_char.isin(*letters), name)
            for name, letters in PIECE_LETTERS.items()
        ),
        F.lit("other"),
    )
    return (
        with_mover(moves.filter(is_non_empty("san")))
        .groupBy(
            piece.alias("piece"),
            san.contains("x").alias("is_capture"),
            (san.contains("+") | san.contains("#")).alias("is_check"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg("thinking_s").alias("mean_thinking_s"),
            F.avg(
                to_player_perspective(
                    finite_or_null(F.col("eval_gain")), F.col("color")
                )
            ).alias("mean_own_gain"),
        )
    )


def thinking_outliers(moves: DataFrame, max_z: float = 4.0) -> DataFrame:
    """Return moves whose thinking time is over `max_z` standard deviations from the group mean."""
    timed_moves = moves.filter(all_not_null(*SITUATION_KEYS, "thinking_s"))
    group_stats = (
        timed_moves.groupBy(*SITUATION_KEYS)
        .agg(
            F.avg("thinking_s").alias("mean_s"),
            F.stddev_samp("thinking_s").alias("stddev_s"),
        )
        .filter(F.col("stddev_s") > 0)
    )
    return (
        timed_moves.join(as_lookup(group_stats), SITUATION_KEYS)
        .withColumn(
            "z_score", (F.col("thinking_s") - F.col("mean_s")) / F.col("stddev_s")
        )
        .filter(F.abs("z_score") > max_z)
        .select(
            "game_id", *SITUATION_KEYS, "thinking_s", "mean_s", "stddev_s", "z_score"
        )
    )


def opening_time_use(moves: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute thinking time per opening code and game phase, and its share of the code's total.

    Moves are pre-aggregated by game and phase before joining to the headers, so the join sees at
    most three rows per game ID. Moves with an unknown opening are grouped under `?`.
    """
    phase_totals = (
        moves.filter(all_not_null("move_number", "thinking_s"))
        .groupBy("game_id", game_phase(F.col("move_number")).alias("phase"))
        .agg(F.count("*").alias("moves"), F.sum("thinking_s").alias("total_s"))
    )
    return (
        phase_totals.join(distinct_games(headers, "eco"), "game_id", "left")
        .fillna("?", ["eco"])
        .groupBy("eco", "phase")
        .agg(
            F.count_if(is_non_empty("game_id")).alias("games"),
            F.sum("moves").alias("moves"),
            F.sum("total_s").alias("total_s"),
        )
        .withColumn("mean_thinking_s", F.col("total_s") / F.col("moves"))
        .withColumn("time_share", share_within("total_s", "eco"))
        .drop("total_s")
    )


def clock_lead_value(moves: DataFrame, max_pawns: int = 3) -> DataFrame:
    """Compute White's mean score by game phase, evaluation and clock lead.

    Uses the position after each full move of a finished game, provided its rows agree on both
    clocks and the evaluation. The evaluation is clipped to +/-`max_pawns` and rounded to the
    nearest pawn. The lead is clipped to +/-50% of the base time and rounded to the nearest 10%.
    """
    color, result = F.col("color"), F.col("result")
    white_clock, black_clock = (
        unique_value_or_null(F.when(color == c, F.col("clock_s"))) for c in COLORS
    )
    positions = (
        moves.filter(is_non_empty("game_id") & all_not_null("move_number"))
        .filter(result.isin(*FINISHED) & (F.col("base_s") > 0))
        .groupBy("game_id", "move_number", "base_s", white_score(result).alias("score"))
        .agg(
            (white_clock.cast("long") - black_clock).alias("lead_s"),
            unique_value_or_null(F.when(color == BLACK, finite_or_null(F.col("eval"))))
            .cast("double")
            .alias("eval"),
        )
        .filter(all_not_null("lead_s", "eval"))
    )
    eval_bucket = F.floor(clip(F.col("eval"), -max_pawns, max_pawns) + 0.5)
    lead_bucket = F.floor(clip(10 * F.col("lead_s") / F.col("base_s"), -5, 5) + 0.5)
    return positions.groupBy(
        game_phase(F.col("move_number")).alias("phase"),
        eval_bucket.alias("pawns"),
        (lead_bucket * 10).alias("clock_lead_percent"),
    ).agg(F.count("*").alias("positions"), F.avg("score").alias("white_score"))
