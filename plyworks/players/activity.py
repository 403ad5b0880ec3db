"""Active players per period, from daily HyperLogLog sketches that merge without a rescan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.presence import all_not_null
from plyworks.functions.utc import utc_date
from plyworks.players.sides import named_sides

# 2 ** 14 registers take 16 KB per day and give a standard error below 1%.
_LOG2_REGISTERS = 14


def daily_sketches(headers: DataFrame) -> DataFrame:
    """Return the exact count of named sides and an HLL sketch of their players per UTC day."""
    return (
        named_sides(headers.filter(all_not_null("played_at")))
        .groupBy(utc_date(F.col("played_at")).alias("play_date"))
        .agg(
            F.count("*").alias("sides"),
            F.hll_sketch_agg("player", _LOG2_REGISTERS).alias("sketch"),
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Return side counts and approximate distinct player counts per day, per month and overall.

    A day may have multiple sketches, for example one per batch.
    """
    periods = F.create_map(
        *(F.lit("day"), F.date_format("play_date", "yyyy-MM-dd")),
        *(F.lit("month"), F.date_format("play_date", "yyyy-MM")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_name"), "sides", "sketch"
        )
        .groupBy("grain", "period_name")
        .agg(
            F.sum("sides").alias("sides"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
    )
