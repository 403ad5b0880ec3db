"""Streaming jobs that consume PGN records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.archive.cohorts import in_cohort, player_cohort
from plyworks.archive.games import parse_games
from plyworks.functions.chess import WHITE_WINS
from plyworks.functions.pgn import is_game
from plyworks.functions.utc import HOUR_S, gap_exceeds, utc_hour
from plyworks.moves.derive import move_table
from plyworks.plans.merges import delivered_games
from plyworks.players.levels import win_totals, with_win_rate
from plyworks.players.sides import rated_sides
from plyworks.sources import schemas
from plyworks.sources.commits import CommitLog
from plyworks.streaming.jobs import (
    AppendJob,
    StreamJob,
    UpsertJob,
    commit_updates,
    deduplicate_stream,
)
from plyworks.streaming.versions import version_changes


class MoveIngest(AppendJob):
    """Append the moves of incoming games to the move table. Redeliveries are not deduplicated."""

    feed_schema = schemas.PGN_RECORDS
    schema = f"record_id long, match_no int, {schemas.MOVES}"

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        return move_table(parse_games(stream_df), "record_id", "match_no")


class GameVersions(AppendJob):
    """Emit each distinct version of a game once, deduplicating on its PGN text.

    Only the SHA-256 hash of the text is kept in state.
    """

    feed_schema = schemas.PGN_RECORDS
    schema = """
        text_sha256 string, game_id string, white string, black string, result string, text string
    """

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        pgn = F.col("pgn")
        hashed_df = stream_df.filter(is_game(pgn)).withColumn(
            "text_sha256", F.sha2(pgn, 256)
        )
        deduped_df = deduplicate_stream(
            hashed_df, ["text_sha256"], delivery=F.col("record_id")
        )
        games_df = parse_games(deduped_df.withColumn("text", pgn))
        return games_df.select(schemas.column_names(self.schema))


class HourlyGames(UpsertJob):
    """Count game records by UTC hour played and speed; late data updates its event-time hour."""

    feed_schema = schemas.PGN_RECORDS
    schema = "hour_start timestamp, speed string, games long, white_wins long, late_games long"
    keys = ("hour_start", "speed")

    LATE_AFTER_S = 6 * HOUR_S

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        played_at = F.col("played_at")
        is_late = gap_exceeds(F.col("received_at"), played_at, self.LATE_AFTER_S)
        return (
            parse_games(stream_df)
            .filter(played_at.isNotNull())
            .groupBy(utc_hour(played_at).alias("hour_start"), "speed")
            .agg(
                F.count("*").alias("games"),
                F.count_if(F.col("result") == WHITE_WINS).alias("white_wins"),
                F.count_if(is_late).alias("late_games"),
            )
        )


class PlayerRatings(UpsertJob):
    """Track each player's current and peak rating, ordering games by event time, not arrival."""

    feed_schema = schemas.PGN_RECORDS
    schema = """
        player string, current_rating int, peak_rating int, last_game_id string,
        last_played_at timestamp
    """
    keys = ("player",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        order_cols = ("played_at", "received_at", "record_id", "is_black")
        latest = F.max(F.struct(*order_cols, "new_rating", "game_id"))
        return (
            rated_sides(parse_games(stream_df))
            .filter(F.col("rating") > 0)
            .groupBy("player")
            .agg(
                latest.alias("latest"),
                F.max("new_rating").cast("int").alias("peak_rating"),
            )
            .select(
                "player",
                F.col("latest.new_rating").cast("int").alias("current_rating"),
                "peak_rating",
                F.col("latest.game_id").alias("last_game_id"),
                F.col("latest.played_at").alias("last_played_at"),
            )
        )


class WinRate(StreamJob):
    """Maintain the win rate per rating bucket; a correction retracts the game's prior version."""

    feed_schema = schemas.PGN_RECORDS

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "elo_bucket int, total_games long, total_wins long"
        self._totals = CommitLog(spark, f"{output_dir}/totals", schema)

    def read(self) -> DataFrame:
        return with_win_rate(self._totals.read_latest())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Keep versions outside the cohort too, since they may supersede one that was counted.
        games_df = delivered_games(stream_df).select(
            "game_id",
            F.unix_micros("received_at").alias("received_at"),
            "record_id",
            "result",
            "white_bucket",
            "black_bucket",
            in_cohort(player_cohort()).alias("counts"),
        )
        changes_df = version_changes(games_df, "game_id", ["received_at", "record_id"])
        return commit_updates(changes_df.filter("counts"), self._totals, self._count)

    def _count(self, changes_df: DataFrame, batch_id: int) -> None:
        df = self._totals.read(batch_id - 1).unionByName(
            win_totals(changes_df, F.col("sign"))
        )
        sums = (F.sum(name).alias(name) for name in ("total_games", "total_wins"))
        self._totals.write(
            df.groupBy("elo_bucket").agg(*sums).filter("total_games > 0"), batch_id
        )
