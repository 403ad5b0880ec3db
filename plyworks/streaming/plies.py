"""Streaming jobs on live ply events, which may be out of order, duplicated or missing.

A late ply can fill any gap, so every ply's values are kept in state. State is keyed by fixed-size
game segment, which bounds the state row size for any game length while most games fit in one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.functions import chess, plies
from plyworks.functions.numbers import floor_div, matches_pattern
from plyworks.functions.utc import HOUR_S, gap_exceeds
from plyworks.sources import schemas
from plyworks.sources.commits import CommitLog
from plyworks.streaming.jobs import StreamJob, UpsertJob, commit_updates

PLIES_PER_CHUNK = 512


def _chunk_index(ply_no: Column) -> Column:
    return floor_div(ply_no, PLIES_PER_CHUNK)


def _buffer_plies_by_segment(
    stream_df: DataFrame, keys: Sequence[str], step: int, **fields: Column
) -> DataFrame:
    """Collect distinct plies and their `fields`, sorted, into `seen` per key and `stretch`.

    `stretch` is the segment index. Each ply is also added to the segment containing
    `ply_no + step`, so that lookbacks work across segment boundaries.
    """
    ply_no = F.col("ply_no")
    segment_ids = F.sequence(
        _chunk_index(ply_no), _chunk_index(ply_no.cast("long") + step)
    )
    ply = F.struct(ply_no, *(value.alias(name) for name, value in fields.items()))
    return (
        stream_df.withColumn("stretch", F.explode(segment_ids))
        .groupBy(*keys, "stretch")
        .agg(F.sort_array(F.collect_set(ply)).alias("seen"))
    )


class LiveClocks(UpsertJob):
    """Track each side's clock and thinking time. A ply is timed once the one before it is in."""

    feed_schema = schemas.PLY_FEED
    schema = """
        game_id string, color string, stretch long, plies int, last_ply_no int, last_clock_s int,
        timed_plies int, thinking_total_s long, longest_think_s int
    """
    keys = ("game_id", "color", "stretch")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        def compute_thinking_time(ply: Column, index: Column) -> Column:
            prev_ply = F.get("seen", index - 1)
            elapsed_s = prev_ply["clock_s"] + ply["increment_s"] - ply["clock_s"]
            return F.when(ply["ply_no"] - prev_ply["ply_no"] == 2, elapsed_s)

        clock_text = F.col("clock_text")
        valid_df = stream_df.filter(matches_pattern(clock_text, plies.CLOCK))
        segments_df = _buffer_plies_by_segment(
            valid_df.withColumn("color", chess.color_of_ply(F.col("ply_no"))),
            ["game_id", "color"],
            step=2,
            clock_s=plies.clock_seconds(clock_text),
            increment_s=chess.increment_seconds(F.col("time_control")),
        )
        segment_plies = F.filter(
            "seen", lambda ply: _chunk_index(ply["ply_no"]) == F.col("stretch")
        )
        thinking_times = F.array_compact(F.transform("seen", compute_thinking_time))
        return segments_df.withColumns(
            {"own": segment_plies, "times": thinking_times}
        ).select(
            *self.keys,
            F.size("own").alias("plies"),
            F.array_max("own")["ply_no"].alias("last_ply_no"),
            F.array_max("own")["clock_s"].alias("last_clock_s"),
            F.size("times").alias("timed_plies"),
            F.expr("aggregate(times, 0L, (total, s) -> total + s)").alias(
                "thinking_total_s"
            ),
            F.array_max("times").alias("longest_think_s"),
        )

    def read(self) -> DataFrame:
        segments_df = super().read().filter(F.col("plies") > 0)
        return segments_df.groupBy("game_id", "color").agg(
            F.sum("plies").alias("plies"),
            F.max("last_ply_no").alias("last_ply_no"),
            F.max_by("last_clock_s", "last_ply_no").alias("last_clock_s"),
            F.sum("timed_plies").alias("timed_plies"),
            F.sum("thinking_total_s").alias("thinking_total_s"),
            F.max("longest_think_s").alias("longest_think_s"),
        )


class BlunderAlerts(StreamJob):
    """Emit one alert per move whose evaluation drops two or more pawns from the previous ply.

    A segment is rescanned on every update, so the two plies can arrive in either order. Alerts
    are deduplicated against those already emitted.
    """

    feed_schema = schemas.PLY_FEED
    schema = """
        game_id string, ply_no int, color string, san string, played_at timestamp,
        eval_before double, eval_after double, loss double
    """

    # Plies whose timestamps differ by more than this are not treated as consecutive.
    MAX_APART_S = HOUR_S

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._alerts = CommitLog(spark, f"{output_dir}/table", self.schema)

    def read(self) -> DataFrame:
        return self._alerts.read_all()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        new_alerts_df = self._blunders(stream_df).dropDuplicates(["game_id", "ply_no"])
        return commit_updates(new_alerts_df, self._alerts, self._alerts.write)

    def _blunders(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(matches_pattern(F.col("eval_text"), plies.EVAL))
        fields = {name: F.col(name) for name in ("san", "played_at", "eval_text")}
        pairs_df = (
            _buffer_plies_by_segment(valid_df, ["game_id"], step=1, **fields)
            .select("game_id", "seen", F.posexplode("seen").alias("index", "ply"))
            .select(
                "game_id", "ply.*", F.get("seen", F.col("index") - 1).alias("before")
            )
        )
        time_cols = ("before.played_at", "played_at")
        eval_cols = (F.col("before.eval_text"), F.col("eval_text"))
        eval_before, eval_after = (col.cast(plies.EXACT_EVAL) for col in eval_cols)
        color = chess.color_of_ply(F.col("ply_no"))
        loss = chess.to_player_perspective(eval_before - eval_after, color)
        return (
            pairs_df.filter(F.col("ply_no") - F.col("before.ply_no") == 1)
            .filter(
                ~gap_exceeds(
                    F.greatest(*time_cols), F.least(*time_cols), self.MAX_APART_S
                )
            )
            .filter(loss >= chess.BLUNDER_PAWNS)
            .select(
                "game_id",
                "ply_no",
                color.alias("color"),
                "san",
                "played_at",
                eval_before.cast("double").alias("eval_before"),
                eval_after.cast("double").alias("eval_after"),
                loss.cast("double").alias("loss"),
            )
        )
