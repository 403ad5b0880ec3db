"""End-to-end pipeline that builds all reports and clusters from a PGN archive."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.archive.cohorts import player_cohort, select_cohort
from plyworks.clustering import kmeans
from plyworks.clustering.model import ClusterModel
from plyworks.clustering.plots import labelled_points
from plyworks.moves.derive import move_table
from plyworks.moves.sampling import sample_rows
from plyworks.moves.thinking import thinking_time_stats
from plyworks.plans.exports import ingest_games
from plyworks.players.levels import rating_progress, win_rate_by_rating
from plyworks.sources import folders, schemas
from plyworks.sources.point_files import write_point_folder
from plyworks.sources.tables import write_table

_log = logging.getLogger(__name__)

# Maps each output table to the column that is summed for its checksum.
CHECK_COLUMNS = {
    "games": "white_elo",
    "moves": "thinking_s",
    "win_rate": "total_wins",
    "rating_progress": "players",
    "thinking_stats": "move_number",
    "points": "move_number",
}


def _build_stages(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> dict[str, Callable]:
    """Return the stages in run order. Each reads upstream output and writes to a given path."""

    def read_stage(stage: str, schema: str | None = None) -> DataFrame:
        return spark.read.load(f"{output_dir}/{stage}", "parquet", schema)

    def read_games() -> DataFrame:
        return read_stage("games", f"archive_name string, {schemas.GAMES}")

    def read_cohort_games() -> DataFrame:
        return select_cohort(read_games(), player_cohort())

    def read_moves() -> DataFrame:
        return read_stage("moves", schemas.MOVES)

    def build_points() -> DataFrame:
        return labelled_points(
            read_moves(), ClusterModel.load(spark, f"{output_dir}/model")
        )

    return {
        "games": lambda path: ingest_games(spark, archive_dir, path),
        "moves": lambda path: write_table(move_table(read_games()), path),
        "win_rate": lambda path: write_table(
            win_rate_by_rating(read_cohort_games()), path
        ),
        "rating_progress": lambda path: write_table(
            rating_progress(read_cohort_games()), path
        ),
        "thinking_stats": lambda path: write_table(
            thinking_time_stats(read_moves()), path
        ),
        "model": lambda path: kmeans.fit(read_moves()).save(spark, path),
        "points": lambda path: write_table(build_points(), path),
        "point_sample": lambda path: write_point_folder(
            sample_rows(read_stage("points")), path
        ),
    }


def run_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    stop_after: str | None = None,
) -> list[str]:
    """Build the game table, move table, reports and clusters from a directory of PGN files.

    Each stage writes to a directory named after it, then marks it complete. A rerun skips completed
    stages and recomputes a partially written one. Returns the names of the stages executed.
    """
    stages = _build_stages(spark, archive_dir, output_dir)
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"There is no stage {stop_after!r}; the stages are {', '.join(stages)}."
        )

    executed_stages = []
    for name, run_stage in stages.items():
        path = f"{output_dir}/{name}"
        if not folders.is_complete(spark, path):
            _log.info("Writing %s", path)
            with folders.scratch_scope():
                run_stage(path)
            folders.mark_complete(spark, path)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def output_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and checksum of each output table, for comparing runs."""
    summaries = (
        spark.read.load(f"{output_dir}/{name}", "parquet", f"{column} long").agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(column), F.lit(0)).alias("check_sum"),
        )
        for name, column in CHECK_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, summaries)
