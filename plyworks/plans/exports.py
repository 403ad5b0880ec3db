"""Single-step jobs that turn PGN files into CSV reports and clusters.

Each job overwrites its previous output and returns its result. With `preview`, it also prints the
first rows. With `older_format`, it reads and writes moves, statistics and centres in the CSV
layouts used by legacy analysis scripts. Set `multiline` if quoted values may contain line breaks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from plyworks.archive.cohorts import player_cohort, select_cohort
from plyworks.archive.games import parse_games, normalize_movetext
from plyworks.clustering import kmeans
from plyworks.clustering.diagnostics import label_audit
from plyworks.clustering.features import MOVE_FEATURES, MOVE_KEY, complete_moves
from plyworks.clustering.model import ClusterModel
from plyworks.clustering.plots import project_clusters, labelled_points
from plyworks.moves import legacy_csv, thinking
from plyworks.moves.derive import move_table
from plyworks.moves.sampling import sample_rows
from plyworks.operators.groups import table_shape
from plyworks.operators.lineage import materialized
from plyworks.players import levels
from plyworks.sources import schemas
from plyworks.sources.csv_files import read_csv, write_csv
from plyworks.sources.folders import scratch_scope
from plyworks.sources.pgn_files import read_pgn
from plyworks.sources.point_files import (
    read_centre_folder,
    read_point_folder,
    write_centre_folder,
    write_point_folder,
)
from plyworks.sources.tables import write_table

_log = logging.getLogger(__name__)


def _show_preview(df: DataFrame, enabled: bool, rows: int = 20) -> DataFrame:
    if enabled:
        df.show(rows)
    return df


def _load_evenly_matched_games(spark: SparkSession, archive_dir: str) -> DataFrame:
    return select_cohort(parse_games(read_pgn(spark, archive_dir)), player_cohort())


def _read_exported_moves(
    spark: SparkSession, moves_dir: str, older_format: bool, multiline: bool
) -> DataFrame:
    if older_format:
        return legacy_csv.read_export(spark, moves_dir, multiline)
    return read_csv(spark, moves_dir, schemas.MOVES, multiline)


def ingest_games(
    spark: SparkSession, archive_dir: str, output_dir: str, preview: bool = False
) -> DataFrame:
    """Ingest plain and compressed PGN files into a typed game table, partitioned by archive."""
    games = normalize_movetext(parse_games(read_pgn(spark, archive_dir)))
    written = write_table(games, output_dir, partition_by="archive_name")
    # Empty partition values are read back as null.
    return _show_preview(written.fillna("", ["archive_name"]), preview)


def export_move_table(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    preview: bool = False,
    older_format: bool = False,
) -> DataFrame:
    """Export the move table for slow, evenly matched, analysed games from PGN files to CSV."""
    writer = legacy_csv.write_export if older_format else write_csv
    writer(move_table(parse_games(read_pgn(spark, archive_dir))), output_dir)
    exported = _read_exported_moves(spark, output_dir, older_format, multiline=True)
    return _show_preview(exported.fillna(""), preview)


def win_rate_report(
    spark: SparkSession, archive_dir: str, preview: bool = False
) -> DataFrame:
    """Compute the win rate per rating bucket for evenly matched games in PGN files."""
    report = levels.win_rate_by_rating(_load_evenly_matched_games(spark, archive_dir))
    return _show_preview(report.orderBy("elo_bucket"), preview, rows=50)


def rating_progress_report(
    spark: SparkSession, archive_dir: str, preview: bool = False
) -> DataFrame:
    """Compute the mean, spread and tails of players' rating change per bucket from PGN files."""
    report = levels.rating_progress(_load_evenly_matched_games(spark, archive_dir))
    return _show_preview(report.orderBy("mean_bucket"), preview, rows=30)


def thinking_time_report(
    spark: SparkSession,
    moves_dir: str,
    output_dir: str,
    preview: bool = False,
    older_format: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """From the move table's CSV, write the thinking-time statistics as CSV."""
    moves = _read_exported_moves(spark, moves_dir, older_format, multiline)
    thinking.write_stats(moves, output_dir, older_format)
    stats = thinking.read_stats(spark, output_dir, older_format)
    return _show_preview(stats.orderBy(*thinking.SITUATION_KEYS), preview)


def thinking_time_series(
    spark: SparkSession,
    stats_dir: str,
    base_s: int = 900,
    max_move: int = 80,
    preview: bool = False,
    older_format: bool = False,
) -> DataFrame:
    """From stored thinking-time statistics, the curves to plot for one base time."""
    stats = thinking.read_stats(spark, stats_dir, older_format)
    return _show_preview(
        thinking.thinking_time_series(stats, base_s, max_move), preview
    )


def cluster_moves(
    spark: SparkSession,
    moves_dir: str,
    output_dir: str,
    k: int = kmeans.MOVE_CLUSTERS,
    seed: int = 1,
    preview: bool = False,
    older_format: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Cluster all moves in the move table CSV and return them as labelled points.

    Writes `model` and `points` to the output directory, along with the scaled `centres` and a
    `point_sample` as CSV.
    """
    exported = _read_exported_moves(spark, moves_dir, older_format, multiline)
    # Materialize because fitting and labelling both read the moves, and CSV is slow to parse.
    with materialized(
        complete_moves(exported.select(*MOVE_KEY, *MOVE_FEATURES))
    ) as moves:
        model = kmeans.fit(moves, k, seed=seed)
        points = write_table(labelled_points(moves, model), f"{output_dir}/points")

    model.save(spark, f"{output_dir}/model")
    writer = write_centre_folder if older_format else write_csv
    writer(
        _show_preview(model.centres_table(spark), preview).coalesce(1),
        f"{output_dir}/centres",
    )
    write_point_folder(sample_rows(points, seed=seed), f"{output_dir}/point_sample")
    return _show_preview(points, preview)


def merge_point_folder(
    spark: SparkSession, points_dir: str, output_dir: str, preview: bool = False
) -> DataFrame:
    """Compact the part files of a clustering result into one typed table and log its shape."""
    with scratch_scope():
        points = write_table(
            read_point_folder(spark, points_dir).hint("rebalance"), output_dir
        )
    _log.info(
        "%s holds %d points with %d columns", points_dir, *table_shape(points).first()
    )
    return _show_preview(points, preview)


def export_cluster_planes(
    spark: SparkSession,
    run_dir: str,
    output_dir: str,
    preview: bool = False,
    older_format: bool = False,
) -> DataFrame:
    """Project a clustering run's sample and centres onto the three plot planes and write as CSV."""
    points = read_point_folder(spark, f"{run_dir}/point_sample")
    if older_format:
        centres = read_centre_folder(spark, f"{run_dir}/centres")
    else:
        centres = read_csv(spark, f"{run_dir}/centres", schemas.CENTRES)
    projections = project_clusters(points, centres)
    write_csv(projections, output_dir)
    return _show_preview(projections, preview)


def audit_legacy_run(
    spark: SparkSession, centres_dir: str, points_dir: str, bounds: DataFrame
) -> DataFrame:
    """Load a legacy run's centres and points and validate the cluster labels.

    Legacy runs did not save their feature scaling, so `bounds` supplies it as (feature, lo, hi).
    """
    model = ClusterModel.from_tables(
        bounds, read_centre_folder(spark, centres_dir).dropna()
    )
    return label_audit(read_point_folder(spark, points_dir), model)
