"""Clustering reports over a data directory (`move_rows`, `point_files` and the saved model)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.clustering import diagnostics, plots
from plyworks.clustering.features import (
    MOVE_FEATURES,
    MOVE_KEY,
    SCALED_FEATURES,
    Scaling,
    clipping_report,
    complete_moves,
)
from plyworks.clustering.refit import refit
from plyworks.clustering.stability import split_half_stability
from plyworks.moves.sampling import sample_rows
from plyworks.operators.lineage import materialize
from plyworks.sources.folders import new_scratch_path
from plyworks.sources.point_files import parse_points, write_point_folder
from plyworks.sources.tables import load_table, load_text_table, write_table


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "move_rows")


def _load_saved_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    points = parse_points(load_text_table(spark, data_dir, "point_files"))
    return points, load_table(spark, data_dir, "saved_centres")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each move's rating, evaluation and thinking time, scaled to the range 0 to 1."""
    moves = complete_moves(_moves(spark, data_dir))
    return Scaling.min_max(moves).apply(moves).select(*MOVE_KEY, *SCALED_FEATURES)


def robust_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the moves scaled between the 1st and 99th percentiles and return a clipping report."""
    moves = complete_moves(_moves(spark, data_dir))
    scaling = Scaling.robust(moves)
    scaled = scaling.apply(moves.select(*MOVE_KEY, *scaling.bounds), clipped=True)
    return clipping_report(
        write_table(scaled, output_dir or new_scratch_path(spark, "scaled")), scaling
    )


def feature_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of the moves for each of the three feature pairs."""
    return plots.density_grid(_moves(spark, data_dir))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability by clustering each half of the games independently."""
    return split_half_stability(_moves(spark, data_dir))


def cluster_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project a saved run's sampled points and centres onto the three plotted feature pairs."""
    return plots.project_clusters(*_load_saved_run(spark, data_dir))


def cluster_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a saved run's points partitioned by cluster and return each cluster's size and mean."""
    points, centres = _load_saved_run(spark, data_dir)
    members = plots.write_cluster_members(
        points, centres, output_dir or new_scratch_path(spark, "members")
    )
    return plots.summarize_cluster_members(members, centres)
