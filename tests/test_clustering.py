"""Tests for feature scaling, cluster fitting and evaluation against brute force and Spark ML."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plyworks.clustering import plots, queries
from plyworks.clustering.features import (
    MOVE_FEATURES,
    SCALED_FEATURES,
    Scaling,
    complete_moves,
)
from plyworks.clustering.stability import split_half_stability
from plyworks.sql_specs import load_spec
from tests.support.compare import collect_sorted_rows, run_spec, run_sql
from tests.support.kmeans import squared_distances
from tests.support.tables import table


def create_moves_df(spark, points):
    rows = [dict(zip(MOVE_FEATURES, point, strict=True)) for point in points]
    return table(spark, "move_rows", rows)


def to_matrix(arrow_table, columns=SCALED_FEATURES) -> np.ndarray:
    return np.column_stack(
        [arrow_table[column].to_numpy() for column in columns]
    ).astype(float)


def assert_report_matches_points(report, points):
    """Assert that each centroid's `moves` and `cost` match the points nearest to it."""
    report = report.sort_by("cluster_no")
    assert report["cluster_no"].to_pylist() == list(range(len(report)))
    sq_distances = squared_distances(to_matrix(report), points)
    labels = sq_distances.argmin(axis=1)
    assert (
        report["moves"].to_pylist()
        == np.bincount(labels, minlength=len(report)).tolist()
    )
    costs = np.bincount(labels, sq_distances.min(axis=1), len(report))
    assert report["cost"].to_pylist() == pytest.approx(costs)


def test_constant_feature_scales_to_midpoint(spark):
    moves_df = create_moves_df(
        spark, [(1000, 0.5, -15), (1500, 0.5, 5), (2000, 0.5, 25)]
    )
    scaled_df = Scaling.min_max(moves_df).apply(moves_df).select(*SCALED_FEATURES)
    assert collect_sorted_rows(scaled_df) == [
        (0.0, 0.5, 0.0),
        (0.5, 0.5, 0.5),
        (1.0, 0.5, 1.0),
    ]


def test_read_cluster_members_prunes_other_partitions(spark, awkward_logs, tmp_path):
    summary_df = queries.cluster_members(spark, awkward_logs, str(tmp_path))
    cluster_sizes = dict(summary_df.select("cluster_no", "members").collect())
    for file in tmp_path.glob("cluster_no=0/*.parquet"):
        file.write_text("damaged on purpose for the test")
    assert (
        len(plots.read_cluster_members(spark, str(tmp_path), 3).collect())
        == cluster_sizes[3]
        > 0
    )


def test_stability_reports_jaccard_overlap_between_split_half_models(
    spark, awkward_logs
):
    split_sql = (
        f"SELECT *, md5(game_id) >= '8' AS half FROM ({load_spec('complete_moves')})"
    )
    moves = run_sql(awkward_logs, f"{split_sql} WHERE game_id <> ''")
    points = to_matrix(moves, MOVE_FEATURES)
    report_df = queries.cluster_stability(spark, awkward_logs)
    half_reports = [
        report_df.filter(F.col("half") == half).sort("cluster_no").toArrow()
        for half in (0, 1)
    ]
    cluster_masks = []
    for half, centroids in enumerate(half_reports):
        train_points = points[moves["half"].to_numpy() == half]
        distances = squared_distances(
            to_matrix(centroids),
            (points - train_points.min(axis=0)) / np.ptp(train_points, axis=0),
        )
        cluster_masks.append(
            [distances.argmin(axis=1) == cluster_no for cluster_no in range(10)]
        )
    for half, centroids in enumerate(half_reports):
        overlaps = [
            max(sum(a & b) / sum(a | b) for b in cluster_masks[1 - half])
            for a in cluster_masks[half]
        ]
        assert centroids["moves"].to_pylist() == list(map(sum, cluster_masks[half]))
        assert centroids["overlap"].to_pylist() == pytest.approx(overlaps)


def test_stability_overlap_is_null_when_one_half_is_empty(spark):
    moves_df = create_moves_df(spark, [(1500, 0.0, 1)] * 2).withColumn(
        "game_id", F.lit("a")
    )
    assert collect_sorted_rows(split_half_stability(moves_df)) == [
        (0, 0, 0.5, 0.5, 0.5, 2, None)
    ]
    assert split_half_stability(moves_df.limit(0)).isEmpty()


def test_robust_scaling_clips_to_1st_and_99th_percentiles(spark, data_dir, tmp_path):
    report = queries.robust_scaling(spark, data_dir, str(tmp_path / "scaled")).collect()
    moves = run_spec(data_dir, "complete_moves")
    output = pq.read_table(tmp_path / "scaled")
    assert [row.feature for row in report] == (
        list(MOVE_FEATURES) if len(moves) else []
    )
    assert len(output) == len(moves)

    for feature, n, lo, hi, clipped_low, clipped_high, mean_scaled in report:
        values = moves[feature].to_numpy().astype(float)
        for bound, quantile in ((lo, 0.01), (hi, 0.99)):
            rank_tolerance = 1 + n / 1000
            assert bound in values
            assert (values < bound).sum() + 1 - rank_tolerance <= quantile * n
            assert quantile * n <= (values <= bound).sum() + rank_tolerance
        assert (n, clipped_low, clipped_high) == (
            len(values),
            sum(values < lo),
            sum(values > hi),
        )
        scaled = np.clip((values - lo) / (hi - lo), 0, 1)
        assert mean_scaled == pytest.approx(scaled.mean())
        assert np.allclose(
            np.sort(output[f"scaled_{feature}"].to_numpy()), np.sort(scaled)
        )
