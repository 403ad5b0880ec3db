"""Tests for the ML models, with predictions evaluated on holdout games."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plyworks.models import fair_play, predictions, queries, styles
from plyworks.sources.tables import load_table
from plyworks.sql_specs import load_spec
from tests.support.compare import (
    assert_same_table,
    collect_sorted_rows,
    run_spec,
    run_sql,
)
from tests.support.kmeans import best_kmeans_cost
from tests.support.tables import table

HOLDOUT_PREDICATE = "md5(game_id)[1] IN ('0', '1', '2', '3')"


def split(data_dir: str, sql: str):
    """Run a SQL query and split the result into training and holdout pandas DataFrames."""
    labelled_sql = (
        f"SELECT *, {HOLDOUT_PREDICATE} AS held_out FROM ({sql}) WHERE game_id <> ''"
    )
    pdf = run_sql(data_dir, labelled_sql).to_pandas()
    return pdf[~pdf.held_out], pdf[pdf.held_out]


FINISHED_MOVES_SQL = """
    SELECT game_id, eval::DOUBLE AS pawns, (result = '1-0')::INT AS won FROM move_rows
    WHERE result IN ('1-0', '0-1', '1/2-1/2') AND isfinite(eval)
"""
TIMED_MOVES_SQL = """
    FROM move_rows WHERE COLUMNS('^(thinking_s|clock_s|increment_s|move_number)$') IS NOT NULL
"""
RATED_GAMES_SQL = """
    SELECT game_id, count(*) AS moves, avg(white_elo / 2 + black_elo / 2) AS mean_rating
    FROM move_rows WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL GROUP BY game_id
"""


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.win_probability_model, FINISHED_MOVES_SQL),
        (queries.thinking_time_model, TIMED_MOVES_SQL),
        (queries.rating_from_play, RATED_GAMES_SQL),
    ],
    ids=["win probability", "thinking time", "rating"],
)
def test_every_holdout_row_has_finite_prediction(spark, data_dir, query, statement):
    predicted = query(spark, data_dir).toArrow()
    assert sorted(predicted["game_id"].to_pylist()) == sorted(
        split(data_dir, statement)[1].game_id
    )
    assert np.isfinite(predicted.columns[-1].to_numpy()).all()


def compute_baseline_win_errors(data_dir):
    """Return the sum of squared errors per holdout game for an eval-only logistic regression."""
    train_pdf, holdout_pdf = split(data_dir, FINISHED_MOVES_SQL)
    features = np.column_stack([np.ones(len(train_pdf)), train_pdf.pawns])
    weights = np.zeros(2)
    for _ in range(15):
        probability = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probability * (1 - probability)) @ features
        weights += np.linalg.solve(hessian, features.T @ (train_pdf.won - probability))
    baseline = 1 / (1 + np.exp(-weights[0] - weights[1] * holdout_pdf.pawns))
    return ((baseline - holdout_pdf.won) ** 2).groupby(holdout_pdf.game_id).sum()


def compute_win_errors(predictions_df):
    pdf = predictions_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    return ((pdf.probability - pdf.white_won) ** 2).groupby(pdf.game_id).sum()


def test_win_probability_beats_eval_baseline_with_bounded_regret(spark, server_logs):
    baseline_sse = compute_baseline_win_errors(server_logs)
    bounded_sse = compute_win_errors(queries.win_probability_model(spark, server_logs))
    moves_df = load_table(spark, server_logs, "move_rows")
    unbounded_sse = compute_win_errors(
        predictions.win_probability(moves_df, max_regret=None)
    )
    assert unbounded_sse.sum() < bounded_sse.sum() < baseline_sse.sum()
    # Check the worst game, since duplicates of one game skew the overall error ratio towards it.
    assert (
        (bounded_sse / baseline_sse).max()
        <= 1.05
        < (unbounded_sse / baseline_sse).max()
    )


def test_thinking_time_model_beats_median_baseline(spark, server_logs):
    train_pdf, holdout_pdf = split(server_logs, TIMED_MOVES_SQL)
    baseline_mae = (holdout_pdf.thinking_s - train_pdf.thinking_s.median()).abs().mean()
    result_pdf = queries.thinking_time_model(spark, server_logs).toPandas()
    assert (
        result_pdf.predicted_s - result_pdf.thinking_s
    ).abs().mean() < 0.93 * baseline_mae


def test_rating_from_play_beats_mean_baseline(spark, server_logs):
    train_pdf, holdout_pdf = split(server_logs, RATED_GAMES_SQL)
    result_pdf = (
        queries.rating_from_play(spark, server_logs).toPandas().sort_values("game_id")
    )
    holdout_pdf = holdout_pdf.sort_values("game_id")
    assert np.allclose(
        result_pdf[["moves", "mean_rating"]], holdout_pdf[["moves", "mean_rating"]]
    )

    baseline_l2 = np.linalg.norm(holdout_pdf.mean_rating - train_pdf.mean_rating.mean())
    assert (
        np.linalg.norm(result_pdf.predicted_rating - result_pdf.mean_rating)
        < 0.8 * baseline_l2
    )


@pytest.mark.parametrize(
    ("model", "altered"),
    [
        (predictions.win_probability, {"result": "if(result = '1-0', '0-1', result)"}),
        (
            predictions.thinking_time,
            {"thinking_s": "thinking_s + 9", "clock_s": "clock_s - 9"},
        ),
        (predictions.rating_from_play, {"white_elo": "white_elo + 500"}),
    ],
    ids=["win probability", "thinking time", "rating"],
)
def test_holdout_labels_do_not_leak_into_model(spark, awkward_logs, model, altered):
    moves_df = load_table(spark, awkward_logs, "move_rows")
    altered_columns = {
        name: F.when(F.md5("game_id") < "4", F.expr(sql_expr)).otherwise(F.col(name))
        for name, sql_expr in altered.items()
    }
    before = model(moves_df).toArrow().columns[-1]
    after = model(moves_df.withColumns(altered_columns)).toArrow().columns[-1]
    assert np.allclose(np.sort(before), np.sort(after))


def test_style_clusters_match_sql_features_and_assign_nearest_centroid(spark, data_dir):
    features_sql = f"""
        SELECT player, count(*) AS moves, avg(thinking_s / base_s) AS pace,
            stddev_samp(thinking_s / base_s) AS pace_spread, avg(loss) AS mean_loss
        FROM ({load_spec("mover_moves")})
        WHERE player <> '' AND base_s > 0 AND thinking_s IS NOT NULL AND loss IS NOT NULL
        GROUP BY player HAVING count(*) >= 50
    """
    actual = queries.player_style_clusters(spark, data_dir).toArrow()
    assert_same_table(actual.drop_columns("style_no"), run_sql(data_dir, features_sql))
    if len(actual):
        players_pdf = actual.to_pandas()
        features = players_pdf[["pace", "pace_spread", "mean_loss"]]
        scaled = (features - features.min()) / (features.max() - features.min())
        centroids = scaled.groupby(players_pdf.style_no).mean()
        nearest = (
            ((scaled.values[:, None] - centroids.values) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (nearest == players_pdf.style_no).all()


def test_style_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, server_logs):
    players_pdf = styles.style_clusters(
        load_table(spark, server_logs, "move_rows")
    ).toPandas()
    features = players_pdf[list(styles.STYLE_FEATURES)]
    scaled = (features - features.min()) / (features.max() - features.min())
    cost = (
        ((scaled - scaled.groupby(players_pdf.style_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert len(players_pdf) >= 100 and cost <= 1.5 * best_kmeans_cost(
        scaled.to_numpy(), k=5
    )


def test_similar_players_match_brute_force_nearest_neighbours(spark, data_dir):
    moves_pdf = (
        run_spec(data_dir, "mover_moves")
        .to_pandas()
        .dropna(subset=["player", "thinking_s"])
    )
    profiles = {
        player: np.bincount(np.digitize(times, 2 ** np.arange(7)), minlength=8)
        / len(times)
        for player, times in moves_pdf.groupby("player").thinking_s
        if player and len(times) >= 50
    }
    expected = [
        (player, rank, pytest.approx(distance))
        for player, profile in sorted(profiles.items())
        for rank, distance in enumerate(
            sorted(math.dist(profile, p) for p in profiles.values())
        )
        if 1 <= rank <= 5
    ]
    assert (
        collect_sorted_rows(queries.similar_players(spark, data_dir).drop("neighbour"))
        == expected
    )


def test_flags_only_accounts_with_both_high_accuracy_and_uniform_timing(spark):
    # Synthetic accounts: (rating, mean eval loss, sigma of log thinking time).
    rng = Random(1)
    accounts = {f"club{n}": (1000 + 5 * n, 0.5 - n / 500, 0.8) for n in range(200)}
    accounts |= {"relay": (1200, 0.02, 0.1)}
    accounts |= {"gifted": (1200, 0.02, 0.8), "steady": (1200, 0.5, 0.1)}
    rows = [
        {
            "game_id": name,
            "white": name,
            "color": "White",
            "white_elo": rating,
            "move_number": move_number,
            "thinking_s": int(rng.lognormvariate(2.5, sigma)),
            "eval": 0.0,
            "eval_gain": -rng.expovariate(1 / mean_loss),
        }
        for name, (rating, mean_loss, sigma) in accounts.items()
        for move_number in range(1, 80)
    ]
    game = {"white": "relay", "black": "club1", "result": "1-0"}
    game |= {"white_elo": 1200, "black_elo": 1200}
    headers_df = table(
        spark, "game_headers", [{"game_id": str(n), **game} for n in range(9)]
    )

    scores_df = fair_play.engine_use_suspects(
        table(spark, "move_rows", rows), headers_df
    )
    assert scores_df.count() == len(accounts)
    flagged_df = scores_df.where("flagged").select("player", "games", "results_z")
    assert collect_sorted_rows(flagged_df) == [("relay", 9, 3)]


def test_engine_use_screening_scores_all_accounts_and_flags_few(spark, data_dir):
    scores_pdf = queries.engine_use_suspects(spark, data_dir).toPandas()
    assert scores_pdf.player.is_unique
    assert np.isfinite(scores_pdf.suspicion.astype(float)).all()
    assert scores_pdf.flagged.sum() <= 1 + 0.02 * len(scores_pdf)
