"""Tests for player reports that need checks beyond comparison with their SQL specs."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plyworks.archive.cohorts import in_cohort, player_cohort
from plyworks.archive.games import parse_games
from plyworks.players import activity, glicko, levels, queries, timelines
from tests.support.compare import collect_sorted_rows, run_spec, run_sql
from tests.support.sample_games import GAMES, WIN_TOTALS, create_records_df
from tests.support.tables import timestamp_at, table


@pytest.fixture(scope="module")
def even_games(spark):
    return parse_games(create_records_df(spark, GAMES)).where(
        in_cohort(player_cohort())
    )


def create_player_games_df(spark, results, minutes=None):
    minutes = minutes or range(len(results))
    rows = [
        {
            "game_id": f"g{n:04}",
            "played_at": timestamp_at(minutes=m),
            "white": "ann",
            "black": "bob",
        }
        | {"result": {"W": "1-0", "D": "1/2-1/2", "L": "0-1", "?": "*"}[result]}
        for n, (result, m) in enumerate(zip(results, minutes, strict=True))
    ]
    return table(spark, "game_headers", rows)


def test_win_rate_by_rating_on_sample_games(even_games):
    expected = [
        (bucket, games, wins, wins / games) for bucket, games, wins in WIN_TOTALS
    ]
    assert collect_sorted_rows(levels.win_rate_by_rating(even_games)) == expected


def test_player_level_is_floor_of_mean_rating_bucket(even_games):
    assert collect_sorted_rows(levels.player_summary(even_games).drop("games")) == [
        ("ann", 14, 12),
        ("bob", 14, -15),
        ("cy", 19, 9),
        ("dee", 20, -9),
        ("eve", 17, 3),
        ("fay", 9, -6),
        ("gus", 10, 6),
    ]


def test_rating_progress_on_sample_games(even_games):
    assert collect_sorted_rows(levels.rating_progress(even_games)) == [
        (9, 1, -6.0, None, -6, -6),
        (10, 1, 6.0, None, 6, 6),
        (14, 2, -1.5, pytest.approx(19.091883), 12, -15),
        (17, 1, 3.0, None, 3, 3),
        (19, 1, 9.0, None, 9, 9),
        (20, 1, -9.0, None, -9, -9),
    ]


def test_win_streaks_span_partition_boundaries(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    results = "WWD" + "W" * 30 + "?" + "W" * 30 + "L" * 25 + "W" * 60 + "DL" + "W" * 20
    streaks_df = timelines.win_streaks(create_player_games_df(spark, results)).orderBy(
        "player"
    )
    assert [tuple(row.values()) for row in streaks_df.toArrow().to_pylist()] == [
        ("ann", 170, 60, 25, timestamp_at(minutes=3), 20),
        ("bob", 170, 25, 60, timestamp_at(minutes=64), 0),
    ]


def test_gap_of_exactly_one_hour_continues_session(spark):
    sessions_df = timelines.playing_sessions(
        create_player_games_df(spark, "WLWW", [-30, 30, 30, 90.001])
    )
    actual_df = sessions_df.where("player = 'ann'").select(
        "session_no", "games", "wins"
    )
    assert collect_sorted_rows(actual_df) == [(1, 3, 2), (2, 1, 1)]


def compute_glicko_sequentially(player_games: list[dict]) -> dict:
    """Compute reference Glicko ratings in plain Python, using monthly rating periods."""
    q = math.log(10) / 400
    sides_by_month = defaultdict(list)
    for side in player_games:
        sides_by_month[side["played_at"].year * 12 + side["played_at"].month].append(
            side
        )

    player_states = defaultdict(lambda: (0, 1500.0, 350.0, 0))
    for month, sides in sorted(sides_by_month.items()):
        priors = {}
        for name in {side["player"] for side in sides}:
            _, rating, deviation, last_month = player_states[name]
            priors[name] = (
                rating,
                min(350, math.sqrt(deviation**2 + 2500 * (month - last_month))),
            )
        for name, (rating, deviation) in priors.items():
            player_sides = [side for side in sides if side["player"] == name]
            precision, residual_sum = 1 / deviation**2, 0
            for side in player_sides:
                opponent_rating, opponent_deviation = priors[side["opponent"]]
                g = (1 + 3 * q**2 * opponent_deviation**2 / math.pi**2) ** -0.5
                expected = 1 / (1 + 10 ** (-g * (rating - opponent_rating) / 400))
                precision += q**2 * g**2 * expected * (1 - expected)
                residual_sum += g * (side["score"] - expected)
            game_count = player_states[name][0] + len(player_sides)
            player_states[name] = (
                game_count,
                rating + q / precision * residual_sum,
                precision**-0.5,
                month,
            )
    return {
        name: pytest.approx(state[:3], rel=1e-9)
        for name, state in player_states.items()
    }


def test_rating_replay_matches_sequential_reference(spark, data_dir):
    sides = [
        side
        for side in run_spec(data_dir, "contest_sides").to_pylist()
        if side["played_at"]
    ]
    actual = {
        row.player: row[1:] for row in queries.rating_replay(spark, data_dir).collect()
    }
    assert actual == compute_glicko_sequentially(sides)


def test_single_game_between_new_players_matches_known_glicko_ratings(spark):
    assert collect_sorted_rows(
        glicko.rating_replay(create_player_games_df(spark, "W"))
    ) == [
        ("ann", 1, pytest.approx(1662.2, abs=0.05), pytest.approx(290.2, abs=0.05)),
        ("bob", 1, pytest.approx(1337.8, abs=0.05), pytest.approx(290.2, abs=0.05)),
    ]


def test_active_player_estimate_is_within_tolerance_and_side_count_is_exact(
    spark, data_dir
):
    exact_rows = sorted(
        tuple(row.values()) for row in run_spec(data_dir, "active_players").to_pylist()
    )
    assert collect_sorted_rows(queries.active_players_estimate(spark, data_dir)) == [
        (*period, pytest.approx(players, rel=0.05, abs=2))
        for *period, players in exact_rows
    ]


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    headers_df = spark.range(300_000).select(
        F.timestamp_seconds(F.col("id") % 3 * 86_400).alias("played_at"),
        F.concat(F.lit("p"), F.col("id") % 100_000).alias("white"),
        F.lit("bot").alias("black"),
    )
    sketches_df = activity.daily_sketches(headers_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    overall = activity.active_players(sketches_df).where("grain = 'all'").first()
    assert (overall.sides, overall.players) == (
        600_000,
        pytest.approx(100_001, rel=0.03),
    )


def test_bootstrap_intervals_match_reference_and_are_independent_of_partitioning(
    spark, settings, server_logs
):
    player_totals = run_sql(
        server_logs,
        """
        WITH games AS (
            SELECT DISTINCT *, floor(coalesce(white_elo, 0) / 100) AS w,
                floor(coalesce(black_elo, 0) / 100) AS b
            FROM game_headers WHERE abs(w - b) <= 2 AND floor((w + b) / 2) BETWEEN 8 AND 22
        )
        SELECT w::INT AS bucket, count(*) AS games, count(*) FILTER (won) AS wins
        FROM (
            SELECT w, white, result = '1-0' AS won FROM games
            UNION ALL SELECT b, black, result = '0-1' FROM games
        )
        WHERE white <> '' GROUP BY w, white ORDER BY w, white
        """,
    ).to_pandas()
    report = collect_sorted_rows(queries.win_rate_bootstrap(spark, server_logs))
    for (bucket, group), (*counts, low, high) in zip(
        player_totals.groupby("bucket"), report, strict=True
    ):
        assert counts == [
            bucket,
            len(group),
            group.games.sum(),
            group.wins.sum() / group.games.sum(),
        ]
        if len(group) >= 30:
            weights = np.random.default_rng(1).poisson(size=(20_000, len(group)))
            rates = weights @ group.wins.to_numpy() / (weights @ group.games.to_numpy())
            assert (
                0.005 <= (rates <= low).mean() <= 0.06
                and 0.94 <= (rates <= high).mean() <= 0.995
            )
    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert collect_sorted_rows(queries.win_rate_bootstrap(spark, server_logs)) == report
