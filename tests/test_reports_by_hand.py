"""Tests that compare reports on small synthetic inputs with hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from plyworks.catalog import REPORTS
from tests.support.compare import collect_sorted_rows
from tests.support.sample_games import build_game_text, format_ply, build_record_rows
from tests.support.tables import timestamp_at, write_data_dir


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables and collects its sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        REPORTS[name](spark, write_data_dir(tmp_path, **tables))
    )


def build_header_row(
    game_id, white, black, result="1-0", ratings=(1500, 1500), **time_offset
):
    players = {
        "white": white,
        "black": black,
        "white_elo": ratings[0],
        "black_elo": ratings[1],
    }
    return {
        "game_id": str(game_id),
        "result": result,
        "played_at": timestamp_at(**time_offset),
        **players,
    }


def test_ply_time_and_gain(report):
    def build_message(ply_no, move_label, evaluation, clock):
        return (
            "g",
            ply_no,
            move_label,
            "e4",
            evaluation,
            clock,
            "600+5",
            timestamp_at(),
            timestamp_at(),
        )

    feed = [
        build_message(5, "3.", "-1.0", "0:09:00"),
        build_message(1, "1.", "0.25", "0:09:58"),
        build_message(1, "1.", "0.25", "0:09:58"),
        build_message(2, "1...", "0.5", "0:10:00"),
        build_message(3, "2.", "#4", "0:09:30"),
        build_message(4, "2...", "0.75", "0:10:20"),
    ]
    assert report("ply_time_and_gain", ply_feed=feed) == [
        ("g", 1, 1, "White", 598, 7, 0.25, 0.25),
        ("g", 2, 1, "Black", 600, 5, 0.5, 0.5),
        ("g", 4, 2, "Black", 620, -15, 0.75, 0.25),
        # Ply 3 (a mate score) is dropped, so its time counts toward ply 5, with only one increment.
        ("g", 5, 3, "White", 540, 63, -1.0, -1.25),
    ]


def test_thinking_time_payoff(report):
    columns = ("color", "move_number", "thinking_s", "eval_gain")
    moves = [
        ("White", 12, 2, -2.0),
        ("White", 1, 4, 0.5),
        ("White", 13, 5, -1.5),
        ("Black", 41, 500, 3.0),
        ("Black", 41, -1, 3.0),
        ("Black", 41, 500, math.nan),
    ]
    rows = [dict(zip(columns, move), white_elo=1599, black_elo=1600) for move in moves]
    assert report("thinking_time_payoff", move_rows=rows) == [
        (15, "middlegame", 5, 1, 0, 0.0, 1.5),
        (15, "opening", 2, 2, 1, 0.5, 1.0),
        (16, "endgame", 80, 1, 1, 1.0, 3.0),
    ]


def test_clock_lead_value(report):
    def build_position_rows(game_id, result, clocks, evaluation):
        game = {"game_id": game_id, "result": result, "base_s": 600, "move_number": 20}
        sides = zip(("White", "Black"), clocks, (9.0, evaluation))
        return [
            {**game, "color": color, "clock_s": s, "eval": e} for color, s, e in sides
        ]

    rows = [
        *build_position_rows("a", "1-0", (400, 280), 0.25) * 2,
        *build_position_rows("b", "1/2-1/2", (300, 200), -0.5),
        *build_position_rows("c", "0-1", (10, 590), -7.0),
        *build_position_rows("d", "1-0", (400,), 0.0),
        *build_position_rows("e", "*", (400, 280), 0.0),
    ]
    assert report("clock_lead_value", move_rows=rows) == [
        ("middlegame", -3, -50, 1, 0.0),
        ("middlegame", 0, 20, 2, 0.75),
    ]


def test_form_after_result_lookback_includes_unrated_and_unfinished_games(report):
    games = [
        build_header_row(1, "ann", "b", "1-0", minutes=0),
        build_header_row(2, "ann", "c", "0-1", ratings=(1500, None), minutes=120),
        build_header_row(3, "ann", "d", "1-0", ratings=(1500, 1900), minutes=130),
        build_header_row(4, "e", "ann", "1/2-1/2", minutes=150),
        build_header_row(5, "ann", "f", "*", minutes=160),
        build_header_row(6, "ann", "g", "1-0", minutes=170),
    ]
    assert report("form_after_result", game_headers=games * 2) == [
        (0.0, 0, 1, 1.0, approx(10 / 11)),
        (1.0, 900, 1, 0.5, 0.0),
    ]


def test_player_retention(report):
    games = [
        build_header_row(1, "ann", "bob", days=3),
        build_header_row(2, "ann", "", days=30, hours=23),
        build_header_row(3, "cy", "ann", days=65),
        build_header_row(4, "cy", None, days=95),
    ]
    assert report("player_retention", game_headers=games) == [
        (date(2024, 1, 1), 0, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 0.5),
        (date(2024, 3, 1), 0, 1, 1.0),
        (date(2024, 3, 1), 1, 1, 1.0),
    ]


def test_lopsided_pairs(report):
    games = [build_header_row(f"a{n}", "ann", "bob") for n in range(9)]
    games += [build_header_row(f"b{n}", "cy", "dee") for n in range(8)] * 2
    games += [
        build_header_row(f"c{n}", "eve", "fay", ratings=(1900, 1500)) for n in range(20)
    ]
    # Nine wins at equal ratings are 4.5 points above the expected score (standard deviation 1.5).
    assert report("lopsided_pairs", game_headers=games) == [
        ("ann", "bob", 9, 9.0, 4.5, 3.0)
    ]


def test_monthly_leaderboard(report):
    games = [
        build_header_row(1, "ann", "bob", ratings=(1400, 1510), days=1),
        build_header_row(2, "ann", "", ratings=(1500, 1700), days=2)
        | {"white_rating_diff": 10},
        build_header_row(3, "cy", "bob", ratings=(1600, None), days=70),
    ]
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert report("monthly_leaderboard", game_headers=games) == [
        (january, "ann", 1510, True, 1),
        (january, "bob", 1510, True, 1),
        (march, "ann", 1510, False, 2),
        (march, "bob", 1510, False, 2),
        (march, "cy", 1600, True, 1),
    ]


def test_win_graph_rank(report):
    # The loser's PageRank score solves x = 0.075 + 0.85 * (1 - x) / 2.
    assert report(
        "win_graph_rank", game_headers=[build_header_row(1, "ann", "bob")] * 2
    ) == [
        ("ann", 1, 0, approx(37 / 57)),
        ("bob", 0, 1, approx(20 / 57)),
    ]


def test_player_strength(report):
    # After 20 iterations the strengths are near s and 1 / s, where 2s / (s + 1) + s^2 / (s^2 + 1) = 2.
    rating_offset = 400 * math.log10(1.69562)
    games = [
        build_header_row(1, "ann", "bob"),
        build_header_row(2, "cy", "dee", "1/2-1/2"),
    ]
    assert report("player_strength", game_headers=games) == [
        ("ann", 1, 1.0, approx(1500 + rating_offset, abs=0.1)),
        ("bob", 1, 0.0, approx(1500 - rating_offset, abs=0.1)),
        ("cy", 1, 0.5, approx(1500)),
        ("dee", 1, 0.5, approx(1500)),
    ]


def test_rating_chain_breaks(report):
    games = [
        build_header_row(1, "ann", "bob", days=1) | {"white_rating_diff": 8},
        build_header_row(2, "bob", "ann", ratings=(1492, 1508), days=2),
    ]
    assert report("rating_chain_breaks", game_headers=games) == [
        ("2", "White", "bob", "1", 1492, 1500, -8)
    ]


def test_rating_gap_calibration(report):
    games = [
        build_header_row(1, "a", "b", "0-1", ratings=(1900, 1500)),
        build_header_row(2, "a", "b", "1-0"),
        build_header_row(3, "a", "b", "1/2-1/2"),
        build_header_row(4, "a", "b", "*"),
    ]
    assert report("rating_gap_calibration", game_headers=games) == [
        (0, 2, 0.75, 0.5, 0.125),
        (400, 1, 0.0, approx(10 / 11), approx(100 / 121)),
    ]


def test_bucket_migration(report):
    games = [
        build_header_row(1, "ann", "bob", ratings=(1599, 1500), days=1),
        build_header_row(2, "ann", "", ratings=(1699, 1500), days=2),
        build_header_row(3, "ann", "", ratings=(1600, 1500), days=40),
    ]
    assert report("bucket_migration", game_headers=games) == [
        (date(2024, 1, 1), 15, 16, 1, 0.5),
        (date(2024, 1, 1), 15, None, 1, 0.5),
        (date(2024, 2, 1), 16, None, 1, 1.0),
    ]


def test_game_turning_points(report):
    plies = [
        (1, "White", 0.5),
        (1, "Black", 2.0),
        (2, "White", 0.5),
        (3, "White", -9.0),
    ]
    rows = [
        dict(zip(("move_number", "color", "eval"), ply), game_id="g") for ply in plies
    ]
    assert report("game_turning_points", move_rows=rows) == [
        ("g", 1, "Black", 0.5, 2.0, 1.5)
    ]


def test_tag_census(report):
    pgn_texts = [
        '[Event "b"]\n[Round "2"]\n[Round "1"]',
        '[Event "a"]',
        '[Round "no game"]',
    ]
    assert report("tag_census", pgn_records=build_record_rows(pgn_texts)) == [
        ("may", "Event", 2, 1.0, 0, 2, "a"),
        ("may", "Round", 1, 0.5, 1, 1, "2"),
    ]


def test_feature_correlations(report):
    rows = [
        dict(
            base_s=60,
            clock_s=9 - x,
            eval=y,
            eval_gain=0.5,
            move_number=x,
            thinking_s=2 * x,
        )
        | {"white_elo": 1500}
        for x, y in ((1, 1.0), (2, 3.0), (3, 2.0))
    ]
    correlations = {
        (a, b): r for _, a, b, _, r in report("feature_correlations", move_rows=rows)
    }
    assert len(correlations) == 15
    assert {pair: r for pair, r in correlations.items() if r is not None} == approx(
        {
            ("clock_s", "eval"): -0.5,
            ("clock_s", "move_number"): -1,
            ("clock_s", "thinking_s"): -1,
            ("eval", "move_number"): 0.5,
            ("eval", "thinking_s"): 0.5,
            ("move_number", "thinking_s"): 1,
        }
    )


def test_opening_tree(report):
    games = [
        ("e4 e5", "1-0"),
        ("e4 e5?!", "1/2-1/2"),
        ("e4 c5", "0-1"),
        ("d4", "1-0"),
        ("e4", "*"),
    ]
    pgn_texts = [
        build_game_text(movetext=f"1. {moves}", result=result)
        for moves, result in games
    ]
    assert report("opening_tree", pgn_records=build_record_rows(pgn_texts)) == [
        (1, "e4", 3, 1, 1, 1, 0.75),
        (2, "e4 e5", 2, 1, 1, 0, approx(2 / 3)),
    ]


def test_opening_traps(report):
    def build_pgn(game_id, move, reply_eval):
        plies = format_ply("1.", move, 0.3, "0:10:00"), format_ply(
            "1...", "f6", reply_eval, "0:10:00"
        )
        return build_game_text(game_id, ratings=(1400, 1550), movetext=" ".join(plies))

    pgn_texts = [
        build_pgn("a", "e4", 2.3),
        build_pgn("b", "e4!", "#5"),
        build_pgn("c", "e4", 9),
        build_pgn("c", "e4", 2.29),
    ]
    pgn_texts += [
        build_pgn("d", "d4", 5),
        build_pgn("e", "d4", "#-5"),
        build_pgn("f", "c4", 5),
    ]
    assert report("opening_traps", pgn_records=build_record_rows(pgn_texts)) == [
        (15, 1, "e4", 3, 2, approx(2 / 3)),
        (15, 2, "d4", 2, 1, 0.5),
    ]


def test_first_move_out_of_book_has_no_depth_limit(report):
    plies = ("e4", 0.5, "0:09:58"), ("c5", 1.25, "0:09:50"), ("Nf3", 1.5, "0:09:00")
    pgn_texts = [
        build_game_text(
            "own", movetext=" ".join(format_ply("1.", *ply) for ply in plies)
        )
    ]
    pgn_texts += [
        build_game_text(f"deep{n}", movetext="1. e4" + " a3" * 69 + f" h{n}" * n)
        for n in range(10)
    ]
    pgn_texts += [
        build_game_text("rare", movetext="1. d4"),
        build_game_text("none", movetext=""),
    ]
    actual = {
        row[0]: row[1:]
        for row in report(
            "first_move_out_of_book", pgn_records=build_record_rows(pgn_texts)
        )
    }
    assert len(actual) == 12
    assert actual["own"] == (1, "Black", "c5", 15, 0.75, 7.0, None, 39.0, 0.375)
    assert actual["rare"][:3] == (0, "White", "d4")
    assert (actual["deep0"][:3], actual["deep1"][:3]) == (
        (70, None, None),
        (70, "White", "h1"),
    )


def test_move_table_corrections(report):
    existing_rows = [
        {"game_id": game_id, "san": "old"}
        for game_id in ("fix", "fix", "gone", "", None)
    ]
    pgn_texts = [
        build_game_text("fix"),
        build_game_text("gone"),
        build_game_text("new"),
        build_game_text(""),
    ]
    later_records = [
        (99, "april", timestamp_at(days=999), build_game_text("gone", movetext="1. e4"))
    ]
    actual = report(
        "move_table_corrections",
        move_rows=existing_rows,
        pgn_records=build_record_rows(pgn_texts) + later_records,
    )
    assert [(row[0], row[12], row[-1]) for row in actual] == [
        ("", "old", "stored"),
        ("fix", "e4", "replaced"),
        ("new", "e4", "inserted"),
        (None, "old", "stored"),
    ]
