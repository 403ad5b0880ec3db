"""Tests for game parsing, cohort selection and record validation. Malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from plyworks.archive import cohorts, plies, quality, queries, sequences
from plyworks.archive.games import assemble_records, parse_games
from plyworks.functions import pgn
from plyworks.sources.tables import load_table
from tests.support.compare import collect_sorted_rows, run_spec
from tests.support.sample_games import (
    GAMES,
    ONE_PLY,
    build_game_text,
    create_records_df,
)
from tests.support.tables import timestamp_at, table


def parse_game_texts(spark, *texts):
    return parse_games(create_records_df(spark, texts))


def get_drop_reasons(games_df, cohort):
    return dict(games_df.select("game_id", cohorts.rejection_reason(cohort)).collect())


def test_parses_typed_and_derived_columns(spark):
    text = build_game_text(
        UTCDate="2024.01.02", UTCTime="03:00:00", ECO="C20", Termination="Normal"
    )
    assert parse_game_texts(spark, text).drop(
        "archive_name", "received_at"
    ).toArrow().to_pylist() == [
        {
            "record_id": 0,
            "game_id": "A",
            "played_at": timestamp_at(days=1, hours=3),
            "white": "ann",
            "black": "bob",
            "result": "1-0",
            "white_elo": 1500,
            "black_elo": 1550,
            "white_rating_diff": 6,
            "black_rating_diff": -6,
            "time_control": "600+5",
            "eco": "C20",
            "termination": "Normal",
            "white_bucket": 15,
            "black_bucket": 15,
            "base_s": 600,
            "increment_s": 5,
            "speed": "Rapid",
            "movetext": f"{ONE_PLY} 1-0\n\n",
        }
    ]


def test_drops_non_game_records(spark):
    assert parse_game_texts(
        spark, None, "", " \n", "retry later", '[EventDate "2024"]'
    ).isEmpty()


def test_missing_and_malformed_tags_use_defaults(spark):
    text = build_game_text(
        players=("", "bob"), ratings=("?", "-150"), time_control="600"
    )
    game = parse_game_texts(spark, text).first()
    assert (game.white, game.white_elo, game.black_bucket, game.played_at) == (
        "",
        0,
        -2,
        None,
    )
    assert (game.base_s, game.increment_s) == (600, 0)


def test_tag_returns_first_valid_line_with_exact_name(spark):
    text = '[Event "x"]\n[WhiteTitle "GM"]\n[White "open\n[White "first"]\n[White "second"]\n'
    tags_df = create_records_df(spark, [text]).select(
        pgn.tag(F.col("pgn"), "White"), pgn.tag("pgn", "Event")
    )
    assert collect_sorted_rows(tags_df) == [("first", "x")]


def test_move_cohort_reports_first_failed_rule(spark):
    assert get_drop_reasons(parse_game_texts(spark, *GAMES), cohorts.move_cohort()) == {
        **dict.fromkeys("ABCLM"),
        **dict.fromkeys("DJ", "rating_gap"),
        **dict.fromkeys("EI", "rating_band"),
        "F": "too_fast",
        "G": "untimed",
        "H": "unannotated",
        "K": "no_movetext",
    }


def test_player_cohort_filters_by_rating_bucket(spark):
    ratings = [
        (799, 799),
        (800, 800),
        (2299, 2299),
        (2300, 2300),
        (1500, 1799),
        (1499, 1700),
    ]
    games_df = parse_game_texts(
        spark, *(build_game_text(str(pair[1]), ratings=pair) for pair in ratings)
    )
    assert get_drop_reasons(games_df, cohorts.player_cohort()) == {
        **dict.fromkeys(["800", "2299", "1799"]),
        **dict.fromkeys(["799", "2300"], "bucket_band"),
        "1700": "bucket_gap",
    }


def test_cohort_thresholds_are_configurable(spark):
    relaxed_cohort = cohorts.move_cohort(max_gap=201, min_base_s=300)
    selected_df = cohorts.select_cohort(parse_game_texts(spark, *GAMES), relaxed_cohort)
    assert sorted(game.game_id for game in selected_df.collect()) == list("ABCDFJLM")


def test_lenient_parser_extracts_plies_skipped_by_strict_parser(spark):
    movetext = (
        "1. e4?! {[%clk 0:09:58.7] book [%eval +0.3]} { 2. d4 is no ply [%eval 9] } e5\n"
        "2. Qh5{ [%eval #-2] }Nc6 { never closed 3. Bc4"
    )
    games_df = parse_game_texts(spark, build_game_text(movetext=movetext))
    assert plies.annotated_plies(games_df).isEmpty()
    assert collect_sorted_rows(plies.all_plies(games_df).drop("record_id")) == [
        (1, "White", "e4", "?!", 0.3, None, 598),
        (2, "Black", "e5", "", None, None, None),
        (3, "White", "Qh5", "", None, -2, None),
        (4, "Black", "Nc6", "", None, None, None),
    ]


def test_parses_very_long_comments_and_games_without_truncation(spark):
    movetext = (
        f"1. e4 {{ {'word ' * 200_000}}} {'{ x } ' * 50_000}" + f"{ONE_PLY} " * 20_000
    )
    coverage = plies.annotation_coverage(
        parse_game_texts(spark, build_game_text(movetext=movetext))
    ).first()
    assert (coverage.plies, coverage.annotated_plies) == (20_001, 20_000)


def test_redelivered_record_is_not_reported_as_duplicate_game(spark):
    moves = "1. " + "Nf3 Nf6 Ng1 Ng8 " * 5
    texts = [
        build_game_text("b", movetext=moves),
        build_game_text("a", movetext=moves.replace("Nf3", "Nf3?! { again }")),
        *[build_game_text("twice", movetext=moves + "e4")] * 2,
    ]
    assert collect_sorted_rows(
        sequences.replayed_games(parse_game_texts(spark, *texts))
    ) == [
        (0, "b", 20, 2, "a"),
        (1, "a", 20, 2, "a"),
    ]


def test_frequent_sequence_counts_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        zip(*run_spec(data_dir, "sequence_counts").to_pydict().values(), strict=True)
    )
    total = sum(exact_counts.values())
    actual = queries.frequent_sequences(spark, data_dir).collect()

    required_sequences = {
        sequence for sequence, count in exact_counts.items() if count >= 0.0002 * total
    }
    assert required_sequences <= {row.move_sequence for row in actual}
    for sequence, occurrences, reported_total in actual:
        assert reported_total == total
        assert exact_counts[sequence] >= 0.0001 * total
        assert 0 <= exact_counts[sequence] - occurrences <= 0.00005 * total


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_assembled_records_are_independent_of_block_size(spark, block_bits):
    lines = ["end of an earlier game 1-0", *"".join(GAMES).split("\n")[:-1]]
    lines_df = table(
        spark, "pgn_lines", [("f", 3 * n, line) for n, line in enumerate(lines)]
    )
    assembled_df = assemble_records(lines_df.repartition(5), block_bits).orderBy(
        "first_line_no"
    )
    assert [row.pgn + "\n" for row in assembled_df.collect()] == GAMES


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_logs, tmp_path):
    raw_df = load_table(spark, awkward_logs, "pgn_records")
    accepted_df, quarantined_df = quality.quarantine_records(
        raw_df, str(tmp_path / "records")
    )
    assert not accepted_df.isEmpty()
    assert all(row.faults for row in quarantined_df.collect())
    assert collect_sorted_rows(
        accepted_df.unionByName(quarantined_df.drop("faults"))
    ) == collect_sorted_rows(raw_df)
