"""Tests for deriving, validating and sampling the move table."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plyworks.archive.games import parse_games
from plyworks.moves import inspection, legacy_csv, queries, sampling, thinking
from plyworks.moves.derive import move_table
from plyworks.sources import schemas
from plyworks.sources.csv_files import read_csv
from plyworks.sources.tables import load_table
from tests.support.compare import collect_sorted_rows
from tests.support.sample_games import (
    GAMES,
    build_game_text,
    format_ply,
    create_records_df,
)
from tests.support.tables import create_arrow_table, table


@pytest.fixture(scope="module")
def sample_moves(spark):
    return move_table(parse_games(create_records_df(spark, GAMES)))


def test_move_table_for_sample_games(sample_moves):
    centipawn_columns = (F.rint(F.col(name) * 100) for name in ("eval", "eval_gain"))
    columns = (
        "game_id",
        "move_number",
        "color",
        "san",
        "speed",
        "clock_s",
        "thinking_s",
    )
    assert collect_sorted_rows(sample_moves.select(*columns, *centipawn_columns)) == [
        ("A", 1, "Black", "e5", "Rapid", 600, 5, 30, 30),
        ("A", 1, "White", "e4", "Rapid", 600, 5, 20, 20),
        ("A", 2, "Black", "f6?!", "Rapid", 580, 25, 150, 120),
        ("A", 2, "White", "Nf3", "Rapid", 595, 10, 10, -10),
        ("B", 1, "Black", "d5", "Rapid", 900, 10, 25, 25),
        ("B", 1, "White", "d4", "Rapid", 900, 10, 0, 0),
        # Black was given extra time; time spent on White's skipped move 2 is attributed to move 3.
        ("B", 2, "Black", "e6", "Rapid", 925, -15, -50, -75),
        ("B", 3, "White", "Nc3", "Rapid", 870, 40, -100, -100),
        ("C", 1, "Black", "c5", "", 3598, 2, 15, 15),
        ("C", 1, "White", "c4", "", 3600, 0, 10, 10),
        ("L", 1, "Black", "c5", "Rapid", 600, 5, 35, 35),
        ("L", 1, "White", "e4", "Rapid", 596, 9, 20, 20),
        ("M", 1, "White", "g3", "Classical", 1800, 20, 5, 5),
    ]


def test_thinking_time_stats_for_sample_games(sample_moves):
    stats_df = thinking.thinking_time_stats(sample_moves)
    assert collect_sorted_rows(stats_df.filter("base_s = 600")) == [
        (1, "Black", 600, 2, 5.0, 5, 5, 0.0),
        (1, "White", 600, 2, 7.0, 9, 5, pytest.approx(2.828427)),
        (2, "Black", 600, 1, 25.0, 25, 25, None),
        (2, "White", 600, 1, 10.0, 10, 10, None),
    ]
    assert [row[:3] for row in thinking.thinking_time_series(stats_df).collect()] == [
        ("Black", 1, 10.0),
        ("Black", 2, -15.0),
        ("White", 1, 10.0),
        ("White", 3, 40.0),
    ]


def test_games_with_duplicate_ids_are_processed_independently(spark):
    single_df, duplicated_df = (
        move_table(parse_games(create_records_df(spark, GAMES[:1] * n))) for n in (1, 2)
    )
    assert collect_sorted_rows(duplicated_df) == sorted(
        collect_sorted_rows(single_df) * 2
    )


_plies_strategy = st.lists(
    st.tuples(st.integers(-900, 900), st.integers(0, 7200), st.booleans())
)


@settings(max_examples=10, deadline=None, database=None)
@given(games=st.lists(_plies_strategy, min_size=1), increment=st.integers(0, 30))
def test_thinking_time_and_eval_gain_sums_reconcile_with_last_ply(
    spark, games, increment
):
    texts, expected = [], {}
    for game_no, game in enumerate(games):
        ply_texts = []
        for index, (centipawns, clock, is_mate) in enumerate(game):
            color, dots = (("White", "."), ("Black", "..."))[index % 2]
            evaluation = "#3" if is_mate else f"{centipawns / 100:.2f}"
            clock_text = f"{clock // 3600}:{clock // 60 % 60:02}:{clock % 60:02}"
            ply_texts.append(
                format_ply(f"{index // 2 + 1}{dots}", "e4", evaluation, clock_text)
            )
            if not is_mate:
                count = expected.get((str(game_no), color), [0])[0] + 1
                expected[str(game_no), color] = (
                    count,
                    900 + count * increment - clock,
                    centipawns,
                )
        movetext = " ".join(ply_texts)
        texts.append(
            build_game_text(game_no, time_control=f"900+{increment}", movetext=movetext)
        )

    by_side = move_table(parse_games(create_records_df(spark, texts))).groupBy(
        "game_id", "color"
    )
    totals_df = by_side.agg(
        F.count("*"), F.sum("thinking_s"), F.rint(F.sum("eval_gain") * 100)
    )
    assert {row[:2]: row[2:] for row in totals_df.collect()} == expected


def test_audit_passes_valid_table_and_detects_each_corruption_type(sample_moves):
    assert inspection.audit(sample_moves).isEmpty()

    duplicate_df = sample_moves.filter("san = 'g3'")
    conflicting_df = sample_moves.filter("san = 'c4'").withColumn("san", F.lit("d4"))
    corrupted_df = (
        sample_moves.filter("san != 'd5'").union(duplicate_df).union(conflicting_df)
    )
    assert collect_sorted_rows(inspection.audit(corrupted_df)) == [
        ("C", "White", 2, 0, 1, 0),
        ("M", "White", 1, 1, 0, 0),
    ]
    wrong_time_df = sample_moves.filter("game_id = 'M'").withColumn(
        "thinking_s", F.lit(27)
    )
    assert collect_sorted_rows(inspection.audit(wrong_time_df)) == [
        ("M", "White", 1, 0, 0, 7)
    ]


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed lines are synthetic.
    valid = '007,false,"cy, J",bob,1-0,1500,1500,"",600,0,3,597,1,e4,White,0.25,1e-1'
    malformed = [
        valid[:30],
        valid + ",",
        valid.replace("597", "?"),
        valid.replace("597", "9" * 10),
    ]
    texts = ["header", valid, "", valid.replace("false", "TRUE"), *malformed]
    lines_df = table(
        spark, "move_csv_lines", [("f", n, text) for n, text in enumerate(texts, 1)]
    )

    accepted_df, quarantined_df = legacy_csv.load_moves(
        lines_df, str(tmp_path / "moves")
    )
    assert collect_sorted_rows(
        accepted_df.select("line_no", "game_id", "white", "speed", "eval")
    ) == [(2, "007", "cy, J", None, 0.25)]
    assert collect_sorted_rows(quarantined_df) == [
        ("f", n, text) for n, text in enumerate(malformed, 5)
    ]


def test_move_sample_exports_deterministic_one_in_1000_sample(
    spark, server_logs, tmp_path
):
    moves_df = load_table(spark, server_logs, "move_rows")
    sample_df = queries.move_sample(spark, server_logs, str(tmp_path / "sample"))
    expected_count = moves_df.count() / 1000

    assert abs(sample_df.count() - expected_count) <= 5 * math.sqrt(expected_count) + 3
    assert sample_df.exceptAll(moves_df).isEmpty()
    rerun_df = queries.move_sample(spark, server_logs, str(tmp_path / "sample"))
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(sample_df)
    exported_df = read_csv(spark, str(tmp_path / "sample"), schemas.MOVES)
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        sample_df.replace("", None)
    )


def test_sample_rows_ignores_split_size_and_samples_duplicates_independently(
    spark, settings, tmp_path
):
    rows = [{"move_number": n // 2} for n in range(4000)]
    pq.write_table(
        create_arrow_table("move_rows", rows),
        tmp_path / "move_rows.parquet",
        row_group_size=100,
    )

    def count_sampled(split_bytes, **options):
        settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
        sample_df = sampling.sample_rows(
            load_table(spark, str(tmp_path), "move_rows"), 0.1, **options
        )
        return Counter(row.move_number for row in sample_df.collect())

    assert (
        count_sampled(10**8) == count_sampled(20_000) != count_sampled(20_000, seed=2)
    )
    assert set(count_sampled(10**8).values()) == {1, 2}
    assert set(count_sampled(10**8, keys=["game_id", "move_number"]).values()) == {2}


def test_correlation_is_null_for_constant_column_across_multiple_files(spark, tmp_path):
    varying_columns = [
        name for name in inspection.NUMERIC_COLUMNS if name != "white_elo"
    ]
    for part in range(2):
        rows = [dict.fromkeys(varying_columns, 79 * part + n) for n in range(79)]
        rows = [{**row, "base_s": 600, "white_elo": 1500} for row in rows]
        pq.write_table(
            create_arrow_table("move_rows", rows), tmp_path / f"{part}.parquet"
        )
    pairs = inspection.correlations(spark.read.parquet(str(tmp_path))).collect()
    assert [row.measure_b for row in pairs if row.correlation is None] == [
        "white_elo"
    ] * 5


def test_larger_game_sample_is_superset_of_smaller_sample(spark, awkward_logs):
    ids_df = load_table(spark, awkward_logs, "move_rows").select("game_id")
    empty, small, large, full = (
        set(collect_sorted_rows(sampling.sample_games(ids_df, fraction)))
        for fraction in (0, 0.2, 0.6, 1)
    )
    assert (
        set()
        == empty
        < small
        < large
        < full
        == set(collect_sorted_rows(ids_df)) - {(None,), ("",)}
    )
