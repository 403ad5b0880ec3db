"""Tests for reading and writing PGN, CSV and point files."""

import pyarrow as pa
import pytest

from plyworks.archive.games import parse_games, normalize_movetext
from plyworks.operators.groups import table_shape
from plyworks.sources import point_files, schemas
from plyworks.sources.csv_files import read_csv, write_csv
from plyworks.sources.pgn_files import read_pgn, write_pgn
from plyworks.sources.point_files import read_point_folder
from plyworks.sources.tables import load_table, write_table
from tests.support.compare import assert_same_table, collect_sorted_rows
from tests.support.sample_games import GAMES, create_records_df

ARCHIVE_TEXT = "".join(GAMES)


def read_game_rows(spark, path):
    return collect_sorted_rows(
        normalize_movetext(parse_games(read_pgn(spark, str(path))))
    )


@pytest.fixture(scope="module")
def expected_games(spark):
    games_df = parse_games(
        create_records_df(spark, GAMES).select("archive_name", "pgn")
    )
    return collect_sorted_rows(normalize_movetext(games_df))


@pytest.mark.parametrize("split_bytes", [7, 200, 10**6])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_pgn_preserves_games_across_split_boundaries(
    spark, settings, tmp_path, expected_games, split_bytes, line_end
):
    wrapped_text = ARCHIVE_TEXT.replace("] [%clk", "]\n[%clk")
    (tmp_path / "may.pgn").write_bytes(wrapped_text.replace("\n", line_end).encode())
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    assert read_game_rows(spark, tmp_path) == expected_games


@pytest.mark.parametrize("suffix", ["gz", "bz2", "zst"])
def test_read_pgn_reads_compressed_files_and_parallelizes_parsing(
    spark, tmp_path, expected_games, suffix
):
    with pa.output_stream(tmp_path / f"may.pgn.{suffix}", compression="detect") as file:
        file.write(ARCHIVE_TEXT.encode())
    assert read_game_rows(spark, tmp_path) == expected_games
    num_partitions = read_pgn(spark, str(tmp_path)).rdd.getNumPartitions()
    assert num_partitions * 2 >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "start", ["\ufeff", "exported in May\n", '[White "cut"]\n\n1. e4 *\n\n']
)
def test_preamble_is_not_parsed_as_game(spark, tmp_path, expected_games, start):
    (tmp_path / "may.pgn").write_text(start + ARCHIVE_TEXT, encoding="utf-8")
    (tmp_path / "empty.pgn").touch()
    assert read_game_rows(spark, tmp_path) == expected_games


@pytest.mark.parametrize("split_bytes", [9, 60, 10**8])
def test_read_pgn_splits_on_event_lines_and_keeps_preamble_separate(
    spark, settings, tmp_path, split_bytes
):
    event_lines = [
        "[Event ?]",
        '[Event "a"]',
        '[Event  "b"]',
        "[Event [Event ",
        "[Event c",
    ]
    texts = [f'{event}\n[Site "{n}"]\n\n1. e4 *' for n, event in enumerate(event_lines)]
    preambles = {
        "bare": "",
        "quote": '"cut"]\n[Site "no"]\n',
        "words": "exported in May\n",
    }
    for name, preamble in preambles.items():
        (tmp_path / f"{name}.pgn").write_text(preamble + "\n".join(texts))
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    settings(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "1"}
    )
    records_df = read_pgn(spark, str(tmp_path))
    assert records_df.sparkSession is spark
    assert collect_sorted_rows(records_df) == sorted(
        (name, text)
        for name, preamble in preambles.items()
        for text in (preamble[:-1], *texts)
        if text
    )


def test_pgn_round_trip_preserves_games_and_archive_names(
    spark, awkward_logs, tmp_path
):
    records_df = load_table(spark, awkward_logs, "pgn_records").select(
        "archive_name", "pgn"
    )
    write_pgn(records_df, str(tmp_path / "pgn"), compression="gzip")
    assert read_game_rows(spark, tmp_path / "pgn") == collect_sorted_rows(
        normalize_movetext(parse_games(records_df))
    )


def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, awkward_logs, tmp_path
):
    moves_df = load_table(spark, awkward_logs, "move_rows")
    write_csv(moves_df, str(tmp_path / "moves"))
    actual_df = read_csv(spark, str(tmp_path / "moves"), schemas.MOVES, multiline=True)
    assert_same_table(actual_df.toArrow(), moves_df.replace("", None).toArrow())


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,rating,eval\nann,1500,0.5\n")
    assert [t for _, t in read_csv(spark, str(tmp_path)).dtypes] == [
        "string",
        "int",
        "double",
    ]


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_read_point_folder_maps_columns_by_each_file_header(spark, tmp_path):
    (tmp_path / "part 1+.csv").write_bytes(
        b"prediction,scaled_Centipawns\r\n3,0.5\r\n\r\nx,1e-1"
    )
    (tmp_path / "part-2.csv").write_text("prediction\n")
    for ignored_name in ("other.csv", "part-3.csv.tmp", ".part-4.csv"):
        (tmp_path / ignored_name).write_text("prediction\n9\n")
    assert collect_sorted_rows(read_point_folder(spark, str(tmp_path))) == [
        ("part 1+.csv", None, 0.1, None, None),
        ("part 1+.csv", None, 0.5, None, 3),
    ]


@pytest.mark.parametrize("split_bytes", [4, 13, 10**6])
def test_reads_underscore_prefixed_part_files(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(point_files, "_SPLIT_BYTES", split_bytes)
    (tmp_path / "_part-1.csv").write_bytes(
        b"prediction\r\n1\r\n\r\n22\n333\n4\n55555555"
    )
    (tmp_path / "_part=2 %41.csv").write_text("scaled_WhiteElo,prediction\n0.5,6\n")
    (tmp_path / "part-3.csv").write_text("prediction\n7\n")
    (tmp_path / "_other.csv").write_text("prediction\n8\n")
    (tmp_path / "_part-4.csv").touch()
    assert collect_sorted_rows(
        read_point_folder(spark, str(tmp_path)).select("file_name", "cluster_no")
    ) == [
        *(("_part-1.csv", n) for n in (1, 4, 22, 333, 55555555)),
        ("_part=2 %41.csv", 6),
        ("part-3.csv", 7),
    ]


def test_empty_point_folder_returns_empty_dataframe_with_schema(spark, tmp_path):
    points_df = read_point_folder(spark, str(tmp_path))
    assert tuple(table_shape(points_df).first()) == (0, 5)
    assert dict(points_df.dtypes)["cluster_no"] == "bigint"


def test_point_file_read_in_splits_uses_only_first_line_as_header(
    spark, settings, tmp_path
):
    header = "scaled_WhiteElo,prediction"
    lines = [header, *(f"0.5,{n}" for n in range(200)), header]
    (tmp_path / "part-0.csv").write_text("\n".join(lines))
    (tmp_path / "part-1.csv").write_text("\nprediction\n7\n")
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    actual_df = read_point_folder(spark, str(tmp_path)).select("cluster_no")
    assert collect_sorted_rows(actual_df) == [
        *((n,) for n in range(200)),
        *[(None,)] * 3,
    ]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(3), str(tmp_path / "result"))
    (tmp_path / "may.pgn").write_text(ARCHIVE_TEXT)
    for wrong_path in (tmp_path, tmp_path / "may.pgn"):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(wrong_path))
    assert (tmp_path / "may.pgn").read_text() == ARCHIVE_TEXT
