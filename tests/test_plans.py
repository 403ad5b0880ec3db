"""End-to-end tests for batch jobs: stored output, failure recovery and idempotency."""

import gzip
import logging
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plyworks.archive.games import parse_games
from plyworks.moves.derive import move_table
from plyworks.moves.legacy_csv import FIELDS
from plyworks.moves.thinking import thinking_time_stats
from plyworks.plans import archive_run, compaction, exports
from plyworks.plans.backfill import Backfill
from plyworks.plans.corrections import MoveStore
from plyworks.plans.merges import GameStore, PlayerTotals, delivered_games
from plyworks.sources import folders
from plyworks.sources.commits import CommitLog, KeyedTable
from plyworks.sources.folders import list_names, shared_root
from plyworks.sources.tables import load_table
from tests.support.compare import assert_same_table, collect_sorted_rows
from tests.support.costs import recorded_stages
from tests.support.sample_games import (
    GAMES,
    WIN_TOTALS,
    build_game_text,
    create_records_df,
)
from tests.support.tables import table


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


@pytest.fixture
def archive_dir(tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "may.pgn").write_text("".join(GAMES[:6]))
    (tmp_path / "archive" / "june.pgn.gz").write_bytes(
        gzip.compress("".join(GAMES[6:]).encode())
    )
    (tmp_path / "archive" / "july.pgn").touch()
    return str(tmp_path / "archive")


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_ingest_games_partitions_by_archive(spark, archive_dir, tmp_path):
    games_df = exports.ingest_games(spark, archive_dir, str(tmp_path / "games"))
    assert collect_sorted_rows(games_df.groupBy("archive_name").count()) == [
        ("june", 7),
        ("may", 6),
    ]
    assert (tmp_path / "games" / "archive_name=june").is_dir()


def test_player_reports_are_sorted_with_optional_preview(spark, archive_dir, capsys):
    win_rate_df = exports.win_rate_report(spark, archive_dir, preview=True)
    assert [row[:3] for row in win_rate_df.collect()] == WIN_TOTALS
    assert "total_wins" in capsys.readouterr().out

    progress_df = exports.rating_progress_report(spark, archive_dir)
    assert [row.mean_bucket for row in progress_df.collect()] == [9, 10, 14, 17, 19, 20]
    assert capsys.readouterr().out == ""


def test_chained_exports_overwrite_their_output_on_rerun(spark, archive_dir, tmp_path):
    moves_dir = str(tmp_path / "moves")
    stats_dir = str(tmp_path / "stats")
    for _ in range(2):
        moves_df = exports.export_move_table(spark, archive_dir, moves_dir)
        stats_df = exports.thinking_time_report(spark, moves_dir, stats_dir)
    assert collect_sorted_rows(moves_df) == collect_sorted_rows(
        move_table(parse_games(create_records_df(spark, GAMES)))
    )
    assert stats_df.count() == 11
    assert exports.thinking_time_series(spark, stats_dir).count() == 4

    (stats_file,) = Path(stats_dir).glob("*.csv")
    assert stats_file.read_text().splitlines()[:3] == [
        "move_number,color,base_s,moves,mean_s,p90_s,p10_s,stddev_s",
        "1,Black,600,2,5.0,5,5,0.0",
        "1,Black,900,1,10.0,10,10,",
    ]


def test_jobs_read_legacy_csv_export(spark, tmp_path):
    lines = [
        ",".join(field.header_name for field in FIELDS),
        "007,false,ann,bob,1-0,1500,1550,Rapid,900,10,4,906,1,e4,White,0.2,0.2",
        "008,false,cy,dee,0-1,1700,1650,Rapid,900,10,8,902,1,d4,White,0.1,0.1",
        '009,true,cy,dee,0-1,1700,1650,"",900,10,99,0,1,"",White,0.0,0.0',
    ]
    csv_path = tmp_path / "moves.csv"
    csv_path.write_text("\n".join(lines))

    stats_df = exports.thinking_time_report(
        spark, str(csv_path), f"{tmp_path}/stats", older_format=True
    )
    assert collect_sorted_rows(stats_df) == [(1, "White", 900, 6.0, 8, 4, math.sqrt(8))]
    points_df = exports.cluster_moves(
        spark, str(csv_path), f"{tmp_path}/run", k=2, older_format=True
    )
    assert collect_sorted_rows(points_df.select("game_id", "scaled_white_elo")) == [
        ("007", 0.0),
        ("008", 1.0),
    ]
    assert collect_sorted_rows(points_df.select("cluster_no")) == [(0,), (1,)]


def test_previews_use_per_job_row_limits(spark, archive_dir, tmp_path, monkeypatch):
    row_limits = []
    monkeypatch.setattr(type(spark.range(0)), "show", lambda _, n: row_limits.append(n))
    exports.export_move_table(spark, archive_dir, f"{tmp_path}/moves", preview=True)
    exports.rating_progress_report(spark, archive_dir, preview=True)
    exports.win_rate_report(spark, archive_dir, preview=True)
    assert row_limits == [20, 30, 50]


def test_run_archive_resumes_and_reruns_partially_written_stage(
    spark, archive_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"

    def run_pipeline(**options):
        return archive_run.run_archive(spark, archive_dir, str(output_dir), **options)

    def write_one_row_and_fail(df, path):
        df.limit(1).write.parquet(path)
        raise SimulatedJobFailure

    assert run_pipeline(stop_after="moves") == ["games", "moves"]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(archive_run, "write_table", write_one_row_and_fail)
        run_pipeline()
    assert run_pipeline()[:2] == ["win_rate", "rating_progress"]
    assert collect_sorted_rows(archive_run.output_summary(spark, str(output_dir))) == [
        ("games", 13, 20673),
        ("moves", 13, 126),
        ("points", 13, 18),
        ("rating_progress", 6, 7),
        ("thinking_stats", 11, 16),
        ("win_rate", 8, 8),
    ]

    mtimes_before = get_file_mtimes(output_dir)
    assert run_pipeline() == []
    assert get_file_mtimes(output_dir) == mtimes_before
    with pytest.raises(ValueError, match="no stage"):
        run_pipeline(stop_after="lunch")


def test_backfill_resumes_and_reloads_single_archive_partition(
    spark, tmp_path, monkeypatch
):
    may_df = create_records_df(spark, GAMES[:2], "../may")
    june_df = create_records_df(spark, [*GAMES[2:], None], "june")
    records_df = may_df.union(june_df)
    assert Backfill(spark, str(tmp_path)).run(records_df, max_archives=1) == ["../may"]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(KeyedTable, "upsert", stop)
        Backfill(spark, str(tmp_path)).run(records_df)

    backfill = Backfill(spark, str(tmp_path))
    assert backfill.run(records_df) == ["june"]
    assert backfill.run(records_df) == []
    assert collect_sorted_rows(backfill.ledger()) == [
        ("../may", 2, 2, 2, 8, 90),
        ("june", 12, 11, 3, 5, 36),
    ]
    assert collect_sorted_rows(backfill.moves().groupBy("archive_name").count()) == [
        ("../may", 8),
        ("june", 5),
    ]

    june_mtimes = get_file_mtimes(tmp_path / "moves" / "archive_name=june")
    backfill.load(create_records_df(spark, ["withdrawn"], "../may"), "../may")
    assert collect_sorted_rows(backfill.ledger())[0] == ("../may", 1, 0, 0, 0, 0)
    assert backfill.moves().count() == 5
    assert get_file_mtimes(tmp_path / "moves" / "archive_name=june") == june_mtimes


def test_backfill_source_scans_do_not_grow_with_archive_count(spark, tmp_path):
    def count_rows_read(num_archives):
        row_counter = spark.sparkContext.accumulator(0)

        def track_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        rows = [
            (n, f"month {n % num_archives}", None, text) for n, text in enumerate(GAMES)
        ]
        source_df = table(spark, "pgn_records", rows)
        Backfill(spark, f"{tmp_path}/{num_archives}").run(
            source_df.mapInArrow(track_rows, source_df.schema)
        )
        return row_counter.value

    scratch_before = set(list_names(spark, shared_root(spark)))
    assert count_rows_read(num_archives=4) == count_rows_read(num_archives=1)
    assert set(list_names(spark, shared_root(spark))) == scratch_before


def test_move_corrections_tolerate_reordering_replay_and_failure(
    spark, tmp_path, monkeypatch
):
    long_game = GAMES[0]
    short_game = build_game_text("A")
    first_batch, second_batch, third_batch = (
        delivered_games(create_records_df(spark, [text], first_id=10 * n))
        for n, text in enumerate(
            [long_game, short_game, build_game_text("A", movetext="1. e4")]
        )
    )
    store = MoveStore(spark, str(tmp_path))
    for batch in (second_batch, first_batch, second_batch):
        store.merge(batch)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(folders, "mark_complete", stop)
        store.merge(third_batch)
    assert collect_sorted_rows(store.read().select("clock_s", "origin")) == [
        (300, "inserted")
    ]
    for batch in (third_batch, first_batch):
        store.merge(batch)
    assert store.read().isEmpty()


@pytest.fixture
def deliveries(spark):
    """Return initial game headers and two upsert batches.

    The first batch updates a stored game and inserts a new one. The second updates both.
    """
    stored_game = {"game_id": "old", "white": "typo", "black": "bob", "result": "1-0"}
    first_pgns = [
        build_game_text("old", ("ann", "bob"), result="*"),
        build_game_text("new", ("cy", "bob")),
    ]
    second_pgns = [
        build_game_text("old", ("ann", "bob")),
        build_game_text("new", ("cy", "bob"), result="0-1"),
    ]
    headers_df = table(
        spark, "game_headers", [stored_game, stored_game, {"game_id": "untouched"}]
    )
    archive_dfs = create_records_df(spark, first_pgns), create_records_df(
        spark, second_pgns, first_id=10
    )
    return headers_df, *map(delivered_games, archive_dfs)


def test_merges_are_idempotent_and_order_independent(spark, tmp_path, deliveries):
    headers_df, first_batch, second_batch = deliveries
    games = GameStore(spark, f"{tmp_path}/games")
    totals = PlayerTotals(spark, f"{tmp_path}/totals")
    scratch_before = set(list_names(spark, shared_root(spark)))
    for store in (games, totals):
        store.create(headers_df)
        for batch in (second_batch, first_batch, second_batch):
            store.merge(batch)
        store.create(headers_df)

    assert set(list_names(spark, shared_root(spark))) == scratch_before
    assert collect_sorted_rows(
        games.read().select("game_id", "white", "result", "origin")
    ) == [
        ("new", "cy", "0-1", "inserted"),
        ("old", "ann", "1-0", "updated"),
        ("untouched", None, None, "stored"),
    ]
    assert collect_sorted_rows(totals.read()) == [
        ("ann", 1, 1, 6, 15),
        ("bob", 2, 1, -12, 15),
        ("cy", 1, 0, 6, 15),
    ]


def test_merge_writes_only_changed_totals(spark, tmp_path, deliveries):
    totals = PlayerTotals(spark, str(tmp_path))
    totals.create(deliveries[0])
    totals.merge(
        delivered_games(
            create_records_df(spark, [build_game_text("new", ("cy", "bob"))])
        )
    )
    commit_df = spark.read.parquet(f"{tmp_path}/totals/commit_no=1")
    assert collect_sorted_rows(commit_df.select("player", "games")) == [
        ("bob", 2),
        ("cy", 1),
    ]


def test_merge_failure_between_writes_leaves_totals_unchanged(
    spark, tmp_path, deliveries, monkeypatch
):
    headers_df, first_batch, second_batch = deliveries
    totals = PlayerTotals(spark, str(tmp_path))
    totals.create(headers_df)
    totals_before = collect_sorted_rows(totals.read())
    original_write = CommitLog.write

    def fail_on_totals_write(log, *args):
        (stop if log.path.endswith("/totals") else original_write)(log, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(CommitLog, "write", fail_on_totals_write)
        totals.merge(second_batch)
    assert collect_sorted_rows(totals.read()) == totals_before

    totals.merge(first_batch)
    assert collect_sorted_rows(totals.read().select("player", "wins")) == [
        ("ann", 0),
        ("bob", 0),
        ("cy", 1),
    ]
    totals.merge(second_batch)
    assert collect_sorted_rows(totals.read().select("player", "wins")) == [
        ("ann", 1),
        ("bob", 1),
        ("cy", 0),
    ]


def test_compaction_balances_file_sizes_and_is_idempotent(spark, server_logs, tmp_path):
    moves_df = load_table(spark, server_logs, "move_rows")
    compaction.compact_moves(moves_df, str(tmp_path), rows_per_file=12_000)
    compacted_df = compaction.read_compacted(spark, str(tmp_path))
    assert_same_table(
        compacted_df.drop("speed_group").toArrow(), moves_df.distinct().toArrow()
    )

    row_counts = [
        pq.read_metadata(f).num_rows
        for f in tmp_path.glob("*/speed_group=Rapid/*.parquet")
    ]
    assert len(row_counts) == math.ceil(
        moves_df.filter("speed = 'Rapid'").count() / 12_000
    )
    assert max(row_counts) < 1.5 * min(row_counts)

    report_rows = compaction.compact_moves(compacted_df, str(tmp_path)).collect()
    assert all(row.rows_in == row.rows_out for row in report_rows)


def test_compaction_handles_many_speed_groups_and_preserves_negative_zero(
    spark, tmp_path
):
    rows = [
        {"speed": f"speed {n}", "eval": -0.0, "eval_gain": 0.0} for n in range(1000)
    ]
    report_df = compaction.compact_moves(
        table(spark, "move_rows", rows * 2), str(tmp_path)
    )
    assert collect_sorted_rows(report_df) == sorted(
        (row["speed"], 2, 1, 0) for row in rows
    )
    (stored_row,) = pq.read_table(next(tmp_path.glob("*/*/*.parquet"))).to_pylist()
    assert (str(stored_row["eval"]), str(stored_row["eval_gain"])) == ("-0.0", "0.0")


def test_compaction_keeps_repeated_game_fields_compressible_in_shuffle(spark, tmp_path):
    synthetic_df = spark.range(60_000, numPartitions=2).selectExpr(
        *(
            f"md5(concat('{c}', id div 60)) AS {c}"
            for c in ("game_id", "white", "black")
        ),
        "int(id % 60) AS move_number",
    )
    moves_df = table(spark, "move_rows", []).unionByName(
        synthetic_df, allowMissingColumns=True
    )
    with recorded_stages(spark) as stages:
        report_df = compaction.compact_moves(moves_df, str(tmp_path))
    assert collect_sorted_rows(report_df) == [("Other", 60_000, 60_000, 1000)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 60_000 * 30


def test_compaction_deduplicates_heavily_repeated_rows_before_shuffle(spark, tmp_path):
    single_row_df = table(spark, "move_rows", [{"game_id": "a", "eval": -0.0}])
    moves_df = spark.range(600_000, numPartitions=4).crossJoin(single_row_df).drop("id")
    with recorded_stages(spark) as stages:
        report_df = compaction.compact_moves(moves_df, str(tmp_path))
    assert collect_sorted_rows(report_df) == [("Other", 600_000, 1, 1)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert str(compaction.read_compacted(spark, str(tmp_path)).first().eval) == "-0.0"


def test_compaction_keeps_existing_table_on_row_count_mismatch(
    spark, awkward_logs, tmp_path, monkeypatch
):
    moves_df = load_table(spark, awkward_logs, "move_rows")
    compaction.compact_moves(moves_df, str(tmp_path))
    monkeypatch.setattr(
        compaction, "_in_files", lambda df, *sizes: df.filter("base_s = 900")
    )
    with pytest.raises(compaction.RowCountError):
        compaction.compact_moves(moves_df, str(tmp_path))
    assert (
        compaction.read_compacted(spark, str(tmp_path)).count()
        == moves_df.distinct().count()
    )
