"""Tests for the streaming jobs. Each input batch starts a new query, so it also tests a restart."""

import hashlib
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plyworks.archive.games import parse_games
from plyworks.moves.derive import move_table
from plyworks.session import STATE_DEFAULTS
from plyworks.sources.commits import KeyedTable
from plyworks.streaming import games, plies
from tests.support.compare import collect_sorted_rows
from tests.support.sample_games import (
    GAMES,
    build_game_text,
    build_record_rows,
    create_records_df,
)
from tests.support.tables import create_arrow_table, timestamp_at


class StreamingJobHarness:
    """Write micro-batches to an input directory and run a streaming job on them."""

    def __init__(self, spark, base_dir: Path, job_class, table_name: str, **options):
        self._new_job = lambda: job_class(spark, str(base_dir / "output"), **options)
        self._inbox = base_dir / "inbox"
        self._commits = base_dir / "output/checkpoint/commits"
        self._table_name = table_name
        self._batches = 0
        self._inbox.mkdir()

    def deliver(self, *rows):
        """Run a micro-batch, then replay it as Spark would after a crash before the commit."""
        batch_path = self._inbox / f"{self._batches}.parquet"
        pq.write_table(create_arrow_table(self._table_name, rows), batch_path)
        self._new_job().follow(str(self._inbox))
        for filename in (f"{self._batches}", f".{self._batches}.crc"):
            (self._commits / filename).unlink()
        self._batches += 1

        job = self._new_job()
        job.follow(str(self._inbox))
        return job


@pytest.fixture
def feed(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})
    return partial(StreamingJobHarness, spark, tmp_path)


def build_ply_message(ply_no, clock="0:10:00", evaluation="0.0", **overrides):
    return {
        "game_id": "g",
        "ply_no": ply_no,
        "clock_text": clock,
        "eval_text": evaluation,
        "time_control": "600+5",
        "played_at": timestamp_at(),
        **overrides,
    }


def build_move_row(white_elo, thinking_s=0):
    return {"white_elo": white_elo, "eval": 0.0, "thinking_s": thinking_s}


def test_moves_are_appended_exactly_once(spark, feed):
    harness = feed(games.MoveIngest, "pgn_records")
    assert harness.deliver(*build_record_rows(GAMES)[:2]).read().count() == 8
    job = harness.deliver(*build_record_rows(GAMES)[2:])
    expected_df = move_table(
        parse_games(create_records_df(spark, GAMES)), "record_id", "match_no"
    )
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(expected_df)


def test_game_versions_are_deduplicated_across_batches(feed):
    harness = feed(games.GameVersions, "pgn_records")
    original = GAMES[0]
    rewrapped = GAMES[0].replace(" 2. ", "\n2. ")
    harness.deliver(*build_record_rows([original, original, None, "junk"]))
    job = harness.deliver(*build_record_rows([rewrapped, original], first_id=10))
    assert collect_sorted_rows(job.read().select("text", "text_sha256")) == [
        (text, hashlib.sha256(text.encode()).hexdigest())
        for text in (rewrapped, original)
    ]


def test_game_correction_replaces_previous_win_rate_counts(feed):
    harness = feed(games.WinRate, "pgn_records")

    def ingest_and_collect(record_id, **game_fields):
        return collect_sorted_rows(
            harness.deliver(
                *build_record_rows([build_game_text(**game_fields)], first_id=record_id)
            ).read()
        )

    assert ingest_and_collect(2, ratings=(1400, 1500)) == [
        (14, 1, 1, 1.0),
        (15, 1, 0, 0.0),
    ]
    assert ingest_and_collect(5, ratings=(1500, 1500)) == [(15, 2, 1, 0.5)]
    assert ingest_and_collect(3, ratings=(1900, 1900)) == [(15, 2, 1, 0.5)]
    assert ingest_and_collect(7, ratings=(1500, 2500)) == []


def run_batch(job, input_dir: Path, pgn_texts):
    """Write PGN texts to the input directory, run the job and return the terminated query."""
    input_dir.mkdir(exist_ok=True)
    batch_id = len(list(input_dir.iterdir()))
    batch_table = create_arrow_table(
        "pgn_records", build_record_rows(pgn_texts, first_id=1000 * batch_id)
    )
    pq.write_table(batch_table, input_dir / f"{batch_id}.parquet")
    query = job.start(
        job.spark.readStream.schema(job.feed_schema).parquet(str(input_dir))
    )
    query.awaitTermination()
    return query


def test_default_session_deduplicates_in_rocksdb_without_python_udfs(
    spark, tmp_path, capsys
):
    query = run_batch(
        games.GameVersions(spark, f"{tmp_path}/out"), tmp_path / "inbox", GAMES
    )
    for operator in query.lastProgress.stateOperators:
        assert any(name.startswith("rocksdb") for name in operator.customMetrics)
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_win_rate_updates_state_only_for_games_in_batch(spark, tmp_path):
    job = games.WinRate(spark, f"{tmp_path}/out")
    run_batch(
        job, tmp_path / "inbox", [build_game_text(f"game {n}") for n in range(200)]
    )
    query = run_batch(
        job, tmp_path / "inbox", [build_game_text("game 7", ratings=(1400, 1400))] * 50
    )
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (200, 1)
    assert collect_sorted_rows(job.read()) == [(14, 2, 1, 0.5), (15, 398, 199, 0.5)]


def test_stream_output_is_correct_after_compaction(feed, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMMITS_PER_MERGE", 2)
    harness = feed(games.HourlyGames, "pgn_records")
    for hour in ("00", "01", "00"):
        pgn_text = build_game_text(UTCDate="2024.01.01", UTCTime=f"{hour}:20:00")
        job = harness.deliver(*build_record_rows([pgn_text]))
    assert job.table.log.read_latest().count() == 2
    assert [row.games for row in job.read().orderBy("hour_start").collect()] == [2, 1]


def test_late_game_updates_its_event_time_window(feed):
    harness = feed(games.HourlyGames, "pgn_records")
    pgn_text = build_game_text(UTCDate="2024.01.01", UTCTime="00:20:00")
    harness.deliver((1, "may", timestamp_at(hours=6, minutes=20), pgn_text))
    job = harness.deliver(
        (2, "may", timestamp_at(days=200), pgn_text),
        (3, "may", timestamp_at(), build_game_text()),
    )
    assert [tuple(row.values()) for row in job.read().toArrow().to_pylist()] == [
        (timestamp_at(), "Rapid", 2, 2, 1)
    ]


def test_out_of_order_game_updates_peak_but_not_current_rating(feed):
    harness = feed(games.PlayerRatings, "pgn_records")
    noon = {"UTCTime": "12:00:00"}
    harness.deliver(
        *build_record_rows([build_game_text("new", UTCDate="2024.03.01", **noon)])
    )
    older_game = build_game_text(
        "old", ("ann", ""), (1700, 1700), UTCDate="2024.02.01", **noon
    )
    job = harness.deliver(*build_record_rows([older_game], first_id=9))

    assert collect_sorted_rows(job.read().drop("last_played_at")) == [
        ("ann", 1506, 1706, "new"),
        ("bob", 1544, 1544, "new"),
    ]
    assert collect_sorted_rows(job.table.log.read_latest().select("player")) == [
        ("ann",)
    ]


@pytest.mark.parametrize("first", [1, plies.PLIES_PER_CHUNK - 3])
def test_late_ply_fills_gap_in_clock_history(feed, first):
    harness = feed(plies.LiveClocks, "ply_feed")
    job = harness.deliver(
        build_ply_message(first + 4, "0:09:00"),
        build_ply_message(first),
        build_ply_message(first),
    )
    assert collect_sorted_rows(job.read()) == [
        ("g", "White", 2, first + 4, 540, 0, 0, None)
    ]
    job = harness.deliver(
        build_ply_message(first + 2, "0:09:50"),
        build_ply_message(first),
        build_ply_message(first + 1, "9:00"),
    )
    assert collect_sorted_rows(job.read()) == [
        ("g", "White", 3, first + 4, 540, 2, 70, 55)
    ]


@pytest.mark.parametrize("ply_no", [3, plies.PLIES_PER_CHUNK])
def test_blunder_alert_is_emitted_once_regardless_of_arrival_order(feed, ply_no):
    harness = feed(plies.BlunderAlerts, "ply_feed")
    color, sign = ("White", 1) if ply_no % 2 else ("Black", -1)
    previous_ply = build_ply_message(ply_no - 1, evaluation=str(sign * 2.3))
    blunder_ply = build_ply_message(ply_no, evaluation=str(sign * 0.3))
    out_of_window_ply = build_ply_message(
        ply_no + 1, evaluation=str(sign * 9), played_at=timestamp_at(minutes=61)
    )
    assert harness.deliver(blunder_ply, out_of_window_ply).read().isEmpty()
    harness.deliver(previous_ply, previous_ply)
    alerts_df = (
        harness.deliver(blunder_ply, previous_ply).read().drop("san", "played_at")
    )
    assert collect_sorted_rows(alerts_df) == [
        ("g", ply_no, color, sign * 2.3, sign * 0.3, 2.0)
    ]
