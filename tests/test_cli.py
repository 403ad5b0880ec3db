"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from plyworks import cli, session
from plyworks.sources.csv_files import read_csv
from tests.support.sample_games import GAMES, build_record_rows
from tests.support.tables import create_arrow_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_jobs_read_output_of_upstream_jobs(run, tmp_path):
    archive_path, moves_dir, stats_dir = (
        tmp_path / name for name in ("may.pgn", "moves", "stats")
    )
    archive_path.write_text("".join(GAMES))
    assert "win_rate" in run("job", "win-rate", archive_path)
    assert "f6?!" in run("job", "export-moves", archive_path, moves_dir, "--preview")
    assert run("job", "thinking-time", moves_dir, stats_dir) == ""
    assert "25.0" in run("job", "thinking-series", stats_dir, "--base-s", 600)


def test_report_is_printed_or_saved(spark, run, awkward_logs, tmp_path):
    assert "top 3 rows" in run("report", "head_to_head", awkward_logs, "--rows", 3)
    run(
        "report",
        "top_openings",
        awkward_logs,
        "--save-to",
        tmp_path / "top",
        "--save-as",
        "csv",
    )
    assert "white_score" in read_csv(spark, str(tmp_path / "top")).columns
    run("report", "pgn_quarantine", awkward_logs, "--output-dir", tmp_path / "records")
    assert (tmp_path / "records" / "status=quarantined").is_dir()


def test_stream_processes_files_in_input_directory(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table("pgn_records", build_record_rows(GAMES)),
        tmp_path / "inbox/1.parquet",
    )
    assert "f6?!" in run(
        "stream", "move-ingest", tmp_path / "inbox", tmp_path / "output"
    )


@pytest.mark.parametrize("kind", ["job", "report", "stream"])
def test_help_lists_commands(kind, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([kind, "--help"])
    assert "NAME" in capsys.readouterr().out


def test_cluster_config_overrides_session_defaults(spark, settings):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    settings(session.DEFAULTS | {"spark.sql.session.timeZone": "Europe/Oslo"})
    spark.conf.unset(provider_key)
    assert session.get_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "Europe/Oslo"
    assert spark.conf.get(provider_key) == session.DEFAULTS[provider_key]
