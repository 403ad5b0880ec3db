"""Command-line interface: `plyworks job|report|stream NAME ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plyworks.catalog import REPORTS
from plyworks.clustering.model import ClusterModel
from plyworks.plans import archive_run, exports
from plyworks.session import get_session
from plyworks.sources.csv_files import write_csv
from plyworks.sources.tables import write_table
from plyworks.streaming import clusters, games, plies

JOBS = {
    "archive-to-reports": archive_run.run_archive,
    "ingest-games": exports.ingest_games,
    "export-moves": exports.export_move_table,
    "win-rate": exports.win_rate_report,
    "rating-progress": exports.rating_progress_report,
    "thinking-time": exports.thinking_time_report,
    "thinking-series": exports.thinking_time_series,
    "cluster-moves": exports.cluster_moves,
    "merge-points": exports.merge_point_folder,
    "cluster-planes": exports.export_cluster_planes,
}

STREAMS = {
    "move-ingest": games.MoveIngest,
    "game-versions": games.GameVersions,
    "hourly-games": games.HourlyGames,
    "player-ratings": games.PlayerRatings,
    "win-rate": games.WinRate,
    "live-clocks": plies.LiveClocks,
    "blunder-alerts": plies.BlunderAlerts,
    "cluster-drift": clusters.ClusterDrift,
    "centre-updates": clusters.CentreUpdates,
}

WRITERS = {"parquet": write_table, "csv": write_csv}


def _accepts_parameter(target: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(target).parameters


def _add_command(
    group, name: str, target: Callable, run: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    summary = description.splitlines()[0].replace("%", "%%")
    command = group.add_parser(name, help=summary, description=description)
    command.set_defaults(target=target, run=run)
    return command


def _add_job(group, name: str, job: Callable) -> None:
    """Add a job subcommand. Required parameters become positional arguments, the rest options."""
    command = _add_command(group, name, job, _run_job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            command.add_argument(parameter.name)
        elif default is False:
            command.add_argument(option, action="store_true")
        else:
            value_type = str if default is None else type(default)
            command.add_argument(option, type=value_type, default=default)


def _run_job(spark: SparkSession, target: Callable, **arguments) -> None:
    result = target(spark, **arguments)
    if "output_dir" not in arguments and not arguments["preview"]:
        result.show(1000)


def _add_report(group, name: str, report: Callable) -> None:
    command = _add_command(group, name, report, _run_report)
    command.add_argument("data_dir", help="the folder of Parquet tables")
    command.add_argument(
        "--save-to", metavar="FOLDER", help="write the result; do not print it"
    )
    command.add_argument("--save-as", choices=WRITERS, default="parquet")
    command.add_argument("--rows", type=int, default=20, help="how many rows to print")
    if _accepts_parameter(report, "output_dir"):
        command.add_argument(
            "--output-dir", help="where the tables that it stores are kept"
        )


def _run_report(
    spark: SparkSession,
    target: Callable,
    save_to: str | None,
    save_as: str,
    rows: int,
    **arguments
) -> None:
    result = target(spark, **arguments)
    if save_to:
        WRITERS[save_as](result, save_to)
    else:
        result.show(rows)


def _add_stream(group, name: str, stream: Callable) -> None:
    command = _add_command(group, name, stream, _run_stream)
    command.add_argument("inbox_dir", help="the folder in which Parquet files arrive")
    command.add_argument("output_dir", help="holds the result and the checkpoint")
    command.add_argument(
        "--interval", help="keep running with a batch this often, e.g. '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int, default=1000)
    if _accepts_parameter(stream, "model"):
        command.add_argument(
            "--model-dir", required=True, help="a model that cluster-moves saved"
        )


def _run_stream(
    spark: SparkSession,
    target: Callable,
    output_dir: str,
    model_dir: str | None = None,
    **feed
) -> None:
    model_args = [ClusterModel.load(spark, model_dir)] if model_dir else []
    job = target(spark, output_dir, *model_args)
    job.follow(**feed)
    job.read().show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each target's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        prog="plyworks", description="Analytics for chess archives."
    )
    subparsers = parser.add_subparsers(required=True)
    for kind, summary, targets, add_subcommand in (
        ("job", "a batch job on PGN or CSV files", JOBS, _add_job),
        ("report", "a report on a folder of Parquet tables", REPORTS, _add_report),
        ("stream", "a streaming job on an inbox folder", STREAMS, _add_stream),
    ):
        group = subparsers.add_parser(kind, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, target in targets.items():
            add_subcommand(group, name, target)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plyworks").setLevel(logging.INFO)
    run = arguments.pop("run")
    run(get_session(), **arguments)
