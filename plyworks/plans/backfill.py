"""Incremental backfill of the move table from monthly archives, tracked in a ledger table."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.archive.games import list_archive_names, parse_games
from plyworks.functions.pgn import is_game
from plyworks.moves.derive import move_table
from plyworks.operators.lineage import materialized, observe_metrics
from plyworks.sources import folders, schemas
from plyworks.sources.commits import KeyedTable
from plyworks.sources.tables import literal_table, ensure_parallelism, write_table

_log = logging.getLogger(__name__)

LEDGER_SCHEMA = """
    archive_name string, records long, games long, kept_games long, moves long,
    thinking_total_s long
"""


class Backfill:
    """Manages the move table in `<output_dir>/moves`, partitioned by archive, and its ledger."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._moves_dir = f"{output_dir}/moves"
        self._ledger = KeyedTable(
            spark, f"{output_dir}/ledger", LEDGER_SCHEMA, ["archive_name"]
        )

    def run(self, records: DataFrame, max_archives: int | None = None) -> list[str]:
        """Load pending archives in name order (all by default) and return their names.

        The raw text is scanned twice, regardless of how many archives are loaded.
        """
        pending = [
            name for name in list_archive_names(records) if not self.is_finished(name)
        ]
        self.load(records, *pending[:max_archives])
        return pending[:max_archives]

    def load(self, records: DataFrame, *names: str) -> None:
        """Load or reload the named archives, overwriting only their partitions.

        Moves are derived in one pass and staged by archive, then committed one archive at a time.
        """
        index = F.array_position(
            F.lit(list(names)).cast("array<string>"), F.col("archive_name")
        )
        batch = records.filter(F.col("archive_name").isin(*names))
        batch = batch.select(index.alias("archive_no"), "pgn")
        counts_df = batch.groupBy("archive_no").agg(
            F.count("*"), F.count_if(is_game(F.col("pgn")))
        )
        counts = {archive_no: values for archive_no, *values in counts_df.collect()}
        moves = move_table(
            parse_games(ensure_parallelism(batch)), "archive_no", "match_no"
        )
        with materialized(moves, partition_by="archive_no") as staged:
            for archive_no, name in enumerate(names, 1):
                archive_moves = staged.filter(F.col("archive_no") == archive_no).drop(
                    "archive_no"
                )
                self._commit(name, archive_moves, *counts.get(archive_no, (0, 0)))

    def _commit(
        self, archive_name: str, moves: DataFrame, records: int, game_count: int
    ) -> None:
        """Write an archive's moves and ledger entry, then mark the archive complete.

        The completion marker is written last, so an interrupted load is retried on the next run.
        """
        moves, metrics = observe_metrics(
            moves,
            kept_games=F.count_if(F.col("match_no") == 1),
            moves=F.count("*"),
            thinking_total_s=F.coalesce(F.sum("thinking_s"), F.lit(0)),
        )
        write_table(moves.drop("match_no"), self._folder(archive_name))

        row = {
            "archive_name": archive_name,
            "records": records,
            "games": game_count,
            **metrics.get,
        }
        entry = tuple(row[column] for column in schemas.column_names(LEDGER_SCHEMA))
        self._ledger.upsert(literal_table(self._spark, [entry], LEDGER_SCHEMA))
        folders.mark_complete(self._spark, self._folder(archive_name))
        _log.info("Loaded %s", row)

    def is_finished(self, archive_name: str) -> bool:
        """Return whether the archive's moves have been written and recorded in the ledger."""
        return folders.is_complete(self._spark, self._folder(archive_name))

    def ledger(self) -> DataFrame:
        """Return the record, game and move counts for each loaded archive."""
        return self._ledger.read()

    def moves(self) -> DataFrame:
        """Read the move table, including the `archive_name` partition column."""
        schema = f"{schemas.MOVES}, archive_name string"
        return (
            self._spark.read.schema(schema)
            .parquet(self._moves_dir)
            .fillna("", ["archive_name"])
        )

    def _folder(self, archive_name: str) -> str:
        """Return the archive's partition path, escaped for Spark and to prevent path traversal."""
        escaped = re.sub(
            r"[^\w\-.\x80-\U0010ffff]", lambda m: f"%{ord(m[0]):02X}", archive_name
        )
        return (
            f"{self._moves_dir}/archive_name={escaped or '__HIVE_DEFAULT_PARTITION__'}"
        )
