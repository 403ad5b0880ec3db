"""Maintenance jobs for a data directory. Rerun a job with the same `output_dir` to resume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.archive.games import list_archive_names
from plyworks.operators.lineage import materialized
from plyworks.plans.backfill import Backfill
from plyworks.plans.compaction import compact_moves
from plyworks.plans.corrections import MoveStore
from plyworks.plans.merges import GameStore, PlayerTotals, delivered_games
from plyworks.sources.folders import new_scratch_path
from plyworks.sources.tables import load_table, load_text_table


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_games(load_text_table(spark, data_dir, "pgn_records"))


def _merge_archives(
    store: GameStore | PlayerTotals | MoveStore, start: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Initialize a store from `start`, then merge each archive as a separate commit.

    The raw text is read and parsed once, regardless of the number of archives.
    """
    store.create(start)
    with materialized(incoming, partition_by="archive_name") as staged:
        # Empty partition values are read back as null.
        games = staged.fillna("", ["archive_name"])
        for name in list_archive_names(games):
            store.merge(games.filter(F.col("archive_name") == name))
    return store.read()


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_archives: int | None = None,
) -> DataFrame:
    """Backfill the archives missing from the move table and return the ledger."""
    backfill = Backfill(spark, output_dir or new_scratch_path(spark, "backfill"))
    backfill.run(load_table(spark, data_dir, "pgn_records"), max_archives)
    return backfill.ledger()


def games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected games into the game table, one archive at a time."""
    store = GameStore(spark, output_dir or new_scratch_path(spark, "games"))
    headers = load_table(spark, data_dir, "game_headers")
    return _merge_archives(
        store, headers, _load_deliveries(spark, data_dir).drop("movetext")
    )


def player_totals_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update per-player totals one archive at a time, retracting superseded game versions."""
    totals = PlayerTotals(spark, output_dir or new_scratch_path(spark, "player-totals"))
    headers = load_table(spark, data_dir, "game_headers")
    return _merge_archives(
        totals, headers, _load_deliveries(spark, data_dir).drop("movetext")
    )


def move_table_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new, corrected and newly analysed games to the move table, one archive at a time."""
    store = MoveStore(spark, output_dir or new_scratch_path(spark, "corrected-moves"))
    moves = load_table(spark, data_dir, "move_rows")
    return _merge_archives(store, moves, _load_deliveries(spark, data_dir))


def move_table_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the move table, reconciling input and output row counts."""
    moves = load_table(spark, data_dir, "move_rows")
    return compact_moves(
        moves, output_dir or new_scratch_path(spark, "compacted-moves")
    )
