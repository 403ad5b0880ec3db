"""Incremental move table updates, where a batch can replace or delete all moves of a game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.moves.derive import move_table
from plyworks.operators.groups import latest_per_key
from plyworks.operators.lineage import as_lookup, materialized
from plyworks.plans.merges import VERSION_SCHEMA
from plyworks.sources import schemas
from plyworks.sources.commits import CommitLog

_MOVE_COLUMNS = schemas.column_names(schemas.MOVES)
_VERSION_ORDER = schemas.column_names(VERSION_SCHEMA)


class MoveStore:
    """Merge-on-read move table, stored as a base snapshot plus one commit per batch.

    Each commit holds the batch's moves and one version marker per game, since a version may have
    no moves. Merges therefore never read existing data, and readers get all of a game's moves from
    a single complete commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(
            spark, path, f"{schemas.MOVES}, {VERSION_SCHEMA}, is_marker boolean"
        )

    def create(self, moves: DataFrame) -> None:
        """Initialize the store from an existing move table. No-op if already initialized."""
        if self._log.next_number() == 0:
            self._commit(moves, self._log.read(-1))

    def merge(self, games: DataFrame) -> None:
        """Commit a batch of `delivered_games`. Merges are idempotent and order-independent."""
        self.create(self._log.read(-1))
        with materialized(latest_per_key(games, ["game_id"], _VERSION_ORDER)) as latest:
            self._commit(move_table(latest), latest)

    def read(self) -> DataFrame:
        """Return the current moves, with `origin` set to stored, replaced or inserted."""
        commits = range(self._log.next_number())
        base = self._log.read_several(commits[:1]).select(_MOVE_COLUMNS)
        changes = self._log.read_several(commits[1:])
        markers = changes.filter("is_marker").select(
            "game_id", *_VERSION_ORDER, "commit_no"
        )
        latest_commits = latest_per_key(
            markers, ["game_id"], [*_VERSION_ORDER, "commit_no"]
        )
        latest_commits = as_lookup(latest_commits.select("game_id", "commit_no"))

        replaced = (
            base.join(latest_commits, "game_id", "left_semi")
            .select("game_id")
            .distinct()
        )
        upserted = (
            changes.filter("NOT is_marker")
            .join(latest_commits, ["game_id", "commit_no"])
            .join(replaced.withColumn("origin", F.lit("replaced")), "game_id", "left")
            .select(
                *_MOVE_COLUMNS, F.coalesce("origin", F.lit("inserted")).alias("origin")
            )
        )
        unchanged = base.join(latest_commits, "game_id", "left_anti")
        return upserted.unionByName(unchanged.withColumn("origin", F.lit("stored")))

    def _commit(self, moves: DataFrame, games: DataFrame) -> None:
        moves = moves.select(*_MOVE_COLUMNS, F.lit(False).alias("is_marker"))
        markers = games.select(
            "game_id", *_VERSION_ORDER, F.lit(True).alias("is_marker")
        )
        commit_df = moves.unionByName(markers, allowMissingColumns=True)
        self._log.write(commit_df, self._log.next_number())
