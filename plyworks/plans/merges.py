"""Incremental upserts of new and corrected games into the game table and its aggregates.

The most recently received version of a game is the current one, so merges are idempotent and
batches can be applied in any order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.archive.games import parse_games
from plyworks.functions.chess import has_won
from plyworks.operators.groups import latest_per_key
from plyworks.operators.lineage import as_lookup, materialized
from plyworks.operators.versions import newer_versions, signed_changes
from plyworks.players.levels import with_buckets
from plyworks.players.sides import named_sides
from plyworks.sources import schemas
from plyworks.sources.commits import KeyedTable
from plyworks.sources.folders import scratch_scope

# Columns that order the versions of a game. Both are null for games from the initial load, so
# those sort as the oldest version.
VERSION_SCHEMA = "received_at timestamp, record_id long"
_VERSION_ORDER = schemas.column_names(VERSION_SCHEMA)


def delivered_games(records: DataFrame) -> DataFrame:
    """Parse records into games, keeping those with a non-empty `game_id` to use as merge key."""
    return parse_games(records).filter(F.col("game_id") != "")


def _with_initial_version(headers: DataFrame) -> DataFrame:
    null = F.lit(None)
    return headers.withColumns(
        {"received_at": null.cast("timestamp"), "record_id": null.cast("long")}
    )


class GameStore:
    """Game table that holds the current row for each game, along with its origin."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.GAME_HEADERS}, origin string, {VERSION_SCHEMA}"
        self._table = KeyedTable(spark, path, schema, ["game_id"])

    def create(self, headers: DataFrame) -> None:
        """Initialize the table from previously loaded headers. No-op if already initialized."""
        if self._table.log.next_number() == 0:
            games = _with_initial_version(headers.distinct())
            self._table.upsert(games.withColumn("origin", F.lit("stored")))

    def merge(self, games: DataFrame) -> None:
        """Upsert `delivered_games` in one atomic commit, replacing corrected rows in full."""
        incoming = games.withColumn("origin", F.lit("inserted")).select(
            self._table.log.columns
        )
        origin = F.when(F.col("replaced.origin") != "inserted", "updated").otherwise(
            "inserted"
        )
        with newer_versions(
            incoming, self._table.lookup, "game_id", _VERSION_ORDER
        ) as updates:
            self._table.upsert(updates.withColumn("origin", origin))

    def read(self) -> DataFrame:
        """Return games as of the last completed merge; `origin` is stored, updated or inserted."""
        return self._table.read().drop(*_VERSION_ORDER)


class RunningTotals:
    """Incrementally maintained sums over the current version of every game.

    `game_schema` lists the game fields to persist so that a version can be retracted when it is
    corrected. `totals_schema` is a key, a count and then any other sums; a key whose count drops
    to 0 is omitted. `totals_fn` computes rows in that schema from games with a `sign` of 1 or -1.
    A merge writes only the games and totals that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        game_schema: str,
        totals_schema: str,
        totals_fn: Callable[[DataFrame], DataFrame],
    ):
        state_schema = f"game_id string, {VERSION_SCHEMA}, {game_schema}"
        key, *self._sums = schemas.column_names(totals_schema)
        self._games = KeyedTable(spark, f"{path}/games", state_schema, ["game_id"])
        self._totals_of = totals_fn
        self._totals = KeyedTable(spark, f"{path}/totals", totals_schema, [key])

    def is_started(self) -> bool:
        """Return whether any games have been merged."""
        return self._totals.log.next_number() > 0

    def merge(self, games: DataFrame) -> None:
        """Add new and updated games to the totals, and retract the versions they replace.

        The totals are committed last. If a merge is interrupted after writing only the games, the
        next merge overwrites them.
        """
        commit_no = self._totals.log.next_number()
        games = games.select(self._games.log.columns)
        if commit_no == 0:
            self._games.upsert(
                latest_per_key(games, ["game_id"], _VERSION_ORDER), commit_no
            )
            signed_games = self._games.read(commit_no).withColumn("sign", F.lit(1))
            self._totals.upsert(self._summed(self._totals_of(signed_games)), commit_no)
            return

        lookup_fn = partial(self._games.lookup, as_of=commit_no - 1)
        with (
            newer_versions(games, lookup_fn, "game_id", _VERSION_ORDER) as newer_games,
            materialized(newer_games) as updates,
            scratch_scope(),
        ):
            self._games.upsert(updates, commit_no)
            deltas = as_lookup(self._summed(self._totals_of(signed_changes(updates))))
            previous_totals = self._totals.lookup(deltas, as_of=commit_no - 1)
            self._totals.upsert(
                self._summed(previous_totals.unionByName(deltas)), commit_no
            )

    def read(self) -> DataFrame:
        """Return the totals as of the last completed merge."""
        return self._totals.read().filter(F.col(self._sums[0]) > 0)

    def _summed(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(self._totals.keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in self._sums))


class PlayerTotals:
    """Per-player games, wins, total rating change and mean rating bucket over all current games."""

    _GAME = """
        white string, black string, result string, white_bucket int, black_bucket int,
        white_rating_diff int, black_rating_diff int
    """
    _TOTALS = (
        "player string, games long, wins long, total_rating_diff long, bucket_sum long"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._totals = RunningTotals(
            spark, path, self._GAME, self._TOTALS, self._of_games
        )

    @staticmethod
    def _of_games(games: DataFrame) -> DataFrame:
        sign = F.col("sign").cast("long")
        return named_sides(games).select(
            "player",
            sign.alias("games"),
            (sign * has_won(F.col("result"), F.col("color")).cast("int")).alias("wins"),
            (sign * F.col("rating_diff")).alias("total_rating_diff"),
            (sign * F.col("elo_bucket")).alias("bucket_sum"),
        )

    def create(self, headers: DataFrame) -> None:
        """Initialize the totals from previously loaded headers. No-op if already initialized."""
        if not self._totals.is_started():
            games = with_buckets(headers.filter(F.col("game_id") != ""))
            self._totals.merge(_with_initial_version(games))

    def merge(self, games: DataFrame) -> None:
        """Update the totals with a batch of `delivered_games`."""
        self._totals.merge(games)

    def read(self) -> DataFrame:
        """Return the totals as of the last completed merge."""
        mean_bucket = F.floor(F.col("bucket_sum") / F.col("games"))
        return (
            self._totals.read()
            .withColumn("mean_bucket", mean_bucket)
            .drop("bucket_sum")
        )
