"""Parquet tables with atomic, numbered commits, so a failed job never exposes a partial write.

Each commit is a `commit_no=N` directory that readers ignore until it is marked complete.
Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.groups import latest_per_key
from plyworks.sources import folders
from plyworks.sources.schemas import column_names
from plyworks.sources.tables import literal_table

_COMMIT_PREFIX = "commit_no="


class CommitLog:
    """A log of numbered commits, readable as an append-only table or as successive snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)

    def folder(self, commit_no: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/{_COMMIT_PREFIX}{commit_no}"

    def has(self, commit_no: int) -> bool:
        """Return whether a commit is marked complete."""
        return folders.is_complete(self.spark, self.folder(commit_no))

    def next_number(self) -> int:
        """Return the latest complete commit number plus one, or 0 for a new table."""
        names = folders.list_names(self.spark, self.path)
        commit_nos = [
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        ]
        return next((n + 1 for n in sorted(commit_nos, reverse=True) if self.has(n)), 0)

    def write(
        self,
        df: DataFrame,
        commit_no: int,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write a commit, overwriting any output left by a failed attempt with the same number.

        `check` validates the written rows and can abort the commit by raising an exception.
        """
        writer = df.select(*self.columns).write.mode("overwrite")
        writer.parquet(self.folder(commit_no), partitionBy=list(partition_by) or None)
        if check:
            check(self.read(commit_no))
        folders.mark_complete(self.spark, self.folder(commit_no))

    def read(self, commit_no: int) -> DataFrame:
        """Read one commit. Returns an empty DataFrame for -1, the state before the first commit."""
        if commit_no < 0:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(commit_no))

    def read_latest(self) -> DataFrame:
        """Read the latest complete commit."""
        return self.read(self.next_number() - 1)

    def read_several(self, commit_nos: Sequence[int]) -> DataFrame:
        """Read the given commits, including the `commit_no` partition column."""
        schema = f"{self.schema}, commit_no long"
        if not commit_nos:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, commit_nos))

    def read_all(self) -> DataFrame:
        """Read all complete commits."""
        return self.read_several(range(self.next_number())).drop("commit_no")


class KeyedTable:
    """A merge-on-read table with a unique, non-null key that supports upserts.

    A commit stores only changed rows, so write cost scales with the change, not the table size. To
    limit read amplification, every 16th commit compacts the previous 15, every 256th the previous
    255, and so on. The first commit, usually a bulk load, is never rewritten.
    """

    COMMITS_PER_MERGE = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.log = CommitLog(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Upsert `df` by key, using the next commit number by default.

        Explicit commit numbers, such as streaming batch IDs, must be consecutive and start at 0.
        """
        commit_no = self.log.next_number() if commit_no is None else commit_no
        commits_to_compact = sorted(
            set(self._commits(commit_no - 1)) - set(self._commits(commit_no))
        )
        if commits_to_compact:
            updates = df.select(*self.log.columns, F.lit(commit_no).alias("commit_no"))
            df = self._newest(
                self.log.read_several(commits_to_compact).unionByName(updates)
            )
        self.log.write(df, commit_no)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a commit, defaulting to the latest complete one."""
        commits = self._commits(as_of)
        base = self.log.read_several(commits[:1]).drop("commit_no")
        if len(commits) <= 1:
            return base
        updates = self._newest(self.log.read_several(commits[1:]))
        return updates.unionByName(base.join(updates, self.keys, "left_anti"))

    def lookup(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each given key. Broadcast `keys_df` to avoid a full shuffle."""
        versions = self.log.read_several(self._commits(as_of))
        return self._newest(versions.join(keys_df, self.keys, "left_semi"))

    def obsolete_folders(self) -> list[str]:
        """List commit directories that new readers do not need and a retention policy can expire."""
        # A batch replayed after a failure reads the snapshot preceding the latest commit.
        previous_commit_no = self.log.next_number() - 2
        obsolete = sorted(
            set(range(previous_commit_no)) - set(self._commits(previous_commit_no))
        )
        return [
            self.log.folder(commit_no)
            for commit_no in obsolete
            if self.log.has(commit_no)
        ]

    def _commits(self, as_of: int | None) -> list[int]:
        """Return the commit numbers that make up the snapshot at `as_of`, oldest first."""
        commit_no = self.log.next_number() - 1 if as_of is None else as_of
        commits, compaction_span = [], 1
        while commit_no >= 0:
            commits.insert(0, commit_no)
            while (
                commit_no > 0
                and commit_no % (compaction_span * self.COMMITS_PER_MERGE) == 0
            ):
                compaction_span *= self.COMMITS_PER_MERGE
            commit_no -= compaction_span
        return commits

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, ["commit_no"]).select(
            *self.log.columns
        )
