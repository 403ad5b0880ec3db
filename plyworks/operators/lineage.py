"""Materialize intermediate results to shared storage so that they survive executor loss."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from plyworks.session import falling_back_on
from plyworks.sources.folders import ScratchFolder

BROADCAST_SETTING = "spark.plyworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8
_HASH_ENTRY_BYTES = 32

# Shuffle files are not needed after the write, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _store(
    rows: DataFrame, scratch: ScratchFolder, partition_by: str | None = None
) -> DataFrame:
    with falling_back_on(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(scratch.path, mode="append", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch.path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back, for repeated or per-partition reads."""
    return _store(rows, ScratchFolder(rows.sparkSession), partition_by)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so long-running jobs do not leak them."""
    with ScratchFolder(rows.sparkSession) as scratch:
        yield _store(rows, scratch, partition_by)


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates that are collected by the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.observe(observation, *metric_exprs), observation


def coalesce_for_row_count(
    rows: DataFrame, row_count: int, rows_per_task: int = 250_000
) -> DataFrame:
    """Coalesce to the partitions needed for `row_count` rows, limiting tasks and output files."""
    return rows.coalesce(max(math.ceil(row_count / rows_per_task), 1))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[f.name], f.dataType) for f in data_type), word_size
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total = F.aggregate(
            value, word_size, lambda acc, x: acc + _value_bytes(x, element_type)
        )
        return F.coalesce(total, word_size)
    return word_size


def table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating the memory `rows` use as the build side of a hash join."""
    row_bytes = sum(
        _value_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    return F.coalesce(F.sum(row_bytes + _HASH_ENTRY_BYTES), F.lit(0))


def join_hint(rows: DataFrame, size_bytes: int) -> str:
    """Return "broadcast" if `size_bytes` is within the broadcast threshold, otherwise "merge"."""
    threshold = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return "broadcast" if size_bytes <= threshold else "merge"


def as_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for joining to a large, possibly skewed, table.

    The table is materialized and its size measured. A small table is broadcast, which avoids
    shuffling the other side. For a large one, materializing lets adaptive query execution split
    skewed partitions, which it cannot do when an aggregate sits between the join and its shuffle.
    """
    observed_df, metrics = observe_metrics(rows, bytes=table_bytes(rows))
    materialized_df = materialize(observed_df)
    return materialized_df.hint(join_hint(materialized_df, metrics.get["bytes"]))


class StageStore:
    """Holds the latest materialized result in a chain of stages, deleting the previous one.

    Results belong to the `scratch_scope` in which the store was created, not to any nested scope.
    """

    def __init__(self):
        self._context = copy_context()
        self._scratch: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize and return `rows`, invalidating DataFrames built on the previous result."""
        previous_scratch, self._scratch = self._scratch, self._context.run(
            ScratchFolder, rows.sparkSession
        )
        materialized_df = _store(rows, self._scratch)
        if previous_scratch:
            previous_scratch.remove()
        return materialized_df


class LoopState:
    """The state table of an iterative job, replaced on each iteration.

    Each version is materialized to truncate lineage, so query plans do not grow and losing an
    executor only reruns its own tasks. The previous version is then deleted.
    """

    def __init__(self, initial: DataFrame):
        observed_df, metrics = observe_metrics(
            initial, bytes=table_bytes(initial), rows=F.count("*")
        )
        self._store = StageStore()
        self.rows = self._store.advance(observed_df)
        self.row_count: int = metrics.get["rows"]
        self._hint = join_hint(initial, metrics.get["bytes"])

    @property
    def is_broadcast(self) -> bool:
        """Whether the initial state was small enough to broadcast."""
        return self._hint == "broadcast"

    def lookup(self, *columns: Column | str) -> DataFrame:
        """Select state columns with a join hint. The state must not grow between iterations."""
        return self.rows.select(*columns).hint(self._hint)

    def replace(self, rows: DataFrame) -> None:
        """Materialize the next version, invalidating DataFrames built on the current one."""
        self.rows = self._store.advance(rows)
