"""Deduplication and compaction of the move table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyworks.functions.presence import is_non_empty
from plyworks.operators.groups import count_and_find_hot_keys
from plyworks.operators.lineage import as_lookup, observe_metrics
from plyworks.session import falling_back_on
from plyworks.sources import schemas
from plyworks.sources.commits import CommitLog

_MIN_ROWS_PER_FILE = 100_000
_MAX_ROWS_PER_FILE = 10_000_000
_ROWS_PER_SORT = 500_000

# Without concurrent writers, each task would sort its rows by partition column before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Grouping normalizes -0.0 to 0.0, so the original values of these columns are kept separately.
_FLOAT_COLUMNS = ("eval", "eval_gain")


class RowCountError(RuntimeError):
    """Raised when a rewritten table's row counts do not reconcile with the source table."""


def _open_commit_log(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, output_dir, f"{schemas.MOVES}, speed_group string")


def read_compacted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version of the compacted table that passed validation."""
    return _open_commit_log(spark, output_dir).read_latest()


def _game_chunk_key() -> Column:
    """Hash a game and its 256-move chunk. `game_id` alone is not enough, as it is often empty."""
    game_cols = ("game_id", "white", "black", "white_elo", "black_elo")
    return F.xxhash64(*game_cols, F.shiftright("move_number", 8))


def _repartition_for_sort(rows: DataFrame) -> DataFrame:
    """Repartition by the chunk key `stretch`, co-locating duplicates for an in-memory sort.

    Duplicates in hot keys are pre-aggregated to avoid skew; `count` is the number of input rows
    that each output row represents.
    """
    row_count, is_hot = count_and_find_hot_keys(rows, _game_chunk_key(), _ROWS_PER_SORT)
    keys = [
        F.col(c).alias(f"{c}_key") if c in _FLOAT_COLUMNS else c for c in rows.columns
    ]
    original_floats = (F.first(name).alias(name) for name in _FLOAT_COLUMNS)
    hot_df = (
        rows.filter(is_hot)
        .groupBy(*keys)
        .agg(F.count("*").alias("count"), *original_floats)
    )
    regular_df = rows.filter(~is_hot).withColumn("count", F.lit(1))
    counted = regular_df.union(hot_df.select(*regular_df.columns))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(row_count / _ROWS_PER_SORT), parallelism)
    return counted.withColumn("stretch", _game_chunk_key()).repartition(
        num_partitions, "stretch"
    )


def _deduplicate_moves(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence `count`, clustered by game in move order."""
    partitioned = _repartition_for_sort(rows)
    sort_cols = ("stretch", "move_number")
    window = Window.partitionBy(*sort_cols, *rows.drop(*sort_cols).columns).orderBy(
        "count"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = {
        "count": F.sum("count").over(full_window),
        "copy": F.row_number().over(window),
    }
    return (
        partitioned.withColumns(exprs)
        .filter(F.col("copy") == 1)
        .select(*rows.columns, "count")
    )


def _in_files(rows: DataFrame, group_sizes: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition each speed group in proportion to its size, keeping each game's rows together.

    Co-locating a game's rows lets Parquet compress its repeated fields, which roughly halves the
    table size. The rows are already contiguous, so no sort is needed within a file.
    """
    num_files = F.ceil(F.col("rows_in") / rows_per_file)
    # Single-file groups share tasks; larger groups get consecutive tasks, one per file.
    task_share = F.when(num_files > 1, num_files).otherwise(
        F.col("rows_in") / rows_per_file
    )
    num_tasks = group_sizes.agg(F.ceil(F.sum(task_share))).first()[0] or 1
    task_id = F.pmod(
        F.hash("speed_group") + F.pmod(_game_chunk_key(), num_files), F.lit(num_tasks)
    )
    return rows.join(group_sizes, "speed_group").repartitionById(
        num_tasks, task_id.cast("int")
    )


def compact_moves(
    moves: DataFrame, output_dir: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write deduplicated moves partitioned by `speed_group`; return input and output row counts.

    The new version is committed only if its row count matches the number of rows written and their
    occurrence counts sum to the input row count. Files hold ten million rows by default, or fewer
    if that would leave cores idle.
    """
    spark = moves.sparkSession
    grouped = moves.select(*schemas.column_names(schemas.MOVES)).withColumn(
        "speed_group", F.when(is_non_empty("speed"), F.col("speed")).otherwise("Other")
    )
    group_sizes = grouped.groupBy("speed_group").agg(F.count("*").alias("rows_in"))
    group_sizes, input_metrics = observe_metrics(group_sizes, rows=F.sum("rows_in"))
    group_sizes = as_lookup(group_sizes)
    rows_in = input_metrics.get["rows"] or 0
    if rows_per_file is None:
        rows_per_core = rows_in // spark.sparkContext.defaultParallelism
        rows_per_file = min(
            max(rows_per_core // 2, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
        )

    deduped = _in_files(_deduplicate_moves(grouped), group_sizes, rows_per_file)
    deduped, write_metrics = observe_metrics(
        deduped, kept=F.count("*"), read=F.sum("count")
    )

    def validate_counts(written: DataFrame) -> None:
        expected = (rows_in, write_metrics.get["kept"])
        found = (write_metrics.get["read"] or 0, written.count())
        if found != expected:
            raise RowCountError(
                f"Expected {expected} rows in and out, but found {found}."
            )

    log = _open_commit_log(spark, output_dir)
    with falling_back_on(spark, _CONCURRENT_WRITERS_CONF):
        log.write(
            deduped,
            log.next_number(),
            partition_by=["speed_group"],
            check=validate_counts,
        )

    game_id = F.when(is_non_empty("game_id"), F.col("game_id"))
    output_counts = (
        log.read_latest()
        .groupBy("speed_group")
        .agg(F.count("*").alias("rows_out"), F.count_distinct(game_id).alias("games"))
    )
    return group_sizes.join(output_counts, "speed_group")
