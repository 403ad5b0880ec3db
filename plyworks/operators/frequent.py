"""Frequent items (heavy hitters) using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.lineage import materialize, observe_metrics

_COUNTS = pa.schema({"item": pa.string(), "occurrences": pa.int64()})
_ROWS_PER_MERGE = 500_000


def _merge_counts(count_tables: list[pa.Table], capacity: int) -> pa.Table:
    """Sum counts per item, then decrement them all just enough to keep at most `capacity` items."""
    item_counts = (
        pa.concat_tables(count_tables)
        .group_by("item", use_threads=False)
        .aggregate([("occurrences", "sum")])
    )
    occurrences = item_counts["occurrences_sum"].to_numpy()
    if len(occurrences) > capacity:
        occurrences = (
            occurrences - np.partition(occurrences, -capacity - 1)[-capacity - 1]
        )
    return pa.table([item_counts["item"], occurrences], schema=_COUNTS).filter(
        occurrences > 0
    )


def _summarise(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's Misra-Gries summary, then its exact row count under a null item."""
    pending_tables = [_COUNTS.empty_table()]
    pending_rows = 0
    total_rows = 0
    for batch in batches:
        ones = np.ones(batch.num_rows, dtype=np.int64)
        pending_tables.append(pa.table([batch.column(0), ones], schema=_COUNTS))
        pending_rows += batch.num_rows
        total_rows += batch.num_rows
        if pending_rows >= _ROWS_PER_MERGE:
            pending_tables = [_merge_counts(pending_tables, capacity)]
            pending_rows = 0
    yield from _merge_counts(pending_tables, capacity).to_batches()
    yield pa.record_batch([[None], [total_rows]], schema=_COUNTS)


def frequent_items(
    df: DataFrame, item_col: str, support: float, error: float
) -> DataFrame:
    """Find the values of a string column whose relative frequency is at least `support`.

    Returns `item_col`, `occurrences` and `total`, the exact non-null count. `occurrences` is
    underestimated by at most `error * total`, so values up to that far below the support threshold
    may also be returned. Each task shuffles at most `1 / error` values, regardless of cardinality.
    """
    capacity = math.ceil(1 / error)
    summaries = (
        df.select(item_col)
        .filter(F.col(item_col).isNotNull())
        .mapInArrow(
            lambda batches: _summarise(batches, capacity),
            "item string, occurrences long",
        )
    )
    merged_df = summaries.groupBy("item").agg(F.sum("occurrences").alias("occurrences"))

    is_total = F.col("item").isNull()
    observed_df, metrics = observe_metrics(
        merged_df, total=F.sum(F.when(is_total, F.col("occurrences")))
    )
    materialized_df = materialize(observed_df)
    total = metrics.get["total"] or 0
    return materialized_df.filter(
        ~is_total & (F.col("occurrences") >= (support - error) * total)
    ).select(
        F.col("item").alias(item_col),
        "occurrences",
        F.lit(total).cast("long").alias("total"),
    )
