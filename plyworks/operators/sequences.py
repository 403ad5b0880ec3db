"""Skew-resistant lag operations that avoid sorting all of a key's rows in one task.

Rows are split into ordered blocks. Window functions run within each block, and only the last row
of a block is propagated to the next one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plyworks.functions.presence import unique_value_or_null, all_not_null
from plyworks.operators.groups import count_and_find_hot_keys

BLOCK = "block"

_ADJACENT_BLOCK_BITS = 8


def with_balanced_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` into similarly sized blocks and add a `block` id column.

    A hot key spans as many blocks as its size requires, while most keys fit in one. The range
    boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the key's preceding row (null for the first).

    Requires a `block` column that is non-decreasing in `order_by` order. Only the first and last
    row of each block are windowed across blocks. `condition` filters the result; passing it here
    keeps non-matching rows out of the second shuffle.
    """
    payload = F.struct(*value_cols)
    is_edge = F.col("is_edge")
    condition = F.lit(True) if condition is None else condition
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    edge_window = Window.partitionBy(*keys, F.when(~is_edge, F.col(BLOCK))).orderBy(
        *order_by
    )
    at_edge = (
        F.lag(BLOCK).over(block_window).isNull()
        | F.lead(BLOCK).over(block_window).isNull()
    )
    return (
        df.withColumns(
            {"previous": F.lag(payload).over(block_window), "is_edge": at_edge}
        )
        .filter(is_edge | condition)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(payload).over(edge_window))
        )
        .filter(condition)
        .drop("is_edge")
    )


def distinct_with_previous(
    df: DataFrame, keys: Sequence[str], position_col: str, block_bits: int = 9
) -> DataFrame:
    """Deduplicate numbered rows and add `previous`, like `with_previous`.

    Rows with the same key and position must be exact duplicates. Rows with a null key are dropped,
    and `previous` holds all non-key columns. A block spans 2 ** `block_bits` positions, few enough
    to collect into a set, so deduplication and ordering need only one scan and one shuffle.
    """
    row = F.struct(position_col, *df.drop(*keys, position_col).columns)
    block = F.shiftright(position_col, block_bits).alias(BLOCK)
    # Spark would infer this filter on only one side of the join, preventing exchange reuse.
    valid_df = df.filter(all_not_null(*keys))
    blocks = valid_df.groupBy(*keys, block).agg(
        F.sort_array(F.collect_set(row)).alias("rows")
    )

    prev_end = F.lag(F.element_at("rows", -1)).over(
        Window.partitionBy(*keys).orderBy(BLOCK)
    )
    boundaries = blocks.select(*keys, BLOCK, prev_end.alias("end")).filter(
        all_not_null("end")
    )
    previous = F.coalesce(F.get("rows", F.col("index") - 1), "end")
    return (
        blocks.join(boundaries, [*keys, BLOCK], "left")
        .select("*", F.posexplode_outer("rows").alias("index", "row"))
        .select(*keys, "row.*", previous.alias("previous"))
    )


def adjacent_values(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    value_col: str,
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Pair the value at each position (`after`) with the value at position - 1 (`before`).

    Duplicates count once, and a position with conflicting values is treated as missing. Each row
    is emitted for its own position and the next, so a single aggregation suffices, with no sort.

    This creates about as many groups as rows, so the input is counted eagerly and repartitioned by
    position block before grouping. Each task gets about `rows_per_task` rows at any table size.
    """
    pos = F.col(pos_col).cast("long")
    step = F.col("step")
    df = df.select(*keys, pos.alias(pos_col), value_col)
    block, next_block = (F.shiftright(pos + n, _ADJACENT_BLOCK_BITS) for n in (0, 1))
    count, is_hot_key = count_and_find_hot_keys(
        df, F.struct(*keys, block), rows_per_task
    )
    # Min and max are enough to detect conflicting values, so pre-aggregate hot blocks to those.
    min_max = F.explode(F.array(F.min(value_col), F.max(value_col)))
    df = df.filter(~is_hot_key).union(
        df.filter(is_hot_key).groupBy(*keys, pos_col).agg(min_max)
    )

    tasks = max(
        math.ceil(count / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = F.when(block != next_block, F.array(block, next_block)).otherwise(
        F.array(block)
    )
    before, after = (
        unique_value_or_null(F.when(step == n, F.col(value_col))) for n in (1, 0)
    )
    return (
        df.withColumn(BLOCK, F.explode_outer(blocks))
        .repartition(tasks, *keys, BLOCK)
        .withColumn("step", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(*keys, BLOCK, (pos + step).alias(pos_col))
        .agg(before.alias("before"), after.alias("after"))
        .filter(all_not_null("before", "after"))
        .drop(BLOCK)
    )


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in a window from 1. A row starts a new run unless `continues_run` is true."""
    start_flag = F.when(continues_run, 0).otherwise(1)
    return F.sum(start_flag).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
