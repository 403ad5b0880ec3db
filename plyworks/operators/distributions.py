"""Exact percentiles and ranks computed from value counts.

Partial aggregation reduces a group of any size to one row per distinct value before the shuffle.
Only the aggregated rows are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.numbers import floor_div
from plyworks.operators.lineage import as_lookup, materialize


def distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    sums: Mapping[str, Column] | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute per-group summary statistics for a low-cardinality column, such as whole seconds.

    Returns the keys and, over the non-null values, `n`, `mean`, `stddev` (sample standard
    deviation), `min`, `max` and `p<percent>`: the value at ascending rank ceil(n * percent / 100).
    Groups with only nulls are kept, with n = 0. `sums` maps output names to extra expressions to
    sum per group in the same pass. `weight` is a frequency weight and does not apply to `sums`.
    """
    sums = sums or {}
    value = F.col(value_col)
    frequency = F.col("copies")
    value_counts = df.groupBy(*keys, value_col).agg(
        F.sum(F.when(value.isNull(), 0).otherwise(weight)).alias("copies"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )

    group_window = Window.partitionBy(*keys)
    group_size = F.sum(frequency).over(group_window)
    ranked_df = value_counts.withColumns(
        {
            "last_rank": F.sum(frequency).over(group_window.orderBy(value_col)),
            "size": group_size,
            "centre": F.try_divide(
                F.sum(value.cast("double") * frequency).over(group_window), group_size
            ),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("last_rank") * 100 >= F.col("size") * percent, value))

    sum_of_squares = F.sum(frequency * (value - F.col("centre")) ** 2)
    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        F.max("centre").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *(percentile(percent).alias(f"p{percent}") for percent in percentiles),
        *(F.sum(name).alias(name) for name in sums),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, slice_width: float, name: str
) -> DataFrame:
    """Add a column `name` with each row's ascending rank in its group; ties share a rank.

    Unlike `rank()` over a window, this never shuffles a whole group into one task. Values are
    bucketed into slices of `slice_width`, and the rank is 1 plus the number of rows in lower slices
    plus the number of lower-valued rows in the same slice. Keys and values must not be null.
    """

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    values_df = materialize(df.withColumn("ranked_value", value))
    value_counts = (
        values_df.groupBy(*keys, "ranked_value")
        .count()
        .withColumn("slice", floor_div(F.col("ranked_value"), slice_width))
    )
    slice_offsets = (
        value_counts.groupBy(*keys, "slice")
        .agg(F.sum("count").alias("count"))
        .select(
            *keys,
            "slice",
            count_preceding_rows("slice", *keys).alias("in_lower_slices"),
        )
    )
    rank = (
        F.col("in_lower_slices")
        + count_preceding_rows("ranked_value", *keys, "slice")
        + 1
    )
    ranks = value_counts.join(slice_offsets, [*keys, "slice"]).select(
        *keys, "ranked_value", rank.alias(name)
    )
    return values_df.join(as_lookup(ranks), [*keys, "ranked_value"]).select(
        *df.columns, name
    )
