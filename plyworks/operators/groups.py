"""Group-level operators: deduplication, top-N, hot key detection and shares of a total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.operators.lineage import materialize, observe_metrics

_HASH_BUCKETS = 1 << 16


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by `order_by`, aggregating partially before the shuffle."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first `places` rows per group by `order_by`, with a 1-based `place` column.

    Spark rewrites the row number filter into a window group limit that each task applies before
    the shuffle, so a large group is never shuffled in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)


def count_and_find_hot_keys(
    df: DataFrame, key: Column, max_rows: int
) -> tuple[int, Column]:
    """Return the row count and a predicate matching every key with more than `max_rows` rows.

    Keys are counted in a fixed number of hash buckets, which bounds task memory and the size of
    the predicate. The predicate therefore also matches other keys in a hot bucket. It is never null.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    bucket_size = F.col("count")
    bucket_counts = df.groupBy(bucket.alias("cell")).count()
    hot_buckets_agg = F.collect_list(F.when(bucket_size > max_rows, F.col("cell")))
    total, hot_buckets = bucket_counts.agg(F.sum(bucket_size), hot_buckets_agg).first()
    return total or 0, bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def share_within(amount_col: str, *keys: str) -> Column:
    """Return each row's share of its group's total, or null if the total is 0.

    Intended for aggregated data, where each group holds only a few categories.
    """
    return F.try_divide(amount_col, F.sum(amount_col).over(Window.partitionBy(*keys)))


def with_overall_share(df: DataFrame, amount_col: str) -> DataFrame:
    """Add `share`, each row's fraction of the grand total, without a single-partition window."""
    observed_df, metrics = observe_metrics(df, total=F.sum(amount_col))
    materialized_df = materialize(observed_df)
    return materialized_df.withColumn(
        "share", F.try_divide(amount_col, F.lit(metrics.get["total"] or 0))
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count` and `column_count`."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )
