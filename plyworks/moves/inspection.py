"""Data quality checks and profiling for a stored move table."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plyworks.functions.chess import COLORS
from plyworks.functions.numbers import clip, finite_or_null, is_finite
from plyworks.functions.presence import all_not_null
from plyworks.operators.lineage import as_lookup
from plyworks.sources.tables import literal_table

NUMERIC_COLUMNS = (
    "clock_s",
    "eval",
    "eval_gain",
    "move_number",
    "thinking_s",
    "white_elo",
)

_SIDE_KEYS = ["game_id", "color"]


def _net_time() -> Column:
    return F.sum(F.col("thinking_s").cast("long") - F.col("increment_s")).alias("net_s")


def _clock_residual(order_col: str) -> Column:
    """Over the summed parts of a side: its thinking time beyond what left its clock."""
    return F.sum("net_s") - F.max("base_s") + F.max_by("clock_s", order_col)


def _find_invalid_sides(moves: DataFrame) -> DataFrame:
    """Return the `side_hash` of each side with a duplicate move number or nonzero clock residual.

    Move numbers are tracked in 64-bit bitmasks, so a valid side shuffles only about one row.
    """
    partial_aggs = moves.groupBy(
        *_SIDE_KEYS, F.shiftright("move_number", 6).alias("stretch")
    ).agg(
        F.expr("count(*) > bit_count(bit_or(shiftleft(1L, move_number & 63)))").alias(
            "repeats"
        ),
        _net_time(),
        F.max("base_s").alias("base_s"),
        F.max_by("clock_s", "move_number").alias("clock_s"),
    )
    is_invalid = F.bool_or("repeats") | (_clock_residual("stretch") != 0)
    invalid_df = (
        partial_aggs.groupBy(*_SIDE_KEYS)
        .agg(is_invalid.alias("faulty"))
        .filter("faulty")
    )
    return invalid_df.select(F.xxhash64(*_SIDE_KEYS).alias("side_hash"))


def audit(moves: DataFrame) -> DataFrame:
    """Find game sides whose rows are duplicated, conflict or do not reconcile with the clock.

    `copies` counts extra identical rows and `clashes` counts conflicting rows for a move number.
    `residual_s` is the net thinking time minus the clock decrease. It is 0 in a valid table,
    because thinking times form a telescoping sum. A cheap first pass finds the invalid sides, so
    only their full rows are shuffled for comparison.
    """
    is_complete = all_not_null(
        "game_id", "move_number", "base_s", "increment_s", "thinking_s", "clock_s"
    )
    eligible_moves = moves.filter(is_complete & F.col("color").isin(*COLORS))
    # Join on the hash: with the side keys as join keys, the aggregation would reuse the join's
    # partitioning, and adaptive query execution (AQE) could not split a skewed partition.
    join_condition = F.xxhash64(*_SIDE_KEYS) == F.col("side_hash")
    move_stats = (
        eligible_moves.join(
            as_lookup(_find_invalid_sides(eligible_moves)), join_condition, "left_semi"
        )
        .groupBy(*moves.columns)
        .count()
        .groupBy(*_SIDE_KEYS, "move_number")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("variants"),
            _net_time(),
            F.max("base_s").alias("base_s"),
            F.min("clock_s").alias("clock_s"),
        )
    )
    side_stats = move_stats.groupBy(*_SIDE_KEYS).agg(
        F.sum("variants").alias("moves"),
        (F.sum("rows") - F.sum("variants")).alias("copies"),
        (F.sum("variants") - F.count("*")).alias("clashes"),
        _clock_residual("move_number").alias("residual_s"),
    )
    return side_stats.filter("copies != 0 OR clashes != 0 OR residual_s != 0")


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's missing, blank and exact distinct counts and, if numeric, its range.

    Values are unpivoted and counted per column, so each column is read once and only its distinct
    values are shuffled. NaN and infinite floats count as missing.
    """
    cols_by_type = {"text": {}, "number": {}}
    for column_no, field in enumerate(df.schema):
        if isinstance(field.dataType, NumericType):
            cols_by_type["number"][column_no] = finite_or_null(
                F.col(field.name).cast("double")
            )
        else:
            cols_by_type["text"][column_no] = F.col(field.name).cast("string")

    value_counts = literal_table(
        df.sparkSession, [], "column_no int, text string, number double"
    )
    for value_type, cols in cols_by_type.items():
        if cols:
            stack_args = (
                arg for index, col in cols.items() for arg in (F.lit(index), col)
            )
            stacked = df.select(
                F.stack(F.lit(len(cols)), *stack_args).alias("column_no", value_type)
            )
            counts = stacked.groupBy("column_no", value_type).count()
            value_counts = value_counts.unionByName(counts, allowMissingColumns=True)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_missing = F.col("text").isNull() & F.col("number").isNull()
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_missing).alias("missing"),
        count_rows_where(F.col("text") == "").alias("blank"),
        F.count_if(~is_missing).alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    names_df = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "column_no", "column_name"
    )
    profile_df = names_df.join(column_stats, "column_no", "left").drop("column_no")
    return profile_df.fillna(0, ["row_count", "missing", "blank", "distinct_values"])


def correlations(
    moves: DataFrame, measures: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations per base time; null if either measure is constant."""
    valid_moves = moves.filter(all_not_null("base_s"))
    for measure in measures:
        valid_moves = valid_moves.filter(is_finite(F.col(measure)))

    def correlate(a: str, b: str) -> Column:
        # Rounding error can give a constant column a nonzero stddev, so compare its min and max.
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        stddev_product = F.when(both_vary, F.stddev_pop(a) * F.stddev_pop(b))
        correlation = F.try_divide(F.covar_pop(a, b), stddev_product)
        return F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.count("*").alias("moves"),
            clip(correlation, -1.0, 1.0).alias("correlation"),
        )

    pairs = F.array(*(correlate(a, b) for a, b in combinations(measures, 2)))
    return (
        valid_moves.groupBy("base_s")
        .agg(pairs.alias("pairs"))
        .select("base_s", F.inline("pairs"))
    )
