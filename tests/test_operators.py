"""Tests that compare the generic operators with brute-force reference results."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plyworks.operators.components import connected_components
from plyworks.operators.distributions import distribution, with_rank
from plyworks.operators.frequent import frequent_items
from plyworks.operators.lineage import materialize
from plyworks.operators.neighbours import nearest_neighbours
from plyworks.operators.sequences import (
    adjacent_values,
    distinct_with_previous,
    with_balanced_blocks,
    with_previous,
)
from plyworks.operators.versions import newer_versions, signed_changes
from tests.support.compare import collect_sorted_rows
from tests.support.costs import recorded_stages


def test_distribution_matches_sort_based_reference(spark):
    rng = Random(1)
    rows = [(rng.choice("aaab"), rng.randrange(-5, 30)) for _ in range(1000)]
    df = spark.createDataFrame(
        [*rows, ("b", None), ("c", None), (None, 7)], "k string, v int"
    )
    stats_by_key = {
        row.k: row[1:] for row in distribution(df, ["k"], "v", [10, 50]).collect()
    }

    assert stats_by_key.pop("c") == (0, *[None] * 6)
    assert stats_by_key.pop(None) == (1, 7.0, None, 7, 7, 7, 7)
    for key, stats in stats_by_key.items():
        values = sorted(value for k, value in rows if k == key)
        percentiles = (
            values[math.ceil(len(values) * percent / 100) - 1] for percent in (10, 50)
        )
        moments = (len(values), np.mean(values), np.std(values, ddof=1))
        assert stats == pytest.approx((*moments, values[0], values[-1], *percentiles))


@pytest.mark.parametrize("slice_width", [0.5, 7, 1000])
def test_with_rank_matches_window_rank(spark, slice_width):
    df = spark.range(500).select(
        "id", (F.col("id") % 2).alias("k"), F.hash("id").alias("h")
    )
    df = df.withColumn("v", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("h") % 40))
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy("k").orderBy("v"))
    )
    assert collect_sorted_rows(
        with_rank(df, ["k"], F.col("v"), slice_width, "place")
    ) == collect_sorted_rows(expected_df)


def test_with_previous_matches_lag_when_skewed_key_is_split_into_blocks(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_key = F.when(F.col("id") % 10 < 7, 50).otherwise(F.col("id") % 100)
    df = spark.range(4000).select(skewed_key.alias("k"), "id")
    blocks_df = materialize(with_balanced_blocks(df, ["k", "id"]))
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] < 4000 / 4

    actual_df = with_previous(blocks_df, ["k"], ["id"], ["id"]).select(
        "k", "id", "previous.id"
    )
    expected_df = df.withColumn(
        "before", F.lag("id").over(Window.partitionBy("k").orderBy("id"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    after_gap_df = with_previous(
        blocks_df, ["k"], ["id"], ["id"], F.expr("id - previous.id > 1")
    )
    expected_after_gap_df = expected_df.filter("id - before > 1")
    assert collect_sorted_rows(
        after_gap_df.select("k", "id", "previous.id")
    ) == collect_sorted_rows(expected_after_gap_df)


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_distinct_with_previous_matches_lag_with_gaps_and_duplicates(spark, block_bits):
    rng = Random(1)
    rows = [(rng.choice("aab"), rng.randrange(-20, 20) ** 3) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, p int")
    actual_df = distinct_with_previous(df, ["k"], "p", block_bits).select(
        "k", "p", "previous.p"
    )
    lag_column = F.lag("p").over(Window.partitionBy("k").orderBy("p"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.distinct().withColumn("before", lag_column)
    )


def test_adjacent_values_skips_gaps_and_conflicting_values(spark):
    values = [(1, 10), (2, 20), (2, 20), (3, 30), (3, 31), (4, 40), (5, 50), (7, 70)]
    df = spark.createDataFrame(
        [("g", *pair) for pair in values], "k string, p int, v int"
    )
    assert collect_sorted_rows(adjacent_values(df, ["k"], "p", "v")) == [
        ("g", 2, 10, 20),
        ("g", 5, 40, 50),
    ]


@pytest.mark.parametrize("rows_per_task", [300, 500_000])
def test_adjacent_values_handles_block_boundaries_and_oversized_blocks(
    spark, rows_per_task
):
    rng, distinct_values = Random(1), defaultdict(set)
    rows = [
        (rng.choice(["a", "a", "a", None]), rng.randrange(-600, 600), value)
        for value in rng.choices([1, 2, None], [8, 1, 1], k=4000)
    ]
    rows += [("a", 2**31 - 2, 5), ("a", 2**31 - 1, 6)]
    for key, position, value in rows:
        distinct_values[key, position] |= {value} - {None}
    unambiguous = {
        key_pos: min(vals)
        for key_pos, vals in distinct_values.items()
        if len(vals) == 1
    }
    expected = {
        (key, position, unambiguous[key, position - 1], value)
        for (key, position), value in unambiguous.items()
        if (key, position - 1) in unambiguous
    }
    df = spark.createDataFrame(rows, "k string, p int, v int")
    actual = adjacent_values(df, ["k"], "p", "v", rows_per_task).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_adjacent_values_bounds_task_memory_for_large_input_partition(spark):
    df = spark.range(3_000_000, numPartitions=1).selectExpr(
        "id div 50 k", "id % 50 p", "id v"
    )
    with recorded_stages(spark) as stages:
        assert adjacent_values(df, ["k"], "p", "v").count() == 60_000 * 49
    assert (
        max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages) < 250e6
    )


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(
    spark, settings, links_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)})
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-7, -7)], "a long, b long"
    )
    actual_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(actual_df.drop("component")) == [
        (-2, 2),
        (0, 601),
        (1000, 300),
    ]


def test_frequent_items_finds_heavy_hitters_in_high_cardinality_input(spark):
    num_rows, row_id = 1_200_000, F.col("id")
    item = F.when(row_id % 3 == 0, "hot").when(row_id % 30 == 1, "warm")
    df = spark.range(num_rows, numPartitions=2).select(
        F.coalesce(item, F.hex(row_id)).alias("item")
    )
    actual = {row.item: row for row in frequent_items(df, "item", 0.03, 0.01).collect()}

    assert actual.keys() == {"hot", "warm"}
    for name, exact_count in {"hot": num_rows / 3, "warm": num_rows / 30}.items():
        assert actual[name].total == num_rows
        assert exact_count - 0.01 * num_rows <= actual[name].occurrences <= exact_count


def _generate_point_sets():
    rng = np.random.default_rng(1)
    scattered = rng.dirichlet(np.ones(8), 900)
    return {
        "scattered": scattered,
        "a third in one spot": np.vstack(
            [scattered[:400], np.tile(scattered[0], (200, 1))]
        ),
        "ties on a lattice": rng.integers(0, 3, (500, 5)).astype(float),
        "too few for five each": scattered[:4],
        "alone": scattered[:1],
    }


@pytest.mark.parametrize(
    "vectors", _generate_point_sets().values(), ids=_generate_point_sets().keys()
)
def test_nearest_neighbours_matches_brute_force(spark, vectors):
    rows = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(rows, "name string, vector array<double>")
    actual = defaultdict(list)
    for row in (
        nearest_neighbours(points_df, 5, cell_size=16).orderBy("place").collect()
    ):
        actual[int(row.name)].append(row)

    for index, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbours = [int(row.neighbour) for row in actual[index]]
        assert len(set(neighbours) - {index}) == len(neighbours)
        assert [row.place for row in actual[index]] == list(
            range(1, len(neighbours) + 1)
        )
        assert [row.distance for row in actual[index]] == pytest.approx(
            distances[neighbours]
        )
        assert distances[neighbours] == pytest.approx(np.sort(distances)[1:6])


def test_only_newer_versions_replace_stored_rows(spark):
    schema = "k string, version int, v string"
    stored_df = spark.createDataFrame(
        [("a", None, "first"), ("b", 5, "b5"), ("c", 5, "c5")], schema
    )
    updates = [
        ("a", 1, "a1"),
        ("a", 2, "a2"),
        ("b", 4, "b4"),
        ("c", 5, "c5"),
        ("d", 1, "d1"),
    ]
    updates_df = spark.createDataFrame(updates, schema)

    def look_up_stored_rows(keys_df):
        return stored_df.join(keys_df, "k", "left_semi")

    with newer_versions(updates_df, look_up_stored_rows, "k", ["version"]) as newer_df:
        changes_df = signed_changes(newer_df).select("v", "sign")
        assert collect_sorted_rows(changes_df) == [("a2", 1), ("d1", 1), ("first", -1)]
