"""Tests for physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from plyworks.archive.cohorts import player_cohort, select_cohort
from plyworks.archive.games import parse_games
from plyworks.catalog import REPORTS
from plyworks.moves.derive import move_table, time_and_gain_from_feed
from plyworks.moves.inspection import audit
from plyworks.operators.graphs import Graph
from plyworks.operators.lineage import BROADCAST_SETTING, as_lookup, materialize
from plyworks.players.levels import win_rate_by_rating
from plyworks.sources.tables import load_table
from tests.support.compare import collect_sorted_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_move_table_needs_no_shuffle_or_python_udf(spark, server_logs, capsys):
    plan = get_query_plan(
        move_table(parse_games(load_table(spark, server_logs, "pgn_records"))), capsys
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<pgn:string>" in plan


def test_unused_tags_are_not_parsed(spark, server_logs, capsys):
    games_df = parse_games(load_table(spark, server_logs, "pgn_records"))
    plan = get_query_plan(win_rate_by_rating(games_df), capsys)
    assert set(re.findall(r'\\\[(\w+) "', plan)) == {"Result", "WhiteElo", "BlackElo"}


def test_select_cohort_parses_each_tag_once(spark, server_logs, capsys):
    games_df = parse_games(load_table(spark, server_logs, "pgn_records"))
    plan = get_query_plan(
        win_rate_by_rating(select_cohort(games_df, player_cohort())), capsys
    )
    assert sorted(re.findall(r'\\\[(\w+) "', plan)) == [
        "BlackElo",
        "Result",
        "WhiteElo",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, server_logs, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(REPORTS["time_pressure_errors"](spark, server_logs), capsys)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "In(color, [Black,White])" in pushed_filters
    assert "IsNotNull(clock_s)" in pushed_filters
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema
        == "white_elo:int,black_elo:int,clock_s:int,color:string,eval_gain:float"
    )


@pytest.mark.parametrize(
    "name",
    ["feature_density_grid", "monthly_leaderboard", "time_control_mix"],
)
def test_global_aggregates_avoid_cross_join(spark, awkward_logs, capsys, name):
    plan = get_query_plan(REPORTS[name](spark, awkward_logs), capsys)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, server_logs, capsys):
    plan = get_query_plan(REPORTS["top_climbers"](spark, server_logs), capsys)
    assert "row_number(), 10, Partial" in plan


def test_feed_is_scanned_once_when_game_spans_blocks(spark, capsys):
    feed_df = spark.range(1, 2001).selectExpr(
        "'long' AS game_id",
        "int(id) AS ply_no",
        "concat(ceil(id / 2), if(id % 2 = 1, '.', '...')) AS move_label",
        "'0.1' AS eval_text",
        "'0:10:00' AS clock_text",
        "'600+5' AS time_control",
    )
    plies_df = time_and_gain_from_feed(materialize(feed_df))
    assert [ply.thinking_s for ply in plies_df.collect()] == [5] * 2000
    final_plan, _ = get_query_plan(plies_df, capsys).split("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1
    assert "ReusedExchange" in final_plan


@pytest.fixture
def skewed_join(spark):
    """Return a function that joins rows to their per-key counts, with half sharing one hot key."""

    def run_join():
        join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k")
        skewed_df = spark.range(20_000, numPartitions=8).select(
            join_key, F.sha1(F.hex("id"))
        )
        joined_df = skewed_df.join(as_lookup(skewed_df.groupBy("k").count()), "k")
        assert len(joined_df.collect()) == 20_000
        return joined_df

    return run_join


def test_small_lookup_is_broadcast(skewed_join, capsys):
    assert "BroadcastHashJoin" in get_query_plan(skewed_join(), capsys)


@pytest.fixture
def as_if_large(settings):
    """Lower the broadcast and skew thresholds so small tables are planned like large ones."""
    settings(
        {
            BROADCAST_SETTING: "100000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def test_large_lookup_uses_skew_join_instead_of_broadcast(
    skewed_join, as_if_large, capsys
):
    plan = get_query_plan(skewed_join(), capsys)
    assert "Broadcast" not in plan
    assert "SortMergeJoin(skew=true)" in plan


def test_audit_uses_skew_join_for_hot_game_id(spark, as_if_large, capsys):
    numeric_columns = ("move_number", "base_s", "increment_s", "thinking_s", "clock_s")
    moves_df = spark.range(40_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, "").otherwise(F.hex("id")).alias("game_id"),
        F.lit("White").alias("color"),
        *(F.hash("id", F.lit(name)).alias(name) for name in numeric_columns),
    )
    violations_df = audit(moves_df)
    assert len(violations_df.collect()) == 20_001
    assert "SortMergeJoin(skew=true)" in get_query_plan(violations_df, capsys)


def test_large_graph_avoids_edge_shuffle_and_splits_hub_across_partitions(
    spark, as_if_large, capsys
):
    hub_edges_df = spark.range(1, 100_001).select(F.lit(0).cast("long"), "id")
    edges_df = hub_edges_df.union(
        hub_edges_df.select(*reversed(hub_edges_df.columns))
    ).toDF("node", "other")
    with Graph(edges_df, initial_value=1.0) as graph:
        assert graph.update(graph.links(), F.sum("other_value")) == 200_000
        partition_counts_df = graph.links().groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts_df.collect()) < 60_000
        plan = get_query_plan(partition_counts_df, capsys)

    edge_side_plan = plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    assert "Exchange" not in edge_side_plan
    assert collect_sorted_rows(graph.nodes().groupBy("value").count()) == [
        (1.0, 100_000),
        (100_000.0, 1),
    ]


def test_small_graph_reuses_broadcast_for_both_endpoints(spark, capsys):
    edges_df = spark.range(100).select(
        F.col("id").alias("node"), (99 - F.col("id")).alias("other")
    )
    with Graph(edges_df, initial_value=1.0) as graph:
        endpoint_values_df = graph.links(both_ends=True).select(
            "own_value", "other_value"
        )
        assert len(endpoint_values_df.collect()) == 100
        assert re.search(
            r"ReusedExchange.*\nOutput.*own_value",
            get_query_plan(endpoint_values_df, capsys),
        )
