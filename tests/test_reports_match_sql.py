"""Tests that every report with a SQL spec returns the same rows as that spec."""

import pytest

from plyworks.catalog import REPORTS
from plyworks.operators.lineage import BROADCAST_SETTING
from plyworks.sql_specs import spec_files
from tests.support.compare import assert_same_table, run_spec

REPORTS_WITH_SQL_SPEC = sorted(REPORTS.keys() & spec_files().keys())

# Reports whose execution path changes with large lookup tables or many partitions.
SIZE_DEPENDENT_REPORTS = [
    "form_after_result",
    "games_upsert",
    "lines_to_games",
    "monthly_leaderboard",
    "move_table_audit",
    "player_accuracy",
    "player_strength",
    "rating_chain_breaks",
    "rating_pools",
    "replayed_games",
    "thinking_outliers",
    "win_graph_rank",
    "win_streaks",
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL_SPEC)
def test_report_matches_sql_spec(spark, data_dir, name):
    assert_same_table(
        REPORTS[name](spark, data_dir).toArrow(), run_spec(data_dir, name)
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_REPORTS)
def test_report_matches_sql_spec_with_many_partitions_and_no_broadcast(
    spark, settings, awkward_logs, name
):
    settings(
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    assert_same_table(
        REPORTS[name](spark, awkward_logs).toArrow(), run_spec(awkward_logs, name)
    )
