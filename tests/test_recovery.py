"""Tests that iterative and multi-stage reports return the same rows after stage retries."""

import pytest

from plyworks.catalog import REPORTS
from tests.support.compare import assert_same_table
from tests.support.outages import losing_shuffle_output


@pytest.mark.parametrize("name", ["games_upsert", "rating_pools", "win_streaks"])
def test_result_is_unchanged_after_shuffle_output_loss(spark, awkward_logs, name):
    expected = REPORTS[name](spark, awkward_logs).toArrow()
    with losing_shuffle_output(spark):
        assert_same_table(REPORTS[name](spark, awkward_logs).toArrow(), expected)
