"""Tests that results can be recomputed after executor loss."""

import pytest

from larder.plans import campaign, preferences, sessions
from tests.support import NO_BROADCAST, assert_rows, collect_rows, settings


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and remove all cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "job",
    [
        campaign.duplicate_customer_groups,
        campaign.campaign_control_group,
        preferences.frequent_tag_sets,
        sessions.event_transitions,
    ],
)
def test_results_are_recomputed_after_executor_loss(spark, awkward_dir, job):
    with settings(spark, NO_BROADCAST):
        result_df = job(spark, awkward_dir)
        expected = collect_rows(result_df)
        simulate_executor_loss(spark)
        assert expected
        assert_rows(result_df, expected)
