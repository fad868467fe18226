"""Check that multi-stage jobs return the same result when executor loss forces recomputation."""

import pytest

from reelwright.jobs import discover_jobs
from tests.support import losing_executors, sample_dir, collect_sorted_tuples

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    ["film_change_history", "collaboration_components", "collaboration_communities"],
)
def test_job_recovers_from_executor_loss(spark, as_if_large, name):
    data_dir = sample_dir("sf0.001")
    expected = collect_sorted_tuples(JOBS[name](spark, data_dir))
    with losing_executors(spark):
        assert collect_sorted_tuples(JOBS[name](spark, data_dir)) == expected != []
