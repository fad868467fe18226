"""Tests that jobs handle the minimum and maximum values of each data type without failing."""

import pytest

from reelwright.jobs import discover_jobs
from tests.dirty_tables import extreme_tables
from tests.support import assert_matches_sql, write_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extreme"), **extreme_tables(seed=4))


@pytest.mark.parametrize(
    "name",
    [
        "kpi_rankings",
        "box_office_trend",
        "redundant_requests",
        "duplicate_film_clusters",
        "stream_fetch_outages",
    ],
)
def test_results_match_sql(spark, extreme_dir, name):
    assert_matches_sql(JOBS[name](spark, extreme_dir), name, extreme_dir)


@pytest.mark.parametrize(
    "name", ["vote_momentum", "scatter_density_grid", "film_segments", "hit_prediction"]
)
def test_no_overflow(spark, extreme_dir, name):
    assert JOBS[name](spark, extreme_dir).collect()
