"""Check that every job with a SQL equivalent returns the same rows as that query on DuckDB.

The dirty tables are processed with the large-data settings and a non-UTC session time zone.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reelwright.jobs import discover_jobs
from reelwright.sql_library import has_sql
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, sample_dir, settings

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, dirty_dir, empty_dir) -> Iterator[dict[str, Future]]:
    """Run each selected case in its own session. Cases run concurrently because one alone leaves most cores idle."""
    datasets = {
        "sample": (sample_dir("sf0.01"), {}),
        "dirty": (
            dirty_dir,
            {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "America/New_York"},
        ),
        "empty": (empty_dir, {}),
    }

    def compare_with_sql(name: str, tables: str) -> None:
        session, (data_dir, conf_overrides) = spark.newSession(), datasets[tables]
        with settings(session, conf_overrides):
            assert_matches_sql(JOBS[name](session, data_dir), name, data_dir)

    pool = ThreadPoolExecutor(4)
    cases = [case for case in request.session.items if case.module is request.module]
    yield {
        case.nodeid: pool.submit(compare_with_sql, **case.callspec.params)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
