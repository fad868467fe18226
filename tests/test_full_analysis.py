import json
import logging

import pytest

from reelwright.catalog.build import CATALOG_COLUMNS
from reelwright.ingest.landing import fetch_and_land
from reelwright.plans.catalog_reports import REPORTS, Report, stored_catalog_reports
from reelwright.plans.full_analysis import full_analysis_run, run_analysis
from reelwright.sources.published import read_published
from reelwright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    attempt,
    read_output_lines,
    requests_for,
    collect_sorted_tuples,
    write_tables,
)


def test_rerun_after_failure_is_idempotent(spark, dirty_dir, tmp_path, caplog):
    def raise_storage_error(_):
        raise OSError("the storage is gone")

    caplog.set_level(logging.INFO, "reelwright")
    input_dfs = [
        read_table(spark, dirty_dir, name)
        for name in ("fetch_requests", "fetch_attempts")
    ]
    with pytest.raises(OSError):
        run_analysis(
            *input_dfs,
            str(tmp_path),
            {
                "kpi_rankings": REPORTS["kpi_rankings"],
                "roi_by_genre": Report(raise_storage_error),
            },
        )

    summary_df = full_analysis_run(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(summary_df, "full_analysis_run", dirty_dir)
    row_counts = dict(collect_sorted_tuples(summary_df, "output", "row_count"))
    for name in ("catalog", *REPORTS):
        assert read_published(spark, f"{tmp_path}/{name}").count() == row_counts[name]
    assert (
        tuple(read_published(spark, f"{tmp_path}/catalog").columns) == CATALOG_COLUMNS
    )
    assert "skipped as failed" in caplog.text


def test_payloads_land_unchanged_and_catalog_keeps_latest_request(spark, tmp_path):
    def make_body(film_id: int, title: str) -> str:
        metrics = dict.fromkeys(
            ("budget", "revenue", "runtime", "popularity", "vote_count"), 1
        )
        return json.dumps(
            {"id": film_id, "title": title, "status": "Released", **metrics}
        )

    bodies = [
        make_body(1, "Again"),
        make_body(1, "Between"),
        make_body(1, "Again"),
        make_body(2, "Zed"),
        make_body(2, "Abe"),
    ]
    attempts = [
        attempt(request_id, 0, 200, body) for request_id, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, fetch_requests=requests_for(1, 1, 1, 2, 2), fetch_attempts=attempts
    )
    full_analysis_run(spark, data_dir, str(tmp_path / "run"))
    fetch_and_land(spark, data_dir, str(tmp_path / "alone"))
    for landing_dir in ("run/landed", "alone"):
        assert read_output_lines(
            spark, tmp_path / landing_dir, "part=records"
        ) == sorted(bodies)
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/run/catalog"), "id", "title"
    ) == [(1, "Again"), (2, "Abe")]


def test_stored_catalog_reproduces_reports_without_archive(
    spark, dirty_dir, tmp_path, caplog
):
    expected = collect_sorted_tuples(
        stored_catalog_reports(spark, dirty_dir, f"{tmp_path}/first")
    )
    options = {
        "metric": "runtime",
        "ascending": True,
        "limit": 3,
        "counted": ["original_language", "mood"],
    }
    rerun_df = stored_catalog_reports(
        spark, "nowhere", f"{tmp_path}/again", f"{tmp_path}/first/catalog", **options
    )
    assert collect_sorted_tuples(rerun_df) == expected != []
    assert {path.name for path in (tmp_path / "again").iterdir()} == {
        *REPORTS,
        "ranking",
        "value_counts",
    }
    runtimes = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/first/catalog").dropna(subset="runtime"),
        "runtime",
        "id",
    )
    assert (
        collect_sorted_tuples(
            read_published(spark, f"{tmp_path}/again/ranking"), "metric_value", "id"
        )
        == sorted(runtimes)[:3]
    )
    assert "Can't count the values of mood" in caplog.text
