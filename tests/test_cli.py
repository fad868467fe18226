import logging
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from reelwright.cli import main
from reelwright.jobs import discover_jobs
from reelwright.plans.catalog_reports import REPORTS
from reelwright.sources.published import read_published
from tests.support import movie, collect_sorted_tuples, write_tables


@pytest.fixture(autouse=True)
def logging_restored(monkeypatch, caplog):
    caplog.set_level(logging.INFO, "reelwright")
    monkeypatch.setattr(logging.getLogger("reelwright"), "handlers", [])


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_options_and_show_prints_saved_result(
    spark, dirty_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "directors")
    log_file = tmp_path / "run.log"
    main(
        [
            "run",
            "director_success",
            dirty_dir,
            "--limit",
            "2",
            "--save",
            output_dir,
            "--log-file",
            str(log_file),
        ]
    )
    assert read_published(spark, output_dir).count() == 2
    assert "2 rows saved" in log_file.read_text()

    capsys.readouterr()
    main(["show", output_dir, "--columns", "position"])
    stdout = capsys.readouterr().out
    assert "5 columns: director, position" in stdout
    assert "\n|position|\n" in stdout


def test_rejects_option_with_invalid_type(capsys):
    with pytest.raises(SystemExit):
        main(["run", "fetch_records_live", "data", "--retries", "many"])
    assert "--retries" in capsys.readouterr().err


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a job on three films, the last of which is too sparse for the catalog."""
    common_fields = {
        "budget": 2e7,
        "revenue": 5e7,
        "popularity": 1.5,
        "original_language": "en",
    }
    movies = [
        movie(1, 1, runtime=90, vote_count=5, **common_fields),
        movie(2, 2, runtime=80, vote_count=4, **common_fields),
    ]
    films_dir = write_tables(
        tmp_path / "data", movies=[*movies, movie(3, 3, vote_count=9)]
    )

    def run_job(job_name: str, *options: str, data_dir: str = films_dir) -> DataFrame:
        main(["run", job_name, data_dir, "--save", str(tmp_path / "saved"), *options])
        return read_published(spark, str(tmp_path / "saved"))

    return run_job


def test_ranking_accepts_metric_sort_order_min_votes_and_limit(run):
    ranked_df = run(
        "rank_by_metric", "--metric", "runtime", "--ascending", "--limit", "2"
    )
    assert collect_sorted_tuples(ranked_df, "setting", "position", "id") == [
        ("runtime", 1, 2),
        ("runtime", 2, 1),
    ]
    ranked_df = run(
        "rank_by_metric", "--metric", "roi", "--min-votes", "5", "--nulls-first"
    )
    assert collect_sorted_tuples(ranked_df, "position", "id", "metric_value") == [
        (1, 3, None),
        (2, 1, 2.5),
    ]


def test_counts_selected_columns_and_logs_missing_columns(run, caplog):
    counts_df = run("category_value_counts", "--counted", "original_language", "mood")
    assert collect_sorted_tuples(counts_df) == [
        ("original_language", 1, "en", 2),
        ("original_language", 2, None, 1),
    ]
    assert "Can't count the values of mood" in caplog.text


def test_reports_run_on_stored_catalog_without_archive(run, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    run("catalog_build", "--output", catalog_dir)
    results = {
        name: run(name, "--catalog", catalog_dir, data_dir="nowhere")
        for name in REPORTS
    }
    assert set(collect_sorted_tuples(results["kpi_rankings"], "id")) == {(1,), (2,)}
    assert collect_sorted_tuples(results["yearly_box_office"]) == [(None, 100.0)]


def test_show_prints_upserted_table(run, tmp_path, capsys):
    for _ in range(2):
        run("catalog_upsert", "--output", str(tmp_path / "films"))
    capsys.readouterr()
    main(["show", str(tmp_path / "films"), "--columns", "title"])
    assert capsys.readouterr().out.count("|Film ") == 3
