"""Test that streaming jobs match the batch result regardless of micro-batch boundaries or restarts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelwright.jobs import discover_jobs
from reelwright.sources.tables import BATCH_BYTES_SETTING
from reelwright.sources.upsert_table import UpsertTable
from reelwright.streaming.fetcher import (
    OutageLog,
    failure_runs,
    stream_fetch_outages,
    stream_request_answers,
)
from reelwright.streaming.films import stream_catalog_upsert, stream_yearly_box_office
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    executed_plan,
    movie,
    run_sql,
    settings,
    table,
    collect_sorted_tuples,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = ("movies", "movie_lines", "fetch_requests", "fetch_attempts")


def write_input_batch(
    source_dir: str, target_dir: Path, batch_index: int, num_batches: int
) -> None:
    for table_name in STREAMED_TABLES:
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        add_file(
            target_dir,
            table_name,
            source_table.take(list(range(batch_index, len(source_table), num_batches))),
        )


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before Spark committed it to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def assert_final_output(result_df, job_name: str, data_dir: str) -> None:
    if job_name != "stream_search_alerts":
        assert_matches_sql(result_df, job_name, data_dir)
        return
    valid_matches = {
        tuple(row.values()) for row in run_sql("matching_records", data_dir).to_pylist()
    }
    alerts = collect_sorted_tuples(result_df)
    assert set(alerts) <= valid_matches
    assert [alert[:2] for alert in alerts] == sorted(
        {match[:2] for match in valid_matches}
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_unaffected_by_batching_restart_and_replay(
    spark, dirty_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    add_file(
        data_dir, "saved_searches", pq.read_table(f"{dirty_dir}/saved_searches.parquet")
    )
    write_input_batch(dirty_dir, data_dir, 0, 3)
    write_input_batch(dirty_dir, data_dir, 1, 3)
    with settings(
        spark, {BATCH_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        STREAMING_JOBS[name](spark, str(data_dir), str(output_dir))
        remove_last_checkpoint_commit(output_dir)
        write_input_batch(dirty_dir, data_dir, 2, 3)
        result_df = STREAMING_JOBS[name](spark, str(data_dir), str(output_dir))
    assert (output_dir / "checkpoint" / "commits" / "2").exists()
    assert_final_output(result_df, name, dirty_dir)


def test_late_older_record_does_not_restore_removed_film(spark, tmp_path):
    def ingest_records(*records: dict) -> list[tuple]:
        add_file(tmp_path, "movies", list(records))
        return collect_sorted_tuples(
            stream_catalog_upsert(spark, str(tmp_path), str(tmp_path / "output")),
            "id",
            "record_id",
        )

    assert ingest_records(movie(1, 1, day=1), movie(2, 2, day=1)) == [(1, 1), (2, 2)]
    assert ingest_records(movie(3, 1, day=9, status="Canceled")) == [(2, 2)]
    assert ingest_records(movie(4, 1, day=5), movie(5, 2, day=1)) == [(2, 5)]


def test_totals_recover_from_crash_between_state_and_totals_writes(
    spark, tmp_path, monkeypatch
):
    def run_stream() -> list[tuple]:
        return collect_sorted_tuples(
            stream_yearly_box_office(spark, str(tmp_path), str(tmp_path / "output"))
        )

    def raise_storage_error(*_):
        raise OSError("the storage is gone")

    fields_1999 = {"release_date": "1999-01-01", "revenue": 1_000_000}
    add_file(
        tmp_path,
        "movies",
        [
            movie(1, 1, **fields_1999),
            movie(2, 2, **fields_1999),
            movie(3, 3, release_date="1999-05-05"),
        ],
    )
    assert run_stream() == [(1999, 3, 2.0)]
    add_file(
        tmp_path,
        "movies",
        [movie(4, 1, day=1, revenue=5_000_000), movie(5, 2, day=1, title=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "replace", raise_storage_error)
        run_stream()
    assert run_stream() == [(None, 1, 5.0), (1999, 1, None)]


def test_late_failure_merges_adjacent_failure_runs(spark, tmp_path):
    def ingest_failures(*seconds: float) -> list[tuple]:
        rows = [
            {"request_id": int(s) % 120, "attempt": int(s), "started_at": at(seconds=s)}
            for s in seconds
        ]
        add_file(tmp_path, "fetch_attempts", rows)
        return collect_sorted_tuples(
            stream_fetch_outages(spark, str(tmp_path), str(tmp_path / "output"))
        )

    long_run = range(0, 601, 60)
    short_run = range(720, 901, 60)
    assert ingest_failures(*long_run, *short_run, 960.000001) == [
        (at(), at(seconds=600), 11, 2)
    ]
    assert ingest_failures(660, 660) == [(at(), at(seconds=900), 16, 2)]


def test_late_failure_recomputes_only_affected_time_range(spark, tmp_path, monkeypatch):
    def make_failures_df(*minutes: int):
        rows = [(minute, 0, at(minutes=minute)) for minute in minutes]
        return table(
            spark, rows, "request_id long, attempt int, started_at timestamp_ntz"
        )

    def spy_on_failure_runs(df):
        recomputed_ids.extend(
            request_id for (request_id,) in collect_sorted_tuples(df, "request_id")
        )
        assert "PushedFilters: [Or(" in executed_plan(df)
        return failure_runs(df)

    outage_log = OutageLog(spark, str(tmp_path))
    recomputed_ids = []
    outage_log.add(
        make_failures_df(
            *(
                start + minute
                for start in range(0, 30_000, 1000)
                for minute in range(20)
            )
        ),
        0,
    )
    monkeypatch.setattr(
        "reelwright.streaming.fetcher.failure_runs", spy_on_failure_runs
    )
    outage_log.add(make_failures_df(2020, 40_000), 1)
    assert recomputed_ids == [*range(2000, 2021), 40_000]
    assert [
        count
        for _, count in collect_sorted_tuples(
            outage_log.outages.read(), "first_at", "attempts"
        )
    ] == [20, 20, 21, *[20] * 27]


def test_responses_join_to_requests_regardless_of_arrival_order(spark, tmp_path):
    def run_stream() -> list[tuple]:
        return collect_sorted_tuples(
            stream_request_answers(spark, data_dir, str(tmp_path / "output")),
            "request_id",
            "attempt",
        )

    def make_request(request_id: int) -> dict:
        return {"request_id": request_id, "run_id": 1, "requested_at": at(seconds=30)}

    def make_response(request_id: int, attempt: int, seconds: float) -> dict:
        return {
            "request_id": request_id,
            "attempt": attempt,
            "started_at": at(seconds=seconds),
            "http_status": 200,
        }

    early_responses = [
        make_response(2, 3, 90),
        make_response(3, 0, 90.000001),
        make_response(3, 1, 29),
    ]
    data_dir = write_tables(
        tmp_path, fetch_requests=[make_request(1)], fetch_attempts=early_responses
    )
    assert run_stream() == [(1, None)]
    add_file(tmp_path, "fetch_requests", [make_request(2), make_request(3)])
    add_file(
        tmp_path,
        "fetch_attempts",
        [make_response(1, 2, 30), make_response(1, 1, 30), make_response(1, 0, 31)],
    )
    assert run_stream() == [(1, 1), (2, 3), (3, None)]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, empty_dir, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    STREAMING_JOBS["stream_fetch_error_windows"](spark, empty_dir, str(tmp_path))
    offset_metadata = json.loads(
        (tmp_path / "checkpoint" / "offsets" / "0").read_text().splitlines()[1]
    )
    assert offset_metadata["conf"][provider_key].endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(provider_key, None) is None


@pytest.mark.parametrize(
    "name", ["stream_clean_ingest", "stream_catalog_upsert", "stream_fetch_outages"]
)
def test_source_directory_must_exist_but_may_be_empty(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        STREAMING_JOBS[name](spark, str(tmp_path))
    for table_name in STREAMED_TABLES:
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, str(tmp_path)).isEmpty()
