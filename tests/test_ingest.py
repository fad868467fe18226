"""Tests for fetching, landing and reading records. All responses, malformed lines and API keys are synthetic."""

import json
import logging
import urllib.error
import urllib.request
from collections import Counter
from io import BytesIO

import pytest

from reelwright.ingest.fetching import fetch_records, fetch_records_live
from reelwright.ingest.landing import fetch_and_land
from reelwright.ingest.records import export_records, read_landed_records
from reelwright.sources.published import current_location, read_published
from reelwright.sources.schema import RECORD_COLUMNS
from reelwright.sources.tables import read_table
from reelwright.sources.web_service import FilmService, http_get
from tests.support import (
    attempt,
    frame,
    read_output_lines,
    requests_for,
    collect_sorted_tuples,
    write_tables,
)


def test_landing_is_idempotent_with_one_outcome_per_request(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reelwright")
    body = '{\r\n  "id": 7,\n  "title": "Am\\u00e9lie \\ud83d\\ude00\\n",\n  "unknown": 1.50\n}\n'
    attempts = [
        *(
            attempt(0, 0, 200, '{"id": 7'),
            attempt(0, 1, 200, body),
            attempt(0, 1, 200, body),
            attempt(0, 2, 200, "{}"),
        ),
        attempt(1, 0, 200, body),
        attempt(2, 0, 200, '{"status_code": 34}'),
        attempt(3, 0, 304, "{ }"),
        *(
            attempt(4, attempt_number, 404, '{"status_code": 34}')
            for attempt_number in range(6)
        ),
        *(attempt(5, 0, None), attempt(5, 6, 200, body)),
        attempt(99, 0, 200, body),
    ]
    data_dir = write_tables(
        tmp_path,
        fetch_requests=requests_for(7, 7, 2, 3, 4, 5, None),
        fetch_attempts=attempts,
    )
    fetch_and_land(spark, data_dir, str(tmp_path / "landed"))
    receipts_df = fetch_and_land(spark, data_dir, str(tmp_path / "landed"))

    assert collect_sorted_tuples(
        receipts_df, "request_id", "outcome", "attempts", "title"
    ) == [
        (0, "landed", 2, "Amélie 😀\n"),
        (1, "landed", 1, "Amélie 😀\n"),
        (2, "not_found", 1, None),
        (3, "empty", 1, None),
        (4, "failed", 6, None),
        (5, "pending", 1, None),
        (6, "pending", 0, None),
    ]
    landed_lines = read_output_lines(spark, tmp_path / "landed", "part=records")
    assert landed_lines == ['{"id": 7,"title": "Amélie 😀\\n","unknown": 1.50}'] * 2
    skipped_receipts = map(
        json.loads, read_output_lines(spark, tmp_path / "landed", "part=skipped")
    )
    assert [receipt["request_id"] for receipt in skipped_receipts] == [2, 3, 4, 5, 6]
    assert "2 records saved" in caplog.text
    assert "4 (failed)" in caplog.text


def test_reads_jsonl_directory_into_records_table(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reelwright")
    (tmp_path / "lines" / "day-2").mkdir(parents=True)
    (tmp_path / "lines" / "a.jsonl").write_text(
        '{"id": 1, "title": "Zoë"}\n\n  \nnot json\n', encoding="utf-8"
    )
    (tmp_path / "lines" / "day-2" / "b.jsonl").write_text(
        '{"id": 2, "runtime": "12", "genres": [{"id": 2}]}'
    )
    output_dir = str(tmp_path / "records")
    records_df = read_landed_records(
        spark, str(tmp_path), output_dir, lines_folder=str(tmp_path / "lines")
    )
    assert collect_sorted_tuples(
        records_df, "parsed", "id", "title", "runtime", "genre_count"
    ) == [
        (False, None, None, None, None),
        (True, 1, "Zoë", None, None),
        (True, 2, None, None, 1),
    ]
    assert len(set(collect_sorted_tuples(records_df, "line_id"))) == 3
    assert set(RECORD_COLUMNS) < set(read_published(spark, output_dir).columns)
    assert "credits: struct" in caplog.text


def test_export_round_trips_nested_records(spark, dirty_dir, tmp_path):
    movies_df = read_table(spark, dirty_dir, "movies")
    expected = {
        row.record_id: row
        for row in movies_df.drop("fetched_at").collect()
        if any(v is not None for v in row[1:])
    }
    exported = export_records(movies_df, str(tmp_path)).read().collect()
    assert sorted(exported, key=lambda row: row.record_id) == [
        expected[key] for key in sorted(expected)
    ]
    assert any("Zoë 😀" in line for line in read_output_lines(spark, tmp_path))


def test_fetch_retries_skips_failures_and_deduplicates_requests(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    responses_by_movie = {
        1: [(200, '{"id": 1, "title": "First"}')],
        2: [
            TimeoutError,
            ConnectionResetError,
            (503, ""),
            (200, '{"id": 2'),
            (200, '{"id": 2, "title": "Fifth"}'),
        ],
        3: [(200, '{"success": false, "status_code": 34}')],
        4: [(404, '{"status_code": 34}')] * 6,
    }

    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        movie_id = int(url.partition("?")[0].rpartition("/")[2])
        with call_log_path.open("a") as log:
            log.write(f"{movie_id}\n")
        response = responses_by_movie[movie_id].pop(0)
        if isinstance(response, type):
            raise response
        return response

    service = FilmService(
        "https://films.invalid", retry_wait=0, transport=fake_transport
    )
    receipts_df = fetch_records(
        frame(spark, "fetch_requests", requests_for(1, 2, 3, 4, 1, None)),
        service,
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        receipts_df, "request_id", "outcome", "attempts", "title"
    ) == [
        (0, "landed", 1, "First"),
        (1, "landed", 5, "Fifth"),
        (2, "not_found", 1, None),
        (3, "failed", 6, None),
        (4, "landed", 1, "First"),
        (5, "pending", 0, None),
    ]
    assert Counter(call_log_path.read_text().split()) == {
        "1": 1,
        "2": 5,
        "3": 1,
        "4": 6,
    }
    attempts_df = read_published(spark, str(tmp_path / "attempts")).filter(
        "movie_id = 2 AND attempt < 3"
    )
    assert collect_sorted_tuples(
        attempts_df, "attempt", "http_status", "error_kind"
    ) == [(0, None, "timeout"), (1, None, "connection"), (2, 503, None)]


def test_fetch_replays_response_table_and_distributes_hot_key(
    spark, as_if_large, tmp_path
):
    def make_response(
        movie_id: int,
        attempt_number: int,
        delay_ms: int | None,
        status: int | None,
        body: str | None,
    ) -> dict:
        return {
            "movie_id": movie_id,
            "attempt": attempt_number,
            "delay_ms": delay_ms,
            "http_status": status,
            "body": body,
        }

    responses = [
        *[make_response(1, 0, 10_000, 200, '{"title": "Just in time"}')] * 2,
        *(
            make_response(2, 0, 10_001, 200, '{"title": "Late"}'),
            make_response(2, 1, 5, None, None),
            make_response(2, 3, 5, 200, None),
        ),
        *(
            make_response(2, 4, None, 200, '{"title": "Fifth"}'),
            make_response(2, 5, 5, 200, '{"title": "Not needed"}'),
        ),
        make_response(3, 6, 5, 200, '{"title": "Out of reach"}'),
    ]
    data_dir = write_tables(
        tmp_path,
        fetch_requests=requests_for(2, 3, 4, *[1] * 1000),
        service_answers=responses,
    )
    receipts_df = fetch_records_live(spark, data_dir, output=str(tmp_path))
    assert Counter(
        collect_sorted_tuples(receipts_df, "movie_id", "outcome", "attempts", "title")
    ) == {
        (1, "landed", 1, "Just in time"): 1000,
        (2, "landed", 5, "Fifth"): 1,
        (3, "failed", 6, None): 1,
        (4, "failed", 6, None): 1,
    }
    landed_df = spark.read.text(
        current_location(spark, f"{tmp_path}/landed") + "/part=records"
    )
    assert max(
        collect_sorted_tuples(landed_df.groupBy("_metadata.file_name").count(), "count")
    ) < (700,)


def test_live_fetch_reads_local_mirror(spark, tmp_path):
    (tmp_path / "mirror" / "movie").mkdir(parents=True)
    (tmp_path / "mirror" / "movie" / "5").write_text(
        '{"id": 5, "title": "Zoë"}', encoding="utf-8"
    )
    data_dir = write_tables(tmp_path, fetch_requests=requests_for(5))
    assert collect_sorted_tuples(
        fetch_records_live(spark, data_dir, (tmp_path / "mirror").as_uri())
    ) == [(0, 5, "landed", 1, "Zoë")]


def test_api_key_appears_in_url_but_not_in_repr():
    service = FilmService("https://films.invalid/v1/", api_key="made up")
    endpoint, query = service.url(7).split("?")
    assert endpoint == "https://films.invalid/v1/movie/7"
    assert query == "append_to_response=credits&language=en-US&api_key=made+up"
    assert "made up" not in repr(service)


def test_http_get_returns_error_responses_and_raises_on_timeout(monkeypatch):
    def patch_urlopen_to_raise(error: Exception) -> None:
        def urlopen(url, timeout):
            raise error

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)

    patch_urlopen_to_raise(
        urllib.error.HTTPError(
            "https://films.invalid", 429, "slow down", {}, BytesIO(b"later")
        )
    )
    assert http_get("https://films.invalid", 1) == (429, "later")
    patch_urlopen_to_raise(urllib.error.URLError(TimeoutError()))
    with pytest.raises(TimeoutError):
        http_get("https://films.invalid", 1)
