"""Fetch film records from a web service on the executors.

The result is a log of each film's attempts, like the ``fetch_attempts`` table without request ids. Failures
are logged as rows instead of raised, so one bad id doesn't fail the job.
"""

import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.session import register_pickle_by_value
from reelwright.sources.tables import TABLE_SCHEMAS
from reelwright.workspace import materialize

register_pickle_by_value(__name__)

# Default timeout and retry policy. MAX_RETRIES excludes the initial attempt.
TIMEOUT_SECONDS = 10
MAX_RETRIES = 5
RETRY_WAIT_SECONDS = 2
FIRST_HTTP_ERROR = 400
FIRST_SERVER_ERROR = 500

_ATTEMPT_SCHEMA = StructType(
    [
        column
        for column in TABLE_SCHEMAS["fetch_attempts"]
        if column.name != "request_id"
    ]
)
_IDS_PER_BATCH = 256
_THREADS_PER_TASK = 4

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET and return its status and body. Raises ``TimeoutError`` or another ``OSError`` on no response."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    except urllib.error.URLError as error:
        raise error.reason if isinstance(error.reason, TimeoutError) else error
    with response:
        return response.status or http.HTTPStatus.OK.value, response.read().decode(
            "utf-8", errors="replace"
        )


@dataclass(frozen=True)
class FilmService:
    """Client for the ``<base_url>/movie/<id>`` endpoint, with a configurable timeout and retry policy.

    A ``file:`` URL points to a mirror of the responses in a directory accessible to every executor.
    """

    base_url: str
    api_key: str | None = field(default=None, repr=False)
    language: str = "en-US"
    timeout: float = TIMEOUT_SECONDS
    retries: int = MAX_RETRIES
    retry_wait: float = RETRY_WAIT_SECONDS
    transport: Transport = http_get

    def url(self, movie_id: int) -> str:
        endpoint = f"{self.base_url.rstrip('/')}/movie/{movie_id}"
        if endpoint.startswith("file:"):
            return endpoint
        query = {"append_to_response": "credits", "language": self.language}
        if self.api_key:
            query["api_key"] = self.api_key
        return f"{endpoint}?{urllib.parse.urlencode(query)}"

    def fetch(self, movie_id: int) -> list[dict]:
        """Request a film until it succeeds with a JSON object or retries are exhausted. Return every attempt."""
        attempts = [self._attempt(movie_id, 0)]
        while not _is_final(attempts[-1]) and len(attempts) <= self.retries:
            time.sleep(self.retry_wait)
            attempts.append(self._attempt(movie_id, len(attempts)))
        return attempts

    def _attempt(self, movie_id: int, attempt_num: int) -> dict:
        attempt = {
            "attempt": attempt_num,
            "movie_id": movie_id,
            "started_at": datetime.now(UTC).replace(tzinfo=None),
        }
        start_time = time.monotonic()
        try:
            attempt["http_status"], attempt["body"] = self.transport(
                self.url(movie_id), self.timeout
            )
        except (OSError, http.client.HTTPException) as error:
            attempt["error_kind"] = (
                "timeout" if isinstance(error, TimeoutError) else "connection"
            )
        return {**attempt, "elapsed_ms": int(1000 * (time.monotonic() - start_time))}


def _is_final(attempt: dict) -> bool:
    if attempt.get("http_status", FIRST_HTTP_ERROR) >= FIRST_HTTP_ERROR:
        return False
    try:
        # NaN and Infinity aren't valid JSON; parse_constant=int rejects them with a ValueError.
        return isinstance(json.loads(attempt["body"], parse_constant=int), dict)
    except (TypeError, ValueError, RecursionError):
        return False


def fetch_films(
    ids: DataFrame, service: FilmService, max_connections: int
) -> DataFrame:
    """Fetch each distinct ``movie_id`` using at most ``max_connections`` concurrent requests and return the attempts.

    The responses are materialized first, so downstream retries don't call the service again.
    """
    threads = min(max_connections, _THREADS_PER_TASK)
    return _run_fetches(
        _distinct_movie_ids(ids).repartition(max_connections // threads, "movie_id"),
        service.fetch,
        threads,
    )


def replay_films(
    ids: DataFrame, responses: DataFrame, service: FilmService
) -> DataFrame:
    """Simulate ``fetch_films`` using responses from the ``service_answers`` table instead of the network.

    Useful for dry runs or testing another timeout or retry limit. An attempt with no row gets a connection error.
    """

    def fetch(movie_id: int, movie_responses: list[dict] | None) -> list[dict]:
        by_attempt = {
            response["attempt"]: response for response in movie_responses or ()
        }
        counter = itertools.count()

        def transport(url: str, timeout: float) -> tuple[int, str]:
            response = by_attempt.get(next(counter), {})
            if (response.get("delay_ms") or 0) > 1000 * timeout:
                raise TimeoutError
            if response.get("http_status") is None:
                raise ConnectionError
            return response["http_status"], response["body"]

        return replace(service, transport=transport, retry_wait=0).fetch(movie_id)

    within_retry_limit = responses.where(F.col("attempt").between(0, service.retries))
    response = F.struct("attempt", "delay_ms", "http_status", "body")
    responses_by_movie = within_retry_limit.groupBy("movie_id").agg(
        F.collect_set(response).alias("script")
    )
    return _run_fetches(
        _distinct_movie_ids(ids).join(responses_by_movie, "movie_id", "left"),
        fetch,
        threads=1,
    )


def _distinct_movie_ids(ids: DataFrame) -> DataFrame:
    return ids.select("movie_id").dropna().distinct()


def _run_fetches(
    films: DataFrame, fetch: Callable[..., list[dict]], threads: int
) -> DataFrame:
    """Call ``fetch`` with the column values of each row of ``films`` and materialize the resulting attempts."""
    arrow_schema = to_arrow_schema(_ATTEMPT_SCHEMA)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _IDS_PER_BATCH):
                    logs = pool.map(
                        fetch, *batch.slice(start, _IDS_PER_BATCH).to_pydict().values()
                    )
                    yield pa.RecordBatch.from_pylist(
                        [attempt for log in logs for attempt in log], arrow_schema
                    )

    return materialize(films.mapInArrow(fetch_batches, _ATTEMPT_SCHEMA))
