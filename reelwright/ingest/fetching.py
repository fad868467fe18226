"""Fetch the requested films from the web service and land them."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.ingest.landing import land_records, resolve_request_outcomes
from reelwright.operators.skew import block_join
from reelwright.sources.published import publish
from reelwright.sources.tables import TABLE_SCHEMAS, read_table
from reelwright.sources.web_service import (
    MAX_RETRIES,
    TIMEOUT_SECONDS,
    FilmService,
    fetch_films,
    replay_films,
)
from reelwright.workspace import output_folder

log = logging.getLogger(__name__)

# Read the API key from the environment to keep it out of command lines and the Spark config.
API_KEY_VARIABLE = "REELWRIGHT_API_KEY"


def land_fetched(
    requests: DataFrame, attempts: DataFrame, output: str, retries: int = MAX_RETRIES
) -> DataFrame:
    """Join each request to its film's ``attempts``, land the records and return each request's outcome.

    Writes the attempt log to ``<output>/attempts`` with the ``fetch_attempts`` schema, and the records to
    ``<output>/landed``. Outcomes are resolved once per film, then block-joined to the requests, which may be
    heavily skewed by film.
    """
    request_keys = requests.select("request_id", "movie_id")

    def join_to_requests(per_film: DataFrame) -> DataFrame:
        return block_join(
            request_keys.dropna(), per_film, "movie_id", spread_by="request_id"
        )

    publish(
        join_to_requests(attempts).select(*TABLE_SCHEMAS["fetch_attempts"].names),
        f"{output}/attempts",
    )
    synthetic_request_id = F.col("movie_id").alias("request_id")
    films = request_keys.select(synthetic_request_id, "movie_id").distinct()
    film_outcomes = resolve_request_outcomes(
        films, attempts.select(synthetic_request_id, "*"), retries
    )
    null_id_outcomes = request_keys.filter(F.isnull("movie_id")).withColumns(
        {"outcome": F.lit("pending"), "attempts": F.lit(0)}
    )
    outcomes = join_to_requests(film_outcomes.drop("request_id")).unionByName(
        null_id_outcomes, allowMissingColumns=True
    )
    return land_records(outcomes, f"{output}/landed").receipts()


def fetch_records(
    requests: DataFrame, service: FilmService, output: str, connections: int = 32
) -> DataFrame:
    """Fetch each requested film once and land it for every request. Failed ids are skipped without failing the job."""
    return land_fetched(
        requests, fetch_films(requests, service, connections), output, service.retries
    )


def fetch_records_live(
    spark: SparkSession,
    data_dir: str,
    base_url: str | None = None,
    output: str | None = None,
    connections: int = 32,
    timeout: float = TIMEOUT_SECONDS,
    retries: int = MAX_RETRIES,
) -> DataFrame:
    """Fetch the record and credits of every requested id from the web service, with timeouts and retries.

    Without ``base_url``, responses are replayed from the ``service_answers`` table.
    """
    requests = read_table(spark, data_dir, "fetch_requests")
    output = output_folder(spark, output)
    service = FilmService(
        base_url or "",
        os.environ.get(API_KEY_VARIABLE),
        timeout=timeout,
        retries=retries,
    )
    if base_url:
        return fetch_records(requests, service, output, connections)
    log.warning(
        "Without a base URL, nothing is fetched anew: the answers come from the table service_answers"
    )
    attempts = replay_films(
        requests, read_table(spark, data_dir, "service_answers"), service
    )
    return land_fetched(requests, attempts, output, retries)
