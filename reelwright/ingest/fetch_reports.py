"""Fetch monitoring reports: id reconciliation, redundant requests and fetcher health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.columns import alias_columns
from reelwright.functions.dates import SECONDS_PER_DAY, seconds_between
from reelwright.ingest.landing import LANDED, resolve_request_outcomes
from reelwright.operators.as_of import as_of_join
from reelwright.operators.quantiles import value_at_percent
from reelwright.operators.running import group_sum, cumulative_sum, with_running
from reelwright.sources.tables import read_table
from reelwright.sources.web_service import FIRST_HTTP_ERROR

ATTEMPT_KEY = ["request_id", "attempt"]
UNRESOLVED_OUTCOMES = ("empty", "failed", "pending")


def reconcile_ids(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per requested or stored id, classified as ``found``, ``missing`` or ``unrequested``."""
    request_stats = (
        requests.filter(F.isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    record_stats = (
        records.filter(F.isnotnull("id"))
        .groupBy(F.col("id").alias("movie_id"))
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    state = (
        F.when(F.isnull("records"), "missing")
        .when(F.isnull("requests"), "unrequested")
        .otherwise("found")
    )
    joined = (
        request_stats.join(record_stats, "movie_id", "full")
        .withColumn("state", state)
        .fillna(0, ["requests", "records"])
    )
    return joined.select(
        "movie_id",
        "state",
        "requests",
        "records",
        "last_requested_at",
        "last_fetched_at",
    )


def join_records_as_of_request(
    requests: DataFrame, records: DataFrame, ttl_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """As-of join each request to its film's latest record, flagging it ``redundant`` if that record was within TTL."""
    record_times = records.select(
        F.col("id").alias("movie_id"), "fetched_at", "record_id"
    )
    request_times = requests.select("request_id", "movie_id", "requested_at")
    joined = as_of_join(
        request_times,
        record_times,
        key="movie_id",
        left_time="requested_at",
        right_time="fetched_at",
    )
    is_redundant = F.coalesce(
        seconds_between("fetched_at", "requested_at") < ttl_seconds, F.lit(False)
    )
    return joined.select(
        "request_id",
        "movie_id",
        "record_id",
        "fetched_at",
        is_redundant.alias("redundant"),
    )


def compute_daily_health(attempts: DataFrame) -> DataFrame:
    """Compute attempts, requests, retries, timeouts, HTTP errors and exact p95 latency per UTC day."""
    deduplicated = attempts.select(
        *ATTEMPT_KEY,
        F.to_date("started_at").alias("fetch_day"),
        (F.col("error_kind") == "timeout").alias("timed_out"),
        "http_status",
        "elapsed_ms",
    ).distinct()
    metrics = {
        "attempts": F.count("*"),
        "retries": F.count_if(F.col("attempt") > 0),
        "timeouts": F.count_if("timed_out"),
        "http_errors": F.count_if(F.col("http_status") >= FIRST_HTTP_ERROR),
    }
    # Aggregate in one pass with grouping sets: by request for the request count, by duration for all other metrics.
    by_request = ["fetch_day", "request_id"]
    by_duration = ["fetch_day", "elapsed_ms"]
    counts = deduplicated.groupingSets(
        [by_request, by_duration], *by_request, "elapsed_ms"
    ).agg(*alias_columns(metrics))
    duration_metrics = {
        name: F.sum(F.when(F.isnull("request_id"), F.col(name))) for name in metrics
    }
    histogram = counts.groupBy(*by_duration).agg(
        F.count("request_id").alias("requests"), *alias_columns(duration_metrics)
    )
    timed_attempts = F.when(F.isnotnull("elapsed_ms"), F.col("attempts"))
    cumulative = with_running(
        histogram,
        ["elapsed_ms"],
        ["fetch_day"],
        at_or_below=cumulative_sum(timed_attempts),
        group_size=group_sum(timed_attempts),
    )
    totals = {name: F.sum(name) for name in ("attempts", "requests", *metrics)}
    return cumulative.groupBy("fetch_day").agg(
        *alias_columns(totals),
        value_at_percent("elapsed_ms", 95).alias("p95_elapsed_ms"),
    )


def get_ids_to_refetch(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the ids whose latest request is unresolved, meaning neither ``landed`` nor ``not_found``.

    ``open_requests`` counts all unresolved requests per id, which helps identify ids that consistently fail.
    """
    return (
        resolve_request_outcomes(
            requests.filter(F.isnotnull("movie_id")), attempts, keep_bodies=False
        )
        .groupBy("movie_id")
        .agg(
            F.max_by("outcome", F.struct("requested_at", "request_id")).alias(
                "last_outcome"
            ),
            F.max("requested_at").alias("last_requested_at"),
            F.count_if(F.col("outcome").isin(*UNRESOLVED_OUTCOMES)).alias(
                "open_requests"
            ),
            F.bool_or(F.col("outcome") == LANDED).alias("landed_before"),
        )
        .filter(F.col("last_outcome").isin(*UNRESOLVED_OUTCOMES))
    )


def requested_ids_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the requested ids with the archive: found, missing or unrequested."""
    return reconcile_ids(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "movies"),
    )


def redundant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests for films whose archive record was fetched less than a day earlier."""
    return join_records_as_of_request(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "movies"),
    )


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetcher's daily attempts, retries, timeouts, HTTP errors and p95 latency."""
    return compute_daily_health(read_table(spark, data_dir, "fetch_attempts"))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids to refetch because their latest request failed, returned an empty response or is still pending."""
    return get_ids_to_refetch(
        *(
            read_table(spark, data_dir, name)
            for name in ("fetch_requests", "fetch_attempts")
        )
    )
